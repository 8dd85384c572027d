"""Reference SQL (DuckDB dialect) stating what the jobs return, used by the tests.

Each constant is a complete query over views named like the input tables
(``forum_comments``, ``symbol_listings``, ``tone_words``, ``daily_prices``).
They are written row by row, the plain way, so they check the Spark jobs'
record-level aggregation and windowing independently. Shared steps are CTE
fragments composed into the constants.
"""

from tickertone.operators.tickers import DEFAULT_EXCLUSIONS

_EXCLUDED = ", ".join(f"'{s}'" for s in DEFAULT_EXCLUSIONS)

_CLEAN = """
clean AS MATERIALIZED (
  SELECT comment_id, subreddit, body, created_utc, score, year, month, retrieved_on,
         row_number() OVER () AS rid
  FROM forum_comments
  WHERE subreddit IN ('stocks', 'wallstreetbets') AND year = 2024 AND month BETWEEN 1 AND 6
    AND body IS NOT NULL AND body NOT IN ('[deleted]', '[removed]') AND length(body) > 10
)"""

_UNIVERSE = f"""
universe AS (
  SELECT DISTINCT symbol FROM (
    SELECT upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) AS symbol FROM symbol_listings
  ) WHERE symbol IS NOT NULL AND symbol <> '' AND symbol NOT IN ({_EXCLUDED})
)"""

# Candidates: maximal runs of letters, digits and underscore that are 1-5 ASCII capitals.
_ROW_TICKERS = """
row_candidates AS (
  SELECT rid, unnest(list_distinct(list_filter(
           regexp_extract_all(body, '[\\p{L}\\p{N}_]+'), lambda x: regexp_full_match(x, '[A-Z]{1,5}')))) AS ticker
  FROM clean
),
row_tickers AS (
  SELECT DISTINCT r.rid, r.ticker FROM row_candidates r JOIN universe u ON r.ticker = u.symbol
)"""

_WORD_SETS = """
word_sets AS (
  SELECT upper(word) AS word_key, bool_or(positive > 0) AS is_positive, bool_or(negative > 0) AS is_negative
  FROM tone_words GROUP BY 1
)"""

_ROW_TONE = """
row_tokens AS (
  SELECT rid, upper(unnest(regexp_extract_all(body, '[A-Za-z]{2,}'))) AS token FROM clean
),
row_stems AS (
  SELECT rid, CASE WHEN regexp_replace(token, '(ING|ES|ED|S)$', '') = '' THEN token
                   ELSE regexp_replace(token, '(ING|ES|ED|S)$', '') END AS stem
  FROM row_tokens
),
row_hits AS (
  SELECT s.rid, count(*) FILTER (WHERE w.is_positive) AS positive, count(*) FILTER (WHERE w.is_negative) AS negative
  FROM row_stems s JOIN word_sets w ON s.stem = w.word_key GROUP BY s.rid
),
row_tone AS (
  SELECT c.rid, coalesce(h.positive, 0) AS positive, coalesce(h.negative, 0) AS negative,
         CASE WHEN coalesce(h.positive, 0) + coalesce(h.negative, 0) = 0 THEN 0.0
              ELSE (h.positive - h.negative)::DOUBLE / (h.positive + h.negative) END AS sentiment
  FROM clean c LEFT JOIN row_hits h ON c.rid = h.rid
)"""

_MENTIONS = """
mentions AS (
  SELECT c.comment_id, c.subreddit, c.year, c.month, t.ticker, s.sentiment
  FROM clean c JOIN row_tickers t ON c.rid = t.rid JOIN row_tone s ON c.rid = s.rid
)"""

_SIGNALS = """
monthly AS (
  SELECT subreddit, year, month, ticker, count(*) AS mentions, avg(sentiment) AS sentiment
  FROM mentions GROUP BY ALL
),
sub_totals AS (
  SELECT subreddit, ticker, count(*) AS total_mentions_sub, sum(sentiment) AS total_sentiment_sub
  FROM mentions GROUP BY ALL
),
all_totals AS (
  SELECT ticker, count(*) AS total_mentions_all, sum(sentiment) AS total_sentiment_all
  FROM mentions GROUP BY ALL
),
signals AS (
  SELECT 'LM' AS model, m.subreddit, m.year, m.month, m.ticker, m.mentions, m.sentiment,
         s.total_mentions_sub, s.total_sentiment_sub, a.total_mentions_all, a.total_sentiment_all
  FROM monthly m JOIN sub_totals s USING (subreddit, ticker) JOIN all_totals a USING (ticker)
),
eligible AS (
  SELECT * FROM signals WHERE total_mentions_sub >= 10 AND round(total_sentiment_sub, 9) > 0
)"""

_PICKS = """
ranked AS (
  SELECT *, mentions * sentiment AS monthly_mention_sentiment_score,
         row_number() OVER (PARTITION BY subreddit, year, month
                            ORDER BY round(mentions * sentiment, 9) DESC, ticker) AS rnk
  FROM eligible
),
picks AS (
  SELECT model, subreddit, year, month, ticker, mentions AS monthly_mentions, sentiment AS monthly_sentiment,
         total_mentions_sub, total_sentiment_sub, total_mentions_all, total_sentiment_all,
         monthly_mention_sentiment_score, rnk
  FROM ranked WHERE rnk <= 15
)"""

_WEIGHTS = """
sized AS (
  SELECT *, count(*) OVER g AS n, sum(monthly_mention_sentiment_score) OVER g AS total
  FROM picks WINDOW g AS (PARTITION BY subreddit, year, month)
),
weighted AS (
  SELECT *, round_even((monthly_mention_sentiment_score + 1.0)
                       / nullif(total + 1.0 * n, 0) * 100000, 0) / 100000 AS weight
  FROM sized
),
pct AS (
  SELECT *, round_even(weight * 100 * 100, 0) / 100 AS p FROM weighted
),
weights AS (
  SELECT model, subreddit, year, month, ticker, monthly_mention_sentiment_score, weight,
         CASE WHEN rnk = n THEN round_even((p + round_even((100 - sum(p) OVER g) * 100, 0) / 100) * 100, 0) / 100
              ELSE p END AS weight_pct
  FROM pct WINDOW g AS (PARTITION BY subreddit, year, month)
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


CLEAN_COMMENTS_SQL = _with(_CLEAN) + """
SELECT comment_id, subreddit, body, created_utc, score, year, month FROM clean"""

SYMBOL_UNIVERSE_SQL = _with(_UNIVERSE) + """
SELECT symbol FROM universe"""

COMMENT_TICKERS_SQL = _with(_CLEAN, _UNIVERSE, _ROW_TICKERS) + """
SELECT c.comment_id, c.subreddit, c.year, c.month, list_sort(list(t.ticker)) AS tickers
FROM clean c JOIN row_tickers t ON c.rid = t.rid
GROUP BY c.rid, c.comment_id, c.subreddit, c.year, c.month"""

DICTIONARY_WORD_SETS_SQL = _with(_WORD_SETS) + """
SELECT word_key, is_positive, is_negative FROM word_sets"""

DICTIONARY_SENTIMENT_SQL = _with(_CLEAN, _WORD_SETS, _ROW_TONE) + """
SELECT c.comment_id, t.positive, t.negative, t.sentiment FROM clean c JOIN row_tone t ON c.rid = t.rid"""

TICKER_MENTIONS_SQL = _with(_CLEAN, _UNIVERSE, _ROW_TICKERS, _WORD_SETS, _ROW_TONE, _MENTIONS) + """
SELECT comment_id, subreddit, year, month, ticker, sentiment FROM mentions"""

_SIGNAL_CHAIN = (_CLEAN, _UNIVERSE, _ROW_TICKERS, _WORD_SETS, _ROW_TONE, _MENTIONS, _SIGNALS)

MONTHLY_SIGNALS_SQL = _with(*_SIGNAL_CHAIN) + """
SELECT * FROM signals"""

COMMUNITY_TICKER_TOTALS_SQL = _with(*_SIGNAL_CHAIN) + """
SELECT subreddit, ticker, total_mentions_sub, total_sentiment_sub FROM sub_totals"""

TICKER_TOTALS_SQL = _with(*_SIGNAL_CHAIN) + """
SELECT ticker, total_mentions_all, total_sentiment_all FROM all_totals"""

ELIGIBLE_SIGNALS_SQL = _with(*_SIGNAL_CHAIN) + """
SELECT * FROM eligible"""

SIGNAL_SCORES_SQL = _with(*_SIGNAL_CHAIN) + """
SELECT subreddit, year, month, ticker, mentions * sentiment AS score,
       row_number() OVER (PARTITION BY subreddit, year, month
                          ORDER BY round(mentions * sentiment, 9) DESC, ticker)::INTEGER AS rank
FROM eligible"""

DICTIONARY_TOP_PICKS_SQL = _with(*_SIGNAL_CHAIN, _PICKS) + """
SELECT * EXCLUDE (rnk) FROM picks"""

DICTIONARY_PORTFOLIO_WEIGHTS_SQL = _with(*_SIGNAL_CHAIN, _PICKS, _WEIGHTS) + """
SELECT * FROM weights"""

_REASON = """
CASE WHEN NOT coalesce(subreddit IN ('stocks', 'wallstreetbets'), false) THEN 'community'
     WHEN NOT coalesce(year = 2024 AND month BETWEEN 1 AND 6, false) THEN 'period'
     WHEN body IS NULL THEN 'null_body'
     WHEN body IN ('[deleted]', '[removed]') THEN 'deleted'
     WHEN length(body) <= 10 THEN 'too_short' END"""

QUARANTINE_COMMENTS_SQL = f"""
SELECT comment_id, retrieved_on, reason FROM (
  SELECT comment_id, retrieved_on, {_REASON} AS reason FROM forum_comments
) WHERE reason IS NOT NULL"""

CLEANING_AUDIT_SQL = f"""
SELECT subreddit, coalesce({_REASON}, 'kept') AS reason, count(*) AS rows
FROM forum_comments GROUP BY ALL"""

SAMPLE_COMMENTS_HASH_SQL = _with(_CLEAN) + """
SELECT comment_id, subreddit, body, created_utc, score, year, month FROM clean
WHERE ('0x' || substr(md5(comment_id::VARCHAR || ':30'), 1, 8))::UBIGINT < 0.07 * 4294967296"""

UPSERT_COMMENTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY comment_id ORDER BY retrieved_on DESC) AS rn FROM forum_comments
) WHERE rn = 1"""

CLEAN_PRICES_SQL = """
SELECT DISTINCT ticker, trade_date, close FROM daily_prices WHERE close IS NOT NULL AND NOT isnan(close)"""

LISTING_REJECTS_SQL = f"""
SELECT exchange, symbol, CASE WHEN n IS NULL OR n = '' THEN NULL ELSE n END AS normalized,
       CASE WHEN n IS NULL OR n = '' THEN 'blank'
            WHEN n IN ({_EXCLUDED}) THEN 'excluded'
            WHEN NOT regexp_full_match(n, '[A-Z]{{1,5}}') THEN 'unmatchable' END AS reason
FROM (SELECT *, upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) AS n FROM symbol_listings)
WHERE n IS NULL OR n = '' OR n IN ({_EXCLUDED}) OR NOT regexp_full_match(n, '[A-Z]{{1,5}}')"""

BUSIEST_TICKERS_SQL = _with(_CLEAN, _UNIVERSE, _ROW_TICKERS) + """,
counts AS (
  SELECT c.subreddit, t.ticker, count(*) AS mentions FROM clean c JOIN row_tickers t ON c.rid = t.rid GROUP BY ALL
),
ranked AS (
  SELECT subreddit, row_number() OVER (PARTITION BY subreddit ORDER BY mentions DESC, ticker)::INTEGER AS rank,
         ticker, mentions, mentions / sum(mentions) OVER (PARTITION BY subreddit) AS share
  FROM counts
)
SELECT * FROM ranked WHERE rank <= 10"""

_MONTHLY_RETURNS = """
returns AS (
  SELECT ticker, date_trunc('month', trade_date)::DATE AS calendar_month, arg_max(close, trade_date) / arg_min(close, trade_date) - 1 AS earned
  FROM daily_prices WHERE close > 0 AND NOT isnan(close) GROUP BY ALL
)"""

SIGNAL_DECAY_SQL = _with(*_SIGNAL_CHAIN, _PICKS, _MONTHLY_RETURNS) + """,
aged AS (
  SELECT subreddit, year, month, ticker, age, (make_date(year, month, 1) + to_months(age::INTEGER))::DATE AS calendar_month
  FROM picks, range(3) AS ages(age)
)
SELECT a.subreddit, a.year, a.month, a.age, count(r.earned), avg(r.earned),
       (SELECT earned FROM returns f WHERE f.ticker = 'SPY' AND f.calendar_month = a.calendar_month),
       (SELECT earned FROM returns f WHERE f.ticker = 'QQQ' AND f.calendar_month = a.calendar_month),
       (SELECT earned FROM returns f WHERE f.ticker = 'SMH' AND f.calendar_month = a.calendar_month),
       (SELECT earned FROM returns f WHERE f.ticker = 'XLK' AND f.calendar_month = a.calendar_month)
FROM aged a LEFT JOIN returns r USING (ticker, calendar_month)
GROUP BY a.subreddit, a.year, a.month, a.age, a.calendar_month"""

TICKER_CO_MENTIONS_SQL = _with(_CLEAN, _UNIVERSE, _ROW_TICKERS) + """,
single AS (SELECT ticker, count(*) AS n FROM row_tickers GROUP BY ticker),
pairs AS (
  SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS n
  FROM row_tickers a JOIN row_tickers b ON a.rid = b.rid AND a.ticker < b.ticker GROUP BY ALL
)
SELECT ticker_a, ticker_b, p.n, x.n, y.n, p.n / (x.n + y.n - p.n)
FROM pairs p JOIN single x ON x.ticker = ticker_a JOIN single y ON y.ticker = ticker_b"""

EXCLUSION_REVIEW_SQL = _with(_CLEAN) + f""",
listed AS (
  SELECT DISTINCT upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) AS symbol FROM symbol_listings
),
found AS (
  SELECT rid, unnest(list_distinct(list_filter(
           regexp_extract_all(body, '[\\p{{L}}\\p{{N}}_]+'), lambda x: regexp_full_match(x, '[A-Z]{{1,5}}')))) AS symbol
  FROM clean
),
tagged AS (
  SELECT DISTINCT rid, substr(unnest(regexp_extract_all(body, '\\$[\\p{{L}}\\p{{N}}_]+')), 2) AS symbol FROM clean
)
SELECT symbol, count(*), count(t.rid), count(t.rid) / count(*), symbol IN ({_EXCLUDED})
FROM found f JOIN listed USING (symbol) LEFT JOIN tagged t USING (rid, symbol) GROUP BY symbol"""
