"""Reference SQL (DuckDB dialect) for the audits and reports, built on the steps of ``reference_sql``."""

from tickertone.plans.reference_sql import (
    _CLEAN,
    _PICKS,
    _ROW_TICKERS,
    _ROW_TONE,
    _SIGNAL_CHAIN,
    _UNIVERSE,
    _WEIGHTS,
    _WORD_SETS,
    _with,
)

_CREATED = "make_timestamp((try_cast(created_utc AS DOUBLE) * 1000000)::BIGINT)"

PARTITION_MISMATCHES_SQL = f"""
WITH derived AS (
  SELECT comment_id, year, month, year({_CREATED})::INTEGER AS created_year, month({_CREATED})::INTEGER AS created_month
  FROM forum_comments
)
SELECT *, CASE WHEN created_year IS NULL THEN 'unparsable' WHEN year IS NULL OR month IS NULL THEN 'missing' ELSE 'mismatch' END AS issue
FROM derived
WHERE created_year IS NULL OR year IS NULL OR month IS NULL OR created_year <> year OR created_month <> month"""

LATE_ARRIVAL_REPORT_SQL = _with(_CLEAN) + f""",
delays AS (
  SELECT subreddit, year, month, (epoch_us(retrieved_on) - epoch_us({_CREATED})) / 86400000000 AS days FROM clean
)
SELECT subreddit, year, month, count(*), count(*) - count(days), count(*) FILTER (WHERE days > 3), max(days)
FROM delays GROUP BY ALL"""

PRICE_GAPS_SQL = """
WITH priced AS (SELECT DISTINCT ticker, trade_date FROM daily_prices WHERE close IS NOT NULL AND NOT isnan(close)),
spans AS (
  SELECT t.ticker, min(p.trade_date) AS first_date, max(p.trade_date) AS last_date, count(p.trade_date) AS priced_days
  FROM (SELECT DISTINCT ticker FROM daily_prices) t LEFT JOIN priced p USING (ticker) GROUP BY t.ticker
)
SELECT *, (SELECT count(DISTINCT trade_date) FROM daily_prices WHERE trade_date BETWEEN first_date AND last_date) - priced_days
FROM spans"""

WORD_LIKE_TICKERS_SQL = _with(_CLEAN, _UNIVERSE, _ROW_TICKERS, _WORD_SETS) + """
SELECT ticker, count(*), any_value(is_positive), any_value(is_negative)
FROM row_tickers JOIN word_sets ON ticker = word_key GROUP BY ticker"""

COMMUNITY_MONTH_SUMMARY_SQL = _with(_CLEAN, _UNIVERSE, _ROW_TICKERS, _WORD_SETS, _ROW_TONE) + """,
named AS (SELECT rid, count(*) AS n FROM row_tickers GROUP BY rid),
kinds AS (SELECT subreddit, year, month, count(DISTINCT ticker) AS n FROM clean JOIN row_tickers USING (rid) GROUP BY ALL)
SELECT c.subreddit, c.year, c.month, count(*), count(named.n), coalesce(sum(named.n), 0)::BIGINT, coalesce(any_value(kinds.n), 0), avg(t.sentiment)
FROM clean c JOIN row_tone t USING (rid) LEFT JOIN named USING (rid) LEFT JOIN kinds ON (c.subreddit, c.year, c.month) = (kinds.subreddit, kinds.year, kinds.month)
GROUP BY c.subreddit, c.year, c.month"""

WEIGHT_CONCENTRATION_SQL = _with(*_SIGNAL_CHAIN, _PICKS, _WEIGHTS) + """,
shares AS (SELECT *, weight / nullif(sum(weight) OVER (PARTITION BY subreddit, year, month), 0) AS share FROM weights)
SELECT subreddit, year, month, count(*), max(weight_pct), first(ticker ORDER BY weight_pct DESC, ticker), sum(share * share)
FROM shares GROUP BY subreddit, year, month"""

DISTINCT_TICKERS_HELD_SQL = _with(*_SIGNAL_CHAIN, _PICKS) + """
SELECT 'LM', subreddit, count(*), count(DISTINCT ticker), count(DISTINCT year * 100 + month) FROM picks GROUP BY subreddit"""

PICK_TURNOVER_SQL = _with(*_SIGNAL_CHAIN, _PICKS) + """,
months AS (
  SELECT *, lag((year, month)) OVER (PARTITION BY subreddit ORDER BY year, month) AS before
  FROM (SELECT DISTINCT subreddit, year, month FROM picks)
)
SELECT p.subreddit, p.year, p.month, count(*), count(*) - count(old.ticker), (count(*) - count(old.ticker)) / count(*)
FROM picks p JOIN months m USING (subreddit, year, month)
LEFT JOIN picks old ON old.subreddit = p.subreddit AND (old.year, old.month) = m.before AND old.ticker = p.ticker
WHERE m.before IS NOT NULL GROUP BY p.subreddit, p.year, p.month"""

COMMUNITY_PICK_OVERLAP_SQL = _with(*_SIGNAL_CHAIN, _PICKS) + """,
by_ticker AS (SELECT year, month, ticker, count(*) AS communities FROM picks GROUP BY ALL)
SELECT year, month, count(*) FILTER (WHERE communities = 2), count(*) FILTER (WHERE communities = 2) / count(*),
       coalesce(list(ticker ORDER BY ticker) FILTER (WHERE communities = 2), [])
FROM by_ticker GROUP BY year, month"""

DICTIONARY_TOKEN_STEMS_SQL = _with(_CLEAN) + """,
tokens AS (SELECT comment_id, regexp_extract_all(body, '[A-Za-z]{2,}') AS found FROM clean),
placed AS (SELECT comment_id, unnest(range(len(found))) AS place, found FROM tokens),
named AS (SELECT comment_id, place, upper(found[place + 1]) AS token FROM placed)
SELECT comment_id, place, token, CASE WHEN token IN ('ING', 'ES', 'ED') THEN token ELSE regexp_replace(token, '(ING|ES|ED|S)$', '') END
FROM named"""
