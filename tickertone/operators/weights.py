"""Additively smoothed portfolio weights whose percentages total exactly 100."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertone.functions.numeric import round_half_even, safe_divide
from tickertone.operators.signals import PORTFOLIO_MONTH, TOP_K, score_order

ALPHA = 1.0
WEIGHTS_FILE_COLUMNS = PORTFOLIO_MONTH + ["ticker", "monthly_mention_sentiment_score", "weight", "weight_pct"]


def smoothed_weights(
    picks: DataFrame,
    alpha: float = ALPHA,
    max_tickers: int = TOP_K,
    group: Sequence[str] = tuple(PORTFOLIO_MONTH),
) -> DataFrame:
    """Weights ``(score + a) / (sum of scores + a * n)`` per portfolio month.

    Per ``group``, picks are ranked best first and the first ``max_tickers``
    kept (n of them). Then, in this order:

    1. ``weight = r5((score + alpha) / (S + alpha * n))``, null when the
       denominator is 0; nothing stops a score below ``-alpha`` giving a
       negative weight.
    2. ``pct = r2(weight * 100)``.
    3. On the lowest-ranked row only, the rounding residue is added:
       ``weight_pct = r2(pct + r2(100 - sum of pct))``, so the percentages
       total 100 exactly. ``weight`` itself is not corrected.

    ``r_d`` rounds the scaled double half to even. The residue is computed in
    integer hundredths of a percent, so it is exact whatever the summation
    order. ``alpha`` may be a number or the name of a column (for sweeps).
    """
    group = list(group)
    alpha_col = F.col(alpha) if isinstance(alpha, str) else F.lit(float(alpha))
    ranked = Window.partitionBy(*group).orderBy(*score_order())
    whole = Window.partitionBy(*group).orderBy("_rank").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    kept = picks.withColumn("_rank", F.row_number().over(ranked)).where(F.col("_rank") <= max_tickers)
    score = F.col("monthly_mention_sentiment_score")
    with_weight = kept.withColumn(
        "_n", F.count(F.lit(1)).over(whole)
    ).withColumn(
        "weight",
        round_half_even(safe_divide(score + alpha_col, F.sum(score).over(whole) + alpha_col * F.col("_n")), 5),
    )
    cents = F.rint(F.col("weight") * F.lit(100.0) * F.lit(100.0)).cast("long")
    with_cents = with_weight.withColumn("_cents", cents)
    residue = F.lit(10000) - F.sum("_cents").over(whole)
    weight_pct = F.when(
        F.col("_rank") == F.col("_n"), (F.col("_cents") + residue) / F.lit(100.0)
    ).otherwise(F.col("_cents") / F.lit(100.0))
    return with_cents.withColumn("weight_pct", weight_pct).drop("_rank", "_n", "_cents")
