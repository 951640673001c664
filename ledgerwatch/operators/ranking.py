"""Decisions from scores: the top-fraction flag, its cutoff and the threshold F1 curve."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions import threshold_grid

# Share of candidates flagged.
TOP_FRACTION = 0.05


def top_count(n: int, pct: float = TOP_FRACTION) -> int:
    """``k = max(1, floor(n * pct))`` with the product taken in doubles."""
    return max(1, int(float(n) * float(pct)))


def kth_largest(
    scored: DataFrame,
    k: int,
    score_col: str = "score",
    direct_rows: int = 100_000,
    buckets: int = 4096,
) -> float | None:
    """The exact ``k``-th largest value of ``score_col``, counting repeats.

    When ``k`` (or what is left to search) is small, Spark keeps the top rows
    per partition and merges them. Otherwise the value range is cut into
    ``buckets`` equal-width buckets; their counts (at most ``buckets`` rows
    reach the driver) show which bucket holds rank ``k``, and the search
    repeats inside that bucket. No step gathers the top ``k`` rows in one task,
    and nothing is approximated. Returns None when there are fewer than ``k``
    scores.
    """
    current = scored.select(F.col(score_col).cast("double").alias("s")).where(F.col("s").isNotNull())
    stats = current.agg(F.count(F.lit(1)).alias("n"), F.min("s").alias("lo"), F.max("s").alias("hi")).first()
    n, lo, hi = stats["n"], stats["lo"], stats["hi"]
    if k < 1 or n < k:
        return None
    remaining = k
    while True:
        if lo == hi:
            return float(hi)
        if remaining <= direct_rows or n <= direct_rows:
            return float(current.orderBy(F.desc("s")).limit(remaining).agg(F.min("s")).first()[0])
        width = hi - lo
        bucket = F.least(F.floor((F.col("s") - F.lit(lo)) / F.lit(width) * F.lit(buckets)), F.lit(buckets - 1))
        current = current.withColumn("b", bucket.cast("long"))
        rows = current.groupBy("b").agg(
            F.count(F.lit(1)).alias("n"), F.min("s").alias("lo"), F.max("s").alias("hi")
        ).collect()
        above = 0
        for r in sorted(rows, key=lambda r: r["b"], reverse=True):
            if above + r["n"] >= remaining:
                remaining -= above
                n, lo, hi = r["n"], r["lo"], r["hi"]
                current = current.where(F.col("b") == F.lit(r["b"])).drop("b")
                break
            above += r["n"]


def flag_top_fraction(
    scored: DataFrame,
    pct: float = TOP_FRACTION,
    score_col: str = "score",
    flag_col: str = "flagged",
) -> DataFrame:
    """Flag 1 on every row whose score reaches the k-th highest; ties are all flagged.

    ``k = max(1, floor(n * pct))`` over the ``n`` rows of ``scored``. An empty
    input gives an empty result.
    """
    n = scored.count()
    if n == 0:
        return scored.withColumn(flag_col, F.lit(0).cast("long"))
    cutoff = kth_largest(scored, top_count(n, pct), score_col)
    flag = F.when(F.col(score_col) >= F.lit(cutoff), F.lit(1)).otherwise(F.lit(0)).cast("long")
    return scored.withColumn(flag_col, flag)


def flag_cutoff(spark: SparkSession, scored: DataFrame, pct: float = TOP_FRACTION, score_col: str = "score") -> DataFrame:
    """One row ``(n, k, cutoff, flagged)`` of the top-fraction rule; no row without scores."""
    schema = "n BIGINT, k BIGINT, cutoff DOUBLE, flagged BIGINT"
    n = scored.count()
    if n == 0:
        return spark.createDataFrame([], schema)
    k = top_count(n, pct)
    cutoff = kth_largest(scored, k, score_col)
    flagged = scored.where(F.col(score_col) >= F.lit(cutoff)).agg(F.count(F.lit(1)).cast("long").alias("flagged"))
    return flagged.select(
        F.lit(n).cast("long").alias("n"),
        F.lit(k).cast("long").alias("k"),
        F.lit(cutoff).cast("double").alias("cutoff"),
        "flagged",
    )


def ordered_decisions(flagged: DataFrame, flag_col: str = "flagged") -> DataFrame:
    """``(acct, label)`` rows sorted by account as text."""
    return flagged.select("acct", F.col(flag_col).cast("long").alias("label")).orderBy("acct")


def threshold_f1_curve(
    scored: DataFrame,
    thresholds: Sequence[float] | None = None,
    score_col: str = "score",
    label_col: str = "label",
) -> DataFrame:
    """F1 of ``score > t`` against the labels, for each threshold ``t``.

    One pass over the rows: each row records how many thresholds lie strictly
    below its score, and rows are counted per (that number, label), at most
    ``len(thresholds) + 1`` groups. Each group then contributes its counts to
    every threshold it lies above (an explode over that small table), giving
    ``tp`` and ``fp`` per threshold; ``fn`` is the positives not above.
    ``f1 = 2tp / (2tp + fp + fn)``, 0 when undefined.
    """
    grid = sorted(float(t) for t in thresholds) if thresholds is not None else threshold_grid()
    spark = scored.sparkSession
    score = F.col(score_col).cast("double")
    below = sum((F.when(score > F.lit(float(t)), F.lit(1)).otherwise(F.lit(0)) for t in grid), F.lit(0))
    counts = scored.groupBy(below.alias("above")).agg(
        F.count_if(F.col(label_col) == 1).cast("long").alias("pos"),
        F.count_if(F.col(label_col) != 1).cast("long").alias("neg"),
    )
    positives = counts.agg(F.coalesce(F.sum("pos"), F.lit(0)).cast("long")).scalar()
    per_threshold = (
        counts.where(F.col("above") > 0)
        .select(F.explode(F.sequence(F.lit(0), F.col("above") - 1)).alias("i"), "pos", "neg")
        .groupBy("i")
        .agg(F.sum("pos").alias("tp"), F.sum("neg").alias("fp"))
    )
    index = spark.createDataFrame([(i, float(t)) for i, t in enumerate(grid)], "i INT, threshold DOUBLE")
    # At most len(grid) rows on each side: a broadcast equi-join.
    joined = index.join(F.broadcast(per_threshold), "i", "left")
    tp = F.coalesce(F.col("tp"), F.lit(0))
    fp = F.coalesce(F.col("fp"), F.lit(0))
    fn = positives - tp
    denominator = 2 * tp + fp + fn
    f1 = F.when(denominator > 0, (2 * tp).cast("double") / denominator.cast("double")).otherwise(F.lit(0.0))
    return joined.select("threshold", f1.alias("f1"))
