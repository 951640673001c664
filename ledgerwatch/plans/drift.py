"""Per-day feature profiles of the observation matrices.

A broken or late ledger feed shows up as a day whose points have feature
means and spreads far from their neighbours' (for instance every outflow count
near zero). ``feature_drift_by_day`` profiles every model feature per
observation day in one pass: a single grouped aggregation with map-side
partial aggregates (at most one group per calendar day), which is then turned
into one row per (day, feature). The matrix rows are never exploded per
feature.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.plans.model import numeric_feature


def feature_drift_by_day(matrix: DataFrame, feature_cols: Sequence[str], by: Sequence[str] = ("event_date",)) -> DataFrame:
    """``(*by, feature, rows, mean, stddev)`` for each model feature of ``matrix``.

    Feature values are read as the learner reads them (unparsable, null and NaN
    as 0). ``stddev`` is the sample standard deviation, null for a day with a
    single point.
    """
    inputs = matrix.select(*by, *[numeric_feature(c).alias(c) for c in feature_cols])
    aggregates = [F.count(F.lit(1)).alias("rows")]
    for i, col in enumerate(feature_cols):
        aggregates.append(F.avg(col).alias(f"mean_{i}"))
        aggregates.append(F.stddev_samp(col).alias(f"stddev_{i}"))
    wide = inputs.groupBy(*by).agg(*aggregates)
    profiles = F.array(
        *[
            F.struct(
                F.lit(col).alias("feature"),
                F.col(f"mean_{i}").alias("mean"),
                F.col(f"stddev_{i}").alias("stddev"),
            )
            for i, col in enumerate(feature_cols)
        ]
    )
    return wide.select(*by, "rows", F.inline(profiles)).select(*by, "feature", "rows", "mean", "stddev")
