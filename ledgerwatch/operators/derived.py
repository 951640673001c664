"""Derived feature columns: ratios, net flows, growth, shares and population scaling.

All inputs are zero-filled feature columns; every division carries the
``EPSILON`` guard, so an account with no activity gets 0 and an account with a
numerator but no denominator gets a very large value, as the model expects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions import EPSILON, guarded_ratio

WINDOW_RATIO_COLUMNS = (
    "ratio_sum_out_7d_vs_30d", "ratio_cnt_out_7d_vs_30d", "ratio_sum_in_7d_vs_30d", "ratio_unique_from_7d_vs_30d",
)
NET_FLOW_COLUMNS = ("net_flow_7d", "net_flow_30d")
GROWTH_COLUMNS = ("growth_sum_out_7d", "growth_cnt_out_7d", "growth_sum_in_7d")
FLOW_SHARE_COLUMNS = ("inflow_ratio_7d", "outflow_ratio_7d")
DIVERSITY_COLUMNS = ("unique_ratio_out_7d", "unique_ratio_in_7d")
INTERACTION_COLUMNS = ("night_self_interact",)
DERIVED_COLUMNS = (
    WINDOW_RATIO_COLUMNS + NET_FLOW_COLUMNS + GROWTH_COLUMNS + FLOW_SHARE_COLUMNS + DIVERSITY_COLUMNS
    + INTERACTION_COLUMNS
)

# (column scaled, its population mean, output column)
RELATIVE_SPECS = (
    ("sum_out_30d", "global_sum_out_30d_mean", "rel_sum_out_vs_global"),
    ("txn_cnt_out_30d", "global_cnt_out_30d_mean", "rel_cnt_out_vs_global"),
    ("sum_in_30d", "global_sum_in_30d_mean", "rel_sum_in_vs_global"),
    ("txn_cnt_in_30d", "global_cnt_in_30d_mean", "rel_cnt_in_vs_global"),
)
MEAN_COLUMNS = tuple(mean for _, mean, _ in RELATIVE_SPECS)
RELATIVE_COLUMNS = tuple(out for _, _, out in RELATIVE_SPECS)


def _d(c: str) -> Column:
    return F.col(c).cast("double")


def _growth(recent: str, month: str) -> Column:
    quarter = _d(month) / F.lit(4.0)
    return (_d(recent) - quarter) / (quarter + F.lit(EPSILON))


def window_ratio_columns() -> list[Column]:
    return [
        guarded_ratio("sum_out_7d", "sum_out_30d").alias("ratio_sum_out_7d_vs_30d"),
        guarded_ratio("txn_cnt_out_7d", "txn_cnt_out_30d").alias("ratio_cnt_out_7d_vs_30d"),
        guarded_ratio("sum_in_7d", "sum_in_30d").alias("ratio_sum_in_7d_vs_30d"),
        guarded_ratio("unique_from_7d", "unique_from_30d").alias("ratio_unique_from_7d_vs_30d"),
    ]


def net_flow_columns() -> list[Column]:
    return [
        (_d("sum_in_7d") - _d("sum_out_7d")).alias("net_flow_7d"),
        (_d("sum_in_30d") - _d("sum_out_30d")).alias("net_flow_30d"),
    ]


def growth_columns() -> list[Column]:
    """Last week against a quarter of the 30-day total (a quarter, not 7/30)."""
    return [
        _growth("sum_out_7d", "sum_out_30d").alias("growth_sum_out_7d"),
        _growth("txn_cnt_out_7d", "txn_cnt_out_30d").alias("growth_cnt_out_7d"),
        _growth("sum_in_7d", "sum_in_30d").alias("growth_sum_in_7d"),
    ]


def flow_share_columns() -> list[Column]:
    turnover = _d("sum_in_7d") + _d("sum_out_7d")
    return [
        (_d("sum_in_7d") / (turnover + F.lit(EPSILON))).alias("inflow_ratio_7d"),
        (_d("sum_out_7d") / (turnover + F.lit(EPSILON))).alias("outflow_ratio_7d"),
    ]


def diversity_columns() -> list[Column]:
    return [
        guarded_ratio("unique_to_7d", "txn_cnt_out_7d").alias("unique_ratio_out_7d"),
        guarded_ratio("unique_from_7d", "txn_cnt_in_7d").alias("unique_ratio_in_7d"),
    ]


def interaction_columns() -> list[Column]:
    return [(_d("self_ratio_out_7d") * _d("night_ratio_out_7d")).alias("night_self_interact")]


def derived_columns() -> list[Column]:
    """All 14 derived columns in matrix order."""
    return (
        window_ratio_columns() + net_flow_columns() + growth_columns() + flow_share_columns()
        + diversity_columns() + interaction_columns()
    )


def add_derived(features: DataFrame) -> DataFrame:
    return features.select("*", *derived_columns())


def population_means(training_matrix: DataFrame) -> DataFrame:
    """One row: means over all training rows (repeats and back-dated copies included)."""
    return training_matrix.agg(
        *[F.avg(_d(col)).alias(mean) for col, mean, _ in RELATIVE_SPECS]
    )


def relative_columns(means: DataFrame) -> list[Column]:
    """The four scaled columns, reading the means through one scalar subquery."""
    packed = means.select(F.struct(*MEAN_COLUMNS).alias("m")).scalar()
    return [
        (_d(col) / (packed.getField(mean) + F.lit(EPSILON))).alias(out) for col, mean, out in RELATIVE_SPECS
    ]


def add_relative(matrix: DataFrame, means: DataFrame) -> DataFrame:
    return matrix.select("*", *relative_columns(means))
