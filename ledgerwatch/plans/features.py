"""Feature matrices: every observation point with its 63 computed features.

Features depend only on ``(acct, event_date)``, so they are computed once per
distinct key over the union of training and scoring points, then joined back
to each matrix. A key listed twice (a candidate repeated, or a candidate that is
also an alert point on the same day) keeps both rows in the training matrix,
but its features are never doubled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.operators.derived import (
    DERIVED_COLUMNS,
    RELATIVE_COLUMNS,
    add_derived,
    add_relative,
    population_means,
)
from ledgerwatch.operators.flows import INFLOW_COLUMNS, OUTFLOW_COLUMNS, received_side, sent_side
from ledgerwatch.operators.graph import GRAPH_COLUMNS, graph_features
from ledgerwatch.operators.history import HISTORY_COLUMNS, history_features
from ledgerwatch.operators.ledger import horizon_value, prepare_ledger
from ledgerwatch.operators.observations import (
    BACKDATING_OFFSETS,
    observation_keys,
    scoring_observations,
    training_observations,
)
from ledgerwatch.operators.stability import STABILITY_COLUMNS, interval_gaps, stability_from
from ledgerwatch.operators.summaries import LedgerDays, summarize

KEY = ("acct", "event_date")
POINT_COLUMNS = ("acct", "event_date", "label")

# The 45 per-point features before derivation, in matrix order.
BASE_FEATURES = OUTFLOW_COLUMNS + INFLOW_COLUMNS + HISTORY_COLUMNS + STABILITY_COLUMNS + GRAPH_COLUMNS
# All 63 computed columns, in matrix order.
FEATURE_COLUMNS = BASE_FEATURES + DERIVED_COLUMNS + RELATIVE_COLUMNS
# Kept in the matrix for reference but not a model input: a calendar day, not behaviour.
NON_MODEL_COLUMNS = ("first_txn_date_out",)
MODEL_FEATURES = tuple(c for c in FEATURE_COLUMNS if c not in NON_MODEL_COLUMNS)

_LONG_FEATURES = {
    "txn_cnt_out_30d", "unique_to_30d", "txn_cnt_out_7d", "unique_to_7d", "txn_cnt_out_1d",
    "txn_cnt_in_30d", "unique_from_30d", "txn_cnt_in_7d", "unique_from_7d", "txn_cnt_in_1d",
    "history_active_days", "first_txn_date_out", "out_degree", "in_degree",
}


def _zero(col: str):
    kind = "long" if col in _LONG_FEATURES else "double"
    return F.coalesce(F.col(col), F.lit(0).cast(kind)).cast(kind).alias(col)


def assemble_features(flagged: DataFrame | LedgerDays, keys: DataFrame) -> DataFrame:
    """Every key with its 45 base features, nulls filled with 0.

    ``keys`` holds distinct ``(acct, event_date)``. Graph features join on the
    account alone.
    """
    days = summarize(flagged)
    sent = sent_side(days, keys)
    per_key = [
        sent.select(*KEY, *OUTFLOW_COLUMNS),
        received_side(days, keys).select(*KEY, *INFLOW_COLUMNS),
        history_features(days, keys),
        stability_from(sent, interval_gaps(days, keys)),
    ]
    out = keys.select(*KEY)
    for part in per_key:
        out = out.join(part, list(KEY), "left")
    out = out.join(graph_features(days.pairs).where(F.col("acct").isNotNull()), "acct", "left")
    return out.select(*KEY, *[_zero(c) for c in BASE_FEATURES])


def key_features(flagged: DataFrame | LedgerDays, keys: DataFrame) -> DataFrame:
    """Base and derived features per distinct key (everything but population scaling)."""
    return add_derived(assemble_features(flagged, keys))


@dataclass
class FeatureMatrices:
    """Aligned training and scoring matrices (66 columns each) and the model inputs."""

    train: DataFrame
    predict: DataFrame
    feature_cols: tuple[str, ...]
    means: DataFrame


def feature_matrices(
    ledger: DataFrame,
    alerts: DataFrame,
    candidates: DataFrame,
    offsets: Sequence[int] = BACKDATING_OFFSETS,
    per_key: DataFrame | None = None,
    horizon: int | None = None,
) -> FeatureMatrices:
    """Build the training and scoring matrices from the three raw tables.

    ``per_key`` may hold precomputed ``key_features`` (for example a
    checkpointed copy) to avoid recomputing them for each matrix. ``horizon`` is the
    day of unlabeled and scoring points, by default the ledger's last.
    """
    flagged = prepare_ledger(ledger)
    horizon = horizon_value(ledger) if horizon is None else F.lit(horizon).cast("long")
    training = training_observations(alerts, candidates, horizon, offsets)
    scoring = scoring_observations(candidates, horizon)
    if per_key is None:
        per_key = key_features(flagged, observation_keys(alerts, candidates, horizon, offsets))
    body = BASE_FEATURES + DERIVED_COLUMNS
    train_base = training.join(per_key, list(KEY), "left").select(
        *POINT_COLUMNS, *[_zero(c) for c in body]
    )
    predict_base = scoring.join(per_key, list(KEY), "left").select(*POINT_COLUMNS, *[_zero(c) for c in body])
    means = population_means(train_base)
    return FeatureMatrices(
        train=add_relative(train_base, means),
        predict=add_relative(predict_base, means),
        feature_cols=MODEL_FEATURES,
        means=means,
    )
