"""The scoring run: from the three tables to written decisions.

1. Build the training and scoring matrices (features once per distinct point,
   checkpointed to cut the lineage before any model work).
2. Cross-validate class-weighted boosted trees over stratified folds, recording
   each fold's best round and out-of-fold scores; report the threshold F1
   curve of those scores (it never chooses the cutoff).
3. Refit on all training rows, score every distinct candidate, flag the top
   fraction and write ``acct,label`` decisions in account order.

The cross-validated F1 is optimistic: folds split rows, not accounts, so
copies of one alert can sit on both sides, and the unlabeled candidates are
both the negatives and the accounts scored.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.operators.account_keys import account_keys, both_ends
from ledgerwatch.operators.ledger import horizon_value, prepare_ledger
from ledgerwatch.operators.observations import BACKDATING_OFFSETS, observation_keys
from ledgerwatch.operators.ranking import flag_top_fraction, ordered_decisions, threshold_f1_curve
from ledgerwatch.operators.summaries import HOLDER, LedgerDays, summarize
from ledgerwatch.plans.features import FeatureMatrices, feature_matrices, key_features
from ledgerwatch.plans.model import BoostingParams, Fitted, cross_validate, fit_final, model_inputs, training_rows, with_score
from ledgerwatch.sources.decisions import read_decisions, write_decisions


def features_by_short_key(days: LedgerDays, points: DataFrame) -> DataFrame:
    """``key_features`` of the points, joined and shuffled by short keys: features only tell accounts apart.

    Points without an account or a day are left out; they have no transfers.
    """
    _, key = account_keys(both_ends(days.pairs).union(points.select("acct")))
    pairs = days.pairs.withColumns({side: key(side) for side in ("from_acct", "to_acct")})
    short = LedgerDays(pairs, days.hours.withColumn(HOLDER, key(HOLDER))).checkpoint()
    named = points.select("acct", key("acct").alias("key"), "event_date")
    found = key_features(short, named.select(F.col("key").alias("acct"), "event_date"))
    return named.join(found.withColumnRenamed("acct", "key"), ["key", "event_date"]).select("acct", *found.columns[1:])


def checkpointed_matrices(
    ledger: DataFrame,
    alerts: DataFrame,
    candidates: DataFrame,
    offsets: Sequence[int] = BACKDATING_OFFSETS,
    horizon: int | None = None,
    days: LedgerDays | None = None,
) -> FeatureMatrices:
    """``feature_matrices`` with the ledger summaries and the per-point features materialised once in the checkpoint folder.

    ``days`` may hold the summaries of this ledger, if they are there already.
    """
    day = horizon_value(ledger) if horizon is None else F.lit(horizon).cast("long")
    keys = observation_keys(alerts, candidates, day, offsets).checkpoint()
    if days is None:
        per_key = features_by_short_key(summarize(prepare_ledger(ledger), keys).checkpoint(), keys)
    else:
        per_key = key_features(days, keys)
    per_key = per_key.checkpoint()
    return feature_matrices(ledger, alerts, candidates, offsets, per_key=per_key, horizon=horizon)


@dataclass
class TrainedScores:
    """Everything the learner produced for one run."""

    folds: list[Fitted]
    out_of_fold: DataFrame
    f1_curve: DataFrame
    final_model: Fitted
    candidates: DataFrame  # acct and features, as the model sees them
    decisions: DataFrame


def validate(matrices: FeatureMatrices, params: BoostingParams = BoostingParams()) -> tuple[DataFrame, list[Fitted], DataFrame]:
    """Training rows, fold models and out-of-fold scores."""
    features = matrices.feature_cols
    rows = training_rows(model_inputs(matrices.train, features), features, params)
    folds, scores = cross_validate(rows, params, [tuple(range(len(features)))])
    return rows, folds[0], scores.drop("variant")


def refit_and_flag(matrices: FeatureMatrices, rows: DataFrame, folds: list[Fitted], params: BoostingParams) -> tuple[Fitted, DataFrame, DataFrame]:
    """The model fitted on all training rows, the candidates' features, and acct, score and label of every candidate."""
    features = matrices.feature_cols
    final = fit_final(rows, [f.best_round for f in folds], params, len(features))
    candidates = model_inputs(matrices.predict, features).select("acct", F.array(*features).alias("features")).checkpoint()
    # Counting, finding the cutoff and returning the rows all read the scores.
    scores = with_score(candidates, [final]).checkpoint()
    return final, candidates, flag_top_fraction(scores, params.topk_pct, "score", "label")


def train_and_flag(matrices: FeatureMatrices, params: BoostingParams = BoostingParams()) -> TrainedScores:
    """Cross-validate, refit, score and flag; ``decisions`` has acct, score and label of every candidate."""
    rows, folds, out_of_fold = validate(matrices, params)
    final, candidates, decisions = refit_and_flag(matrices, rows, folds, params)
    curve = threshold_f1_curve(out_of_fold, params.thresholds)
    return TrainedScores(folds, out_of_fold, curve, final, candidates, decisions)


def alert_scoring_run(
    ledger: DataFrame,
    alerts: DataFrame,
    candidates: DataFrame,
    output_dir: str,
    params: BoostingParams = BoostingParams(),
    offsets: Sequence[int] = BACKDATING_OFFSETS,
) -> DataFrame:
    """The whole job: features, learner, top-fraction flags, decisions written to ``output_dir``.

    Returns the decisions as written (read back from the CSV files).
    """
    matrices = checkpointed_matrices(ledger, alerts, candidates, offsets)
    trained = train_and_flag(matrices, params)
    write_decisions(ordered_decisions(trained.decisions, "label"), output_dir)
    return read_decisions(ledger.sparkSession, output_dir)
