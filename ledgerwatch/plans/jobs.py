"""Table-level jobs: each reads the three tables from a data folder and returns one report.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds
``acct_transaction``, ``acct_alert`` and ``acct_predict`` as Parquet (or CSV)
files, and returns a DataFrame. Feature values are computed in full double
precision; reports round doubles to ``REPORT_DECIMALS`` places so that results
are stable across partitionings (sums of doubles depend on their order).
"""

from __future__ import annotations

import uuid
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from ledgerwatch.operators import derived, lookback, proximity, split_payments as split_payments_op
from ledgerwatch.operators.dense_groups import dense_account_groups as dense_groups_op
from ledgerwatch.operators.dwell_time import dwell_times
from ledgerwatch.operators.flows import flow_amounts
from ledgerwatch.operators.flows import inflow_features as inflow_op
from ledgerwatch.operators.flows import outflow_features as outflow_op
from ledgerwatch.operators.flows import sent_amounts_by_window as sent_amounts_op
from ledgerwatch.operators.folds import class_weights as class_weights_op
from ledgerwatch.operators.folds import fold_class_balance as fold_class_balance_op
from ledgerwatch.operators.folds import stratified_folds as stratified_folds_op
from ledgerwatch.operators.folds import training_label_counts as training_label_counts_op
from ledgerwatch.operators.graph import account_in_degrees as in_degrees_op
from ledgerwatch.operators.graph import account_out_degrees as out_degrees_op
from ledgerwatch.operators.graph import graph_features as graph_op
from ledgerwatch.operators.history import history_features as history_op
from ledgerwatch.operators.ledger import (
    horizon_value,
    normalize_transactions as normalize_op,
    prepare_ledger,
    transaction_flags as flags_op,
)
from ledgerwatch.operators.ledger import ledger_horizon as ledger_horizon_op
from ledgerwatch.operators.money_trail import money_trail
from ledgerwatch.operators.observations import (
    backdated_observations as backdated_op,
    distinct_positives as distinct_positives_op,
    duplicate_observation_keys as duplicate_keys_op,
    observation_keys as observation_keys_op,
    positive_observations as positive_op,
    scoring_observations as scoring_op,
    training_observations as training_op,
    unlabeled_observations as unlabeled_op,
)
from ledgerwatch.operators.round_trips import round_trips as round_trips_op
from ledgerwatch.operators.stability import (
    burstiness_features as burstiness_op,
    concentration_features as concentration_op,
    interval_features as interval_op,
    stability_features as stability_op,
    transfer_gaps as transfer_gaps_op,
)
from ledgerwatch.operators.hot_accounts import hot_account_report as hot_account_report_op
from ledgerwatch.operators.summaries import LedgerDays, summarize
from ledgerwatch.plans.calibration import calibrate
from ledgerwatch.plans.case_files import write_case_files
from ledgerwatch.plans.drift import feature_drift_by_day as feature_drift_op
from ledgerwatch.plans.features import assemble_features as assemble_op
from ledgerwatch.plans.features import MODEL_FEATURES
from ledgerwatch.plans.model import BoostingParams, model_inputs as model_inputs_op
from ledgerwatch.plans.evaluation import ablation, backtest, explain_flags
from ledgerwatch.plans.population import population_drift as population_drift_op
from ledgerwatch.plans.scoring_run import TrainedScores, checkpointed_matrices, train_and_flag as train_and_flag_op, validate
from ledgerwatch.plans.tuning import tune
from ledgerwatch.operators.ranking import ordered_decisions, threshold_f1_curve
from ledgerwatch.session import ensure_checkpoint_dir
from ledgerwatch.sources.decisions import read_decisions, write_decisions
from ledgerwatch.sources.intake import intake_counts, load_ledger
from ledgerwatch.sources.tables import TRANSACTIONS_TABLE, load_inputs, table_path
from ledgerwatch.streaming.alert_hits import write_alert_hits
from ledgerwatch.streaming.ledger_stream import read_ledger_stream

REPORT_DECIMALS = 6
KEY = ["acct", "event_date"]
SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """DuckDB text stating what the job ``name`` returns, over views named after the tables."""
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def rounded(df: DataFrame, decimals: int = REPORT_DECIMALS) -> DataFrame:
    """Round every double column to ``decimals`` places; other columns pass through."""
    return df.select(
        *[
            F.round(F.col(f.name), decimals).alias(f.name)
            if isinstance(f.dataType, (DoubleType, FloatType))
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


class _Inputs:
    """The three tables of a folder and the values most jobs derive from them."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.ledger, self.alerts, self.candidates = load_inputs(spark, data_dir)
        self.horizon = horizon_value(self.ledger)

    @property
    def flagged(self) -> DataFrame:
        return prepare_ledger(self.ledger)

    def summed(self) -> tuple[LedgerDays, DataFrame]:
        """The ledger summaries that all points need, and the points."""
        ensure_checkpoint_dir(self.ledger.sparkSession)
        keys = self.keys.checkpoint()
        return summarize(self.flagged, keys).checkpoint(), keys

    @property
    def keys(self) -> DataFrame:
        return observation_keys_op(self.alerts, self.candidates, self.horizon)

    @property
    def training(self) -> DataFrame:
        return training_op(self.alerts, self.candidates, self.horizon)


# Sources and ledger preparation.

def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger, bound and typed by column name."""
    return _Inputs(spark, data_dir).ledger


def read_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _Inputs(spark, data_dir).alerts


def read_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _Inputs(spark, data_dir).candidates


def normalize_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_op(_Inputs(spark, data_dir).ledger)


def transaction_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return flags_op(normalize_op(_Inputs(spark, data_dir).ledger))


def ledger_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger_horizon_op(_Inputs(spark, data_dir).ledger)


# Observation points.

def positive_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return positive_op(_Inputs(spark, data_dir).alerts)


def backdated_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return backdated_op(positive_op(_Inputs(spark, data_dir).alerts))


def distinct_positives(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_positives_op(positive_op(_Inputs(spark, data_dir).alerts))


def unlabeled_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = _Inputs(spark, data_dir)
    return unlabeled_op(inputs.candidates, inputs.horizon)


def training_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _Inputs(spark, data_dir).training


def scoring_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = _Inputs(spark, data_dir)
    return scoring_op(inputs.candidates, inputs.horizon)


def observation_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return _Inputs(spark, data_dir).keys


def duplicate_observation_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_keys_op(_Inputs(spark, data_dir).training)


# Look-back joins.

def outgoing_lookback_join(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = _Inputs(spark, data_dir)
    return lookback.outgoing_lookback_join(inputs.ledger, inputs.keys)


def incoming_lookback_join(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = _Inputs(spark, data_dir)
    return lookback.incoming_lookback_join(inputs.ledger, inputs.keys)


def history_join(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = _Inputs(spark, data_dir)
    return lookback.history_join(inputs.ledger, inputs.keys)


# Per-point features.

def sent_amounts_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = _Inputs(spark, data_dir)
    return rounded(sent_amounts_op(inputs.flagged, inputs.keys))


def outflow_features(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = _Inputs(spark, data_dir)
    return rounded(outflow_op(inputs.flagged, inputs.keys))


def inflow_features(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = _Inputs(spark, data_dir)
    return rounded(inflow_op(inputs.flagged, inputs.keys))


def history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = _Inputs(spark, data_dir)
    return rounded(history_op(inputs.flagged, inputs.keys))


def transfer_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = _Inputs(spark, data_dir)
    return transfer_gaps_op(inputs.flagged, inputs.keys)


def interval_features(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = _Inputs(spark, data_dir)
    return rounded(interval_op(inputs.flagged, inputs.keys))


def concentration_features(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = _Inputs(spark, data_dir)
    return rounded(concentration_op(inputs.flagged, inputs.keys))


def burstiness_features(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = _Inputs(spark, data_dir)
    return rounded(burstiness_op(inputs.flagged, inputs.keys))


def stability_features(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = _Inputs(spark, data_dir)
    return rounded(stability_op(inputs.flagged, inputs.keys))


def account_out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return out_degrees_op(_Inputs(spark, data_dir).ledger)


def account_in_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return in_degrees_op(_Inputs(spark, data_dir).ledger)


def graph_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return rounded(graph_op(_Inputs(spark, data_dir).ledger))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = _Inputs(spark, data_dir)
    return rounded(assemble_op(*inputs.summed()))


def _derived_report(spark: SparkSession, data_dir: str, columns, counterparties: bool = False) -> DataFrame:
    """Derived columns from the flows they need: amounts alone, or distinct counterparties too."""
    inputs = _Inputs(spark, data_dir)
    days, keys = inputs.summed()
    if counterparties:
        flows = keys.join(outflow_op(days, keys), KEY, "left").join(inflow_op(days, keys), KEY, "left")
    else:
        flows = flow_amounts(days, keys)
    return rounded(flows.fillna(0).select(*KEY, *columns()))


def window_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return _derived_report(spark, data_dir, derived.window_ratio_columns, True)


def net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return _derived_report(spark, data_dir, derived.net_flow_columns)


def weekly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return _derived_report(spark, data_dir, derived.growth_columns)


def flow_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return _derived_report(spark, data_dir, derived.flow_share_columns)


def counterparty_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    return _derived_report(spark, data_dir, derived.diversity_columns, True)


def night_self_interaction(spark: SparkSession, data_dir: str) -> DataFrame:
    return _derived_report(spark, data_dir, derived.interaction_columns)


# Matrices.

def _matrices(spark: SparkSession, data_dir: str):
    """Both matrices over per-point features materialised once (they feed the rows and the means)."""
    inputs = _Inputs(spark, data_dir)
    ensure_checkpoint_dir(spark)
    return checkpointed_matrices(inputs.ledger, inputs.alerts, inputs.candidates)


def _population(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Amounts of all points, and their means over the training rows."""
    inputs = _Inputs(spark, data_dir)
    ensure_checkpoint_dir(spark)
    amounts = flow_amounts(*inputs.summed()).fillna(0).checkpoint()
    return amounts, derived.population_means(inputs.training.join(amounts, KEY, "left"))


def population_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return rounded(_population(spark, data_dir)[1])


def relative_to_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four scaled columns for every distinct point, using the training means."""
    amounts, means = _population(spark, data_dir)
    return rounded(derived.add_relative(amounts, means).select(*KEY, *derived.RELATIVE_COLUMNS))


def training_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return rounded(_matrices(spark, data_dir).train)


def scoring_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return rounded(_matrices(spark, data_dir).predict)


def feature_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both matrices stacked, with ``matrix`` = 'train' or 'predict' in front."""
    m = _matrices(spark, data_dir)
    train = m.train.select(F.lit("train").alias("matrix"), "*")
    predict = m.predict.select(F.lit("predict").alias("matrix"), "*")
    return rounded(train.unionByName(predict))


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 62 model columns of both matrices as doubles, with ``matrix`` in front."""
    m = _matrices(spark, data_dir)
    train = model_inputs_op(m.train, m.feature_cols).select(F.lit("train").alias("matrix"), "*")
    predict = model_inputs_op(m.predict, m.feature_cols).select(F.lit("predict").alias("matrix"), "*")
    return rounded(train.unionByName(predict))


# Monitoring.

def hot_account_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts holding at least 1 % of ledger rows as payer or payee."""
    return rounded(hot_account_report_op(_Inputs(spark, data_dir).ledger))


def alerted_money_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account that money from alerted accounts could have reached, over how few transfers and how early."""
    ensure_checkpoint_dir(spark)
    ledger, alerts, _ = load_inputs(spark, data_dir)
    return money_trail(ledger, alerts)


def money_dwell_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long received money stays in each account before it is sent on."""
    return dwell_times(load_inputs(spark, data_dir)[0])


def split_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of transfers below 50,000 that together reach it."""
    return split_payments_op.split_payments(load_inputs(spark, data_dir)[0])


def round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money that returns to its sender through other accounts within a week."""
    return round_trips_op(load_inputs(spark, data_dir)[0])


def dense_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closely knit groups of accounts that mostly pay each other."""
    return dense_groups_op(load_inputs(spark, data_dir)[0])


def alert_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """All accounts by how closely transfers tie them to alerted ones."""
    ensure_checkpoint_dir(spark)
    ledger, alerts, _ = load_inputs(spark, data_dir)
    return proximity.alert_proximity(ledger, alerts)


def _new_folder(spark: SparkSession, name: str) -> str:
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def ledger_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ledger into a fresh folder under the session's checkpoint folder, and count its days."""
    return intake_counts(*load_ledger(load_inputs(spark, data_dir)[0], _new_folder(spark, "intake")))


def live_alert_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ledger's files past the alert list, and return the hits once all are read."""
    path, kind = table_path(spark, data_dir, TRANSACTIONS_TABLE)
    output, progress = _new_folder(spark, "alert-hits"), _new_folder(spark, "alert-hits-progress")
    # The pattern lets a table be a single file as well as a folder of files.
    query = write_alert_hits(read_ledger_stream(spark, f"{path}*", kind), load_inputs(spark, data_dir)[1], output, progress, once=True)
    query.awaitTermination()
    return spark.read.parquet(output)


def population_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which model features have shifted across the bank's accounts in the last 30 days."""
    ensure_checkpoint_dir(spark)
    return population_drift_op(load_inputs(spark, data_dir)[0])


def feature_drift_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and spread of each of the 62 model features per matrix and observation day."""
    m = _matrices(spark, data_dir)
    train = m.train.select(F.lit("train").alias("matrix"), "*")
    predict = m.predict.select(F.lit("predict").alias("matrix"), "*")
    drift = feature_drift_op(train.unionByName(predict), m.feature_cols, by=("matrix", "event_date"))
    return rounded(drift)


# Training rows.

def training_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rounded(training_label_counts_op(_Inputs(spark, data_dir).training))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return rounded(class_weights_op(_Inputs(spark, data_dir).training))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return stratified_folds_op(_Inputs(spark, data_dir).training).select("acct", "event_date", "label", "fold")


def fold_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return fold_class_balance_op(stratified_folds_op(_Inputs(spark, data_dir).training))


# The learner. Every report trains anew, on the tables as they are.

def _trained(spark: SparkSession, data_dir: str) -> TrainedScores:
    return train_and_flag_op(_matrices(spark, data_dir))


def fold_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best round of each fold model under the patience rule."""
    _, folds, _ = validate(_matrices(spark, data_dir))
    return spark.createDataFrame([(k, f.best_round) for k, f in enumerate(folds)], "fold INT, best_iteration INT")


def out_of_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate(_matrices(spark, data_dir))[2]


def cross_validated_f1_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return threshold_f1_curve(validate(_matrices(spark, data_dir))[2], BoostingParams().thresholds)


def final_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The refitted model: every split of every tree, with its feature and threshold."""
    trees = _trained(spark, data_dir).final_model.trees
    rows = [
        (int(t) + 1, int(n), MODEL_FEATURES[trees.feature[t, n]], float(trees.threshold[t, n]))
        for t, n in zip(*np.isfinite(trees.threshold).nonzero(), strict=True)
    ]
    return spark.createDataFrame(rows, "round INT, node INT, feature STRING, threshold DOUBLE")


def score_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _trained(spark, data_dir).decisions.select("acct", "score")


def train_and_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return _trained(spark, data_dir).decisions


def alert_scoring_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job; decisions go to a fresh folder under the session's checkpoint folder."""
    output_dir = _new_folder(spark, "decisions")
    write_decisions(ordered_decisions(_trained(spark, data_dir).decisions, "label"), output_dir)
    return read_decisions(spark, output_dir)


def calibrated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each candidate's score and the alert rate observed at such scores; the curve goes to the session's checkpoint folder."""
    return calibrate(_trained(spark, data_dir), load_inputs(spark, data_dir)[1], _new_folder(spark, "calibration"))


def flag_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each feature moved the score of each flagged candidate."""
    return explain_flags(_trained(spark, data_dir), MODEL_FEATURES)


def case_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """With whom each flagged candidate exchanged money; the files go to a fresh folder under the session's checkpoint folder."""
    ledger, alerts, _ = load_inputs(spark, data_dir)
    return write_case_files(ledger, alerts, _trained(spark, data_dir), MODEL_FEATURES, _new_folder(spark, "case-files"))


def tune_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settings of the classifier compared; the best one's decisions go to a fresh folder under the session's checkpoint folder."""
    return tune(_matrices(spark, data_dir), _new_folder(spark, "tuned-decisions"))


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated losses without each group of features."""
    return ablation(_matrices(spark, data_dir))


def alert_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the scoring job would have caught on earlier days."""
    inputs = _Inputs(spark, data_dir)
    ensure_checkpoint_dir(spark)
    return backtest(inputs.ledger, inputs.alerts)
