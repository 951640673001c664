"""The learner: class-weighted boosted trees with stratified cross-validation.

The features of all rows are computed and scored across the cluster. Each model
is fitted in a task of its own, all folds side by side, on at most about
``BoostingParams.rows_per_fit`` labelled rows; every training row and every
candidate is then scored where it lies.

A fold's best round is the one with the lowest validation log-loss; the search
stops once ``early_stopping_rounds`` rounds pass without a new minimum. The final
model has ``max(min_final_estimators, floor(mean(best rounds)))`` trees.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions import threshold_grid
from ledgerwatch.operators.boosting import TreeParams, Trees, fit
from ledgerwatch.operators.folds import PU_ALPHA, stratified_folds
from ledgerwatch.operators.ranking import TOP_FRACTION


@dataclass(frozen=True)
class BoostingParams:
    """Learner settings; the defaults are those of the scoring job.

    ``rows_per_fit`` bounds the labelled rows that fit one model: of a larger
    training matrix, a seeded hash of the key picks about that many, the same share
    of each class. All rows are scored, whatever their number.
    """

    pu_alpha: float = PU_ALPHA
    n_estimators: int = 2000
    min_final_estimators: int = 100
    early_stopping_rounds: int = 150
    trees: TreeParams = TreeParams()
    rows_per_fit: int = 20_000
    seed: int = 42
    n_splits: int = 5
    topk_pct: float = TOP_FRACTION
    thresholds: tuple[float, ...] = field(default_factory=lambda: tuple(threshold_grid()))


@dataclass(frozen=True)
class Fit:
    """A model to fit: without ``fold``, which then decides the best round, on the features numbered ``columns``."""

    fold: int | None
    columns: tuple[int, ...]
    rounds: int
    trees: TreeParams


@dataclass
class Fitted:
    trees: Trees
    best_round: int
    columns: tuple[int, ...]

    def probability(self, rows: np.ndarray) -> np.ndarray:
        return self.trees.first(self.best_round).probability(rows[:, self.columns])


def numeric_feature(col: str) -> Column:
    """A feature value as a double: unparsable text, null and NaN become 0."""
    value = F.col(col).try_cast("double")
    return F.coalesce(F.nanvl(value, F.lit(0.0)), F.lit(0.0))


def model_inputs(matrix: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """The model columns of a matrix parsed to doubles (bad, null and NaN as 0)."""
    keep = [c for c in ("acct", "event_date", "label") if c in matrix.columns]
    return matrix.select(*keep, *[numeric_feature(c).alias(c) for c in feature_cols])


def training_rows(inputs: DataFrame, feature_cols: Sequence[str], params: BoostingParams) -> DataFrame:
    """(acct, event_date, label, fold, features) of every training row, checkpointed for the fits and the scoring."""
    folded = stratified_folds(inputs, params.n_splits, params.seed)
    return folded.select("acct", "event_date", "label", "fold", F.array(*feature_cols).alias("features")).checkpoint()


def final_tree_count(best_rounds: Sequence[int], minimum: int) -> int:
    """``max(minimum, floor(mean(best_rounds)))``."""
    return max(minimum, int(sum(best_rounds) / len(best_rounds))) if best_rounds else minimum


def one_task_each(rows: DataFrame, models: int) -> DataFrame:
    """Deal rows to as many tasks as there are models, by their number in ``model``.

    Hashes or sampled ranges could put several models into one task, which would then fit them one after the other.
    """
    return rows.repartitionById(models, F.col("model"))


def fit_models(rows: DataFrame, fits: Sequence[Fit], params: BoostingParams) -> list[Fitted]:
    """Fit all models at once, each in a task of its own."""
    share = params.rows_per_fit / max(rows.count(), 1)
    draw = F.pmod(F.xxhash64(F.lit(params.seed), "acct", "event_date"), F.lit(1 << 30)) / float(1 << 30)
    chosen = rows.filter(draw < share).withColumn("model", F.explode(F.sequence(F.lit(0), F.lit(len(fits) - 1))))

    def fit_one(found: pd.DataFrame) -> pd.DataFrame:
        number = int(found["model"].iat[0])
        own = fits[number]
        found = found.sort_values(["acct", "event_date", "label"])
        features = np.stack(found["features"])[:, own.columns]
        labels = (found["label"] == 1).to_numpy(float)
        held = (found["fold"] == own.fold).to_numpy() if own.fold is not None else np.zeros(len(found), bool)
        positives = labels[~held].sum()
        weight = params.pu_alpha * ((~held).sum() - positives) / max(positives, 1)
        trees, best = fit(
            features[~held], labels[~held], np.where(labels[~held] == 1, weight, 1.0), own.rounds, own.trees,
            (features[held], labels[held]) if own.fold is not None else None, params.early_stopping_rounds,
        )
        return pd.DataFrame({"model": [number], "fitted": [pickle.dumps(Fitted(trees, best, own.columns))]})

    found = dict(one_task_each(chosen, len(fits)).groupBy("model").applyInPandas(fit_one, "model int, fitted binary").collect())
    inner = 2**params.trees.max_depth - 1
    none = Trees(0.0, np.zeros((0, inner), np.int16), np.zeros((0, inner)), np.zeros((0, 2 * inner + 1)))
    return [pickle.loads(found[k]) if k in found else Fitted(none, 1, f.columns) for k, f in enumerate(fits)]


def with_score(rows: DataFrame, models: Sequence[Fitted], model: str | None = None) -> DataFrame:
    """Replace ``features`` by ``score``, the positive-class probability of the model that column ``model`` numbers (or the first)."""
    shared = rows.sparkSession.sparkContext.broadcast(models)  # a few thousand small trees at most
    kept = [f for f in rows.schema.fields if f.name != "features"]

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            features, scores = batch.pop("features"), np.zeros(len(batch))
            number = batch[model].to_numpy() if model else np.zeros(len(batch), int)
            for k in np.unique(number):
                scores[number == k] = shared.value[k].probability(np.stack(features[number == k]))
            yield batch.assign(score=scores)

    return rows.mapInPandas(score, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept) + ", score double")


def cross_validate(
    rows: DataFrame, params: BoostingParams, columns: Sequence[tuple[int, ...]], trees: Sequence[TreeParams] | None = None
) -> tuple[list[list[Fitted]], DataFrame]:
    """Fold models for each variant, and out-of-fold scores of all rows with its number in ``variant``.

    A variant is a set of feature numbers and, if ``trees`` are given, their settings at the same place.
    """
    variants = list(zip(columns, trees or [params.trees] * len(columns), strict=True))
    fits = [Fit(fold, own, params.n_estimators, tree) for own, tree in variants for fold in range(params.n_splits)]
    models = fit_models(rows, fits, params)
    each = rows.withColumn("variant", F.explode(F.sequence(F.lit(0), F.lit(len(columns) - 1))))
    scored = with_score(each.withColumn("model", F.col("variant") * params.n_splits + F.col("fold")), models, "model")
    folds = [models[k : k + params.n_splits] for k in range(0, len(models), params.n_splits)]
    return folds, scored.select("variant", "acct", "event_date", "label", "fold", "score").checkpoint()


def fit_final(rows: DataFrame, best_rounds: Sequence[int], params: BoostingParams, features: int) -> Fitted:
    """The model that scores candidates, fitted on all folds."""
    rounds = final_tree_count(best_rounds, params.min_final_estimators)
    return fit_models(rows, [Fit(None, tuple(range(features)), rounds, params.trees)], params)[0]
