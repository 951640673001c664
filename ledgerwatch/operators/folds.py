"""Training rows for the learner: label counts, class weights and stratified folds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Positive-unlabeled weight factor: positives weigh alpha * negatives / positives.
PU_ALPHA = 0.9


def training_label_counts(rows: DataFrame, alpha: float = PU_ALPHA, label_col: str = "label") -> DataFrame:
    """One row: ``pos``, ``neg`` (repeats counted) and ``pos_weight = alpha * neg / max(pos, 1)``."""
    counts = rows.agg(
        F.count_if(F.col(label_col) == 1).cast("long").alias("pos"),
        F.count_if(F.col(label_col) == 0).cast("long").alias("neg"),
    )
    return counts.select(
        "pos",
        "neg",
        (F.lit(float(alpha)) * F.col("neg").cast("double") / F.greatest(F.col("pos"), F.lit(1)).cast("double")).alias(
            "pos_weight"
        ),
    )


def positive_weight(rows: DataFrame, alpha: float = PU_ALPHA, label_col: str = "label") -> Column:
    """The positive class weight of ``rows`` as a scalar-subquery column."""
    return training_label_counts(rows, alpha, label_col).select("pos_weight").scalar()


def class_weights(rows: DataFrame, alpha: float = PU_ALPHA, label_col: str = "label") -> DataFrame:
    """Add ``weight``: the positive weight on label-1 rows, 1.0 on the others."""
    weight = F.when(F.col(label_col) == 1, positive_weight(rows, alpha, label_col)).otherwise(F.lit(1.0))
    return rows.withColumn("weight", weight.cast("double"))


def stratified_folds(
    rows: DataFrame,
    n_splits: int = 5,
    seed: int = 42,
    key_cols: tuple[str, ...] = ("acct", "event_date"),
    label_col: str = "label",
    buckets: int = 4096,
) -> DataFrame:
    """Add ``fold`` in ``0..n_splits-1`` so that each label's fold sizes differ by at most 1.

    Rows are put in a seeded pseudo-random order (a hash of the seed and the
    key), numbered within each label and dealt round-robin to the folds. The
    numbering never sorts a whole class in one task: rows are first spread over
    ``buckets`` hash buckets per label, numbered inside each bucket, and
    shifted by the sizes of the earlier buckets, read from a table of at most
    ``2 * buckets`` counts. Rows with identical keys are interchangeable, so the
    result is the same on every run.
    """
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in key_cols])
    with_bucket = rows.withColumn("__h", h).withColumn("__bucket", F.pmod(F.col("__h"), F.lit(buckets)))
    within = Window.partitionBy(label_col, "__bucket").orderBy("__h", *key_cols)
    numbered = with_bucket.withColumn("__rn", F.row_number().over(within) - 1)
    sizes = with_bucket.groupBy(label_col, "__bucket").agg(F.count(F.lit(1)).alias("__size"))
    before = Window.partitionBy(label_col).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        label_col, "__bucket", F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__offset")
    )
    # At most 2 * buckets rows: safe to broadcast.
    ranked = numbered.join(F.broadcast(offsets), [label_col, "__bucket"], "inner")
    fold = F.pmod(F.col("__offset") + F.col("__rn"), F.lit(n_splits)).cast("int")
    return ranked.withColumn("fold", fold).drop("__h", "__bucket", "__rn", "__offset")


def fold_class_balance(folded: DataFrame, label_col: str = "label") -> DataFrame:
    """Rows per (fold, label)."""
    return folded.groupBy("fold", label_col).agg(F.count(F.lit(1)).cast("long").alias("n_rows"))
