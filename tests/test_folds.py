"""Stratified folds and class weights."""

import pytest

from ledgerwatch.operators.folds import class_weights, fold_class_balance, stratified_folds, training_label_counts


def _training(spark, pos, neg, repeat_negatives=False):
    rows = [(f"p{i}", 10, 1) for i in range(pos)] + [(f"n{i}", 20, 0) for i in range(neg)]
    if repeat_negatives:
        rows += [("n0", 20, 0)] * 3
    return spark.createDataFrame(rows, "acct string, event_date long, label long")


def test_fold_sizes_keep_the_class_ratio(spark):
    folded = stratified_folds(_training(spark, 10, 40), buckets=4)
    counts = {(r["fold"], r["label"]): r["n_rows"] for r in fold_class_balance(folded).collect()}
    assert counts == {**{(f, 1): 2 for f in range(5)}, **{(f, 0): 8 for f in range(5)}}


def test_uneven_classes_differ_by_at_most_one(spark):
    folded = stratified_folds(_training(spark, 7, 23, repeat_negatives=True), buckets=3)
    assert folded.count() == 33
    for label, total in ((1, 7), (0, 26)):
        sizes = [r["n_rows"] for r in fold_class_balance(folded).collect() if r["label"] == label]
        assert sum(sizes) == total and max(sizes) - min(sizes) <= 1


def test_folds_are_the_same_on_every_run(spark):
    rows = _training(spark, 10, 40)
    a = sorted(tuple(r) for r in stratified_folds(rows).collect())
    b = sorted(tuple(r) for r in stratified_folds(rows.repartition(3)).collect())
    assert a == b


def test_positive_unlabeled_weight(spark):
    counts = training_label_counts(_training(spark, 10, 40)).first()
    assert (counts["pos"], counts["neg"]) == (10, 40)
    assert counts["pos_weight"] == pytest.approx(3.6)
    weights = {r["label"]: r["weight"] for r in class_weights(_training(spark, 10, 40)).collect()}
    assert weights[1] == pytest.approx(3.6) and weights[0] == 1.0
    none_positive = training_label_counts(_training(spark, 0, 5)).first()
    assert none_positive["pos_weight"] == pytest.approx(4.5)
