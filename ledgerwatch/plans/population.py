"""Which model features have shifted across the bank's own accounts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.operators.account_keys import account_keys, both_ends
from ledgerwatch.operators.derived import RELATIVE_COLUMNS
from ledgerwatch.operators.ledger import prepare_ledger
from ledgerwatch.operators.summaries import summarize
from ledgerwatch.plans.evaluation import own_accounts
from ledgerwatch.plans.features import MODEL_FEATURES, key_features
from ledgerwatch.plans.model import model_inputs

FEATURES = [name for name in MODEL_FEATURES if name not in RELATIVE_COLUMNS]
POINTS = 500


def quantiles_on(ledger: DataFrame, day: int) -> list[np.ndarray] | None:
    """For each feature ``POINTS`` evenly spread quantiles over all accounts as of ``day``, then median and 95th percentile."""
    past = ledger.filter(F.col("txn_date") <= day)
    keys = own_accounts(past).select("acct", F.lit(day).cast("long").alias("event_date")).checkpoint()
    rows = model_inputs(key_features(summarize(prepare_ledger(past)).checkpoint(), keys), FEATURES)
    shares = F.array(*[F.lit((k + 0.5) / POINTS) for k in range(POINTS)], F.lit(0.5), F.lit(0.95))
    found = rows.agg(*[F.percentile_approx(F.round(name, 4), shares, 20 * POINTS).alias(name) for name in FEATURES]).first()
    return None if found[0] is None else [np.array(x) for x in found]


def largest_gap(one: np.ndarray, other: np.ndarray) -> float:
    """The largest difference between the shares of two samples at or below any value, from their quantiles."""
    values = np.union1d(one, other)
    return float(np.abs(np.searchsorted(one, values, "right") / len(one) - np.searchsorted(other, values, "right") / len(other)).max())


def population_drift(ledger: DataFrame, days: int = 30) -> DataFrame:
    """One row for each feature: how far its distribution moved in the last ``days`` days, and its middle and high values.

    Every own account is observed on both days, from what the ledger held by then.
    Quantile sketches merge across tasks and are all that reaches the driver: they
    place a value within 0.0001 of its rank, so ``drift`` is off by at most 0.003. No
    rows if either day has no account.
    """
    last = ledger.agg(F.max("txn_date")).first()[0]
    _, key = account_keys(both_ends(ledger))
    ledger = ledger.withColumns({side: key(side) for side in ("from_acct", "to_acct")})  # features only tell accounts apart
    both = [quantiles_on(ledger, day) for day in (last - days, last)] if last is not None else [None]
    rows = []
    if None not in [x if x is None else 0 for x in both]:
        for name, then, now in zip(FEATURES, *both, strict=True):
            ends = [float(x[k]) for k in (POINTS, POINTS + 1) for x in (then, now)]
            rows.append((name, largest_gap(then[:POINTS], now[:POINTS]), *ends))
    schema = "feature string, drift double, median_then double, median_now double, p95_then double, p95_now double"
    return ledger.sparkSession.createDataFrame(rows, schema)
