"""Properties of the point-in-time features on random small ledgers."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerwatch.operators.ledger import prepare_ledger
from ledgerwatch.plans.features import BASE_FEATURES, key_features
from tests.ledgers import ledger

ACCOUNTS = ["A", "B", "C", "D"]
DAY = 40
# Columns that depend only on days before the point; degrees use the whole ledger.
POINT_IN_TIME = [c for c in BASE_FEATURES if c not in ("out_degree", "in_degree", "degree_ratio")]

row = st.tuples(
    st.sampled_from(ACCOUNTS),
    st.sampled_from(["01", "02"]),
    st.one_of(st.none(), st.sampled_from(ACCOUNTS)),
    st.one_of(st.none(), st.sampled_from(["01", "02"])),
    st.one_of(st.none(), st.sampled_from(["Y", "y", "N", "UNK"])),
    st.sampled_from([1.0, 10.0, 99.5, 1000.0]),
    st.integers(min_value=1, max_value=45),
    st.one_of(st.none(), st.sampled_from(["00:10:00", "06:59:59", "07:00:00", "12:30:00", "23:00:00"])),
    st.one_of(st.none(), st.sampled_from(["TWD", "twd", "USD"])),
)


def _features(spark, rows):
    keys = spark.createDataFrame([(a, DAY) for a in ACCOUNTS], "acct string, event_date long")
    out = key_features(prepare_ledger(ledger(spark, rows)), keys)
    return {r["acct"]: r.asDict() for r in out.collect()}


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(past=st.lists(row, min_size=1, max_size=25), later_days=st.lists(st.integers(0, 5), max_size=6))
def test_later_transfers_change_nothing_before_the_point(spark, past, later_days):
    # Made-up ledgers; later rows copy earlier ones onto or after the observation day.
    later = [r[:6] + (DAY + d,) + r[7:] for r, d in zip(past, later_days)]
    base = _features(spark, past)
    moved = _features(spark, past + later)
    for acct in ACCOUNTS:
        for col in POINT_IN_TIME:
            assert base[acct][col] == moved[acct][col] or abs(base[acct][col] - moved[acct][col]) < 1e-9, (acct, col)
        for direction in ("out", "in"):
            one, seven, thirty = (base[acct][f"txn_cnt_{direction}_{w}d"] for w in (1, 7, 30))
            assert 0 <= one <= seven <= thirty
