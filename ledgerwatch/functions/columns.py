"""Scalar column expressions used across the feature operators.

Everything here is a plain ``pyspark.sql.functions`` expression, so it stays in
whole-stage codegen and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Denominator guard added to every ratio feature.
EPSILON = 1e-6

# Night runs from 23:00 through 06:59 (hours 23, 0, 1, ..., 6).
NIGHT_FIRST_HOUR = 23
NIGHT_LAST_HOUR = 6

# Home currency code, compared as exact text ('twd' is not home currency).
HOME_CURRENCY = "TWD"

# Bank codes of the ledger: '01' is the account's own bank, '02' another bank.
OWN_BANK = "01"
OTHER_BANK = "02"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_of_day(txn_time: Column | str = "txn_time") -> Column:
    """Hour written by the first two characters of a ``HH:MM:SS`` time.

    A null time gives null, and a time of one digit is that hour. Anything else whose
    first two characters are not digits (``'9:30:00'``, ``''``) stops the job with an error instead of
    silently becoming null, because a wrong hour would corrupt the night share.
    """
    t = _col(txn_time)
    second = F.substring(t, 2, 1)
    return (
        F.when(t.isNull(), F.lit(None).cast("long"))
        .when(F.substring(t, 1, 1).between("0", "9") & ((second == "") | second.between("0", "9")), F.substring(t, 1, 2).cast("long"))
        .otherwise(F.raise_error(F.concat(F.lit("malformed txn_time: '"), t, F.lit("'"))))
        .cast("long")
    )


def _flag(cond: Column) -> Column:
    """1 when ``cond`` is true, 0 when it is false or null."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def self_transfer_flag(is_self_txn: Column | str = "is_self_txn") -> Column:
    """Self transfer as declared by the bank code (ids are not compared)."""
    return _flag(F.upper(_col(is_self_txn)) == F.lit("Y"))


def night_flag(txn_hour: Column | str = "txn_hour") -> Column:
    h = _col(txn_hour)
    return _flag((h >= NIGHT_FIRST_HOUR) | (h <= NIGHT_LAST_HOUR))


def home_currency_flag(currency_type: Column | str = "currency_type") -> Column:
    return _flag(_col(currency_type) == F.lit(HOME_CURRENCY))


def cross_bank_out_flag(
    from_acct_type: Column | str = "from_acct_type", to_acct_type: Column | str = "to_acct_type"
) -> Column:
    return _flag((_col(from_acct_type) == F.lit(OWN_BANK)) & (_col(to_acct_type) == F.lit(OTHER_BANK)))


def cross_bank_in_flag(
    from_acct_type: Column | str = "from_acct_type", to_acct_type: Column | str = "to_acct_type"
) -> Column:
    return _flag((_col(from_acct_type) == F.lit(OTHER_BANK)) & (_col(to_acct_type) == F.lit(OWN_BANK)))


def guarded_ratio(numerator: Column | str, denominator: Column | str, eps: float = EPSILON) -> Column:
    """``numerator / (denominator + eps)`` as a double, never a division by zero."""
    return _col(numerator).cast("double") / (_col(denominator).cast("double") + F.lit(eps))


def threshold_grid(lo: float = 0.02, hi: float = 0.98, steps: int = 49) -> list[float]:
    """Evenly spaced thresholds ``lo + i * ((hi - lo) / (steps - 1))`` in doubles."""
    if steps < 2:
        return [lo]
    step = (hi - lo) / (steps - 1)
    return [lo + i * step for i in range(steps)]
