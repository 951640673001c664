"""Column expressions shared by the operators. All are Spark built-ins."""

from ledgerwatch.functions.columns import (
    EPSILON,
    HOME_CURRENCY,
    NIGHT_FIRST_HOUR,
    NIGHT_LAST_HOUR,
    OTHER_BANK,
    OWN_BANK,
    cross_bank_in_flag,
    cross_bank_out_flag,
    guarded_ratio,
    home_currency_flag,
    hour_of_day,
    night_flag,
    self_transfer_flag,
    threshold_grid,
)

__all__ = [
    "EPSILON",
    "HOME_CURRENCY",
    "NIGHT_FIRST_HOUR",
    "NIGHT_LAST_HOUR",
    "OTHER_BANK",
    "OWN_BANK",
    "cross_bank_in_flag",
    "cross_bank_out_flag",
    "guarded_ratio",
    "home_currency_flag",
    "hour_of_day",
    "night_flag",
    "self_transfer_flag",
    "threshold_grid",
]
