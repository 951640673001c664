"""Sources and sinks: the three input tables and the decision CSV."""
from ledgerwatch.sources.tables import (
    ALERTS_TABLE,
    CANDIDATES_TABLE,
    TRANSACTIONS_TABLE,
    load_inputs,
    read_alerts,
    read_candidates,
    read_transactions,
    table_path,
)

__all__ = [
    "ALERTS_TABLE",
    "CANDIDATES_TABLE",
    "TRANSACTIONS_TABLE",
    "load_inputs",
    "read_alerts",
    "read_candidates",
    "read_transactions",
    "table_path",
]
