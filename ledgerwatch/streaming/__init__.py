"""Ledger files arriving as a stream.

Features are defined at fixed observation days over complete 30-day windows,
so scoring stays a batch job. What streams naturally is the preparation of new
ledger files: reading them by column name with the ledger's schema, deriving the
hour and the five flags (all stateless), and appending them to a prepared table
that later batch runs read.
"""

from ledgerwatch.streaming.ledger_stream import prepared_ledger_stream, read_ledger_stream

__all__ = ["prepared_ledger_stream", "read_ledger_stream"]
