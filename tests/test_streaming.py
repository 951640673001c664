"""The ledger preparation on a file stream gives the batch result."""

import os
import tempfile

from ledgerwatch.operators.ledger import prepare_ledger
from ledgerwatch.streaming import prepared_ledger_stream
from tests.ledgers import BOUNDARY_LEDGER, ledger


def test_stream_matches_batch(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="ledgerwatch-stream-"), "in")
    batch = ledger(spark, BOUNDARY_LEDGER)
    batch.coalesce(2).write.parquet(folder)
    query = (
        prepared_ledger_stream(spark, folder)
        .writeStream.format("memory")
        .queryName("prepared_ledger_test")
        .outputMode("append")
        .start()
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    got = sorted(map(tuple, spark.table("prepared_ledger_test").collect()), key=repr)
    want = sorted(map(tuple, prepare_ledger(batch).collect()), key=repr)
    assert got == want
