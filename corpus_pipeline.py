"""Turn the documents table into packed training sequences, stage by stage.

Each stage is written as Parquet and read again before the next one starts, so a
stage that fails can be repeated from its predecessor's result.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.llm import decontamination, line_frequency, line_templates, packing, simhash
from ledgerwatch.llm.shared import documents
from ledgerwatch.session import ensure_checkpoint_dir


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and from the others the lines that their host repeats everywhere."""
    return line_frequency.cleaned(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines whose template recurs across documents."""
    return line_templates.without_recurring_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.without_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place all that is left in sequences of at most 1024 token ids."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("decontamination", decontaminate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; their results stay in the session's checkpoint folder."""
    docs, folder = documents(spark, data_dir), f"{ensure_checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
