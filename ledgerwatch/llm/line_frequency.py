"""Quality rules: lines that too many documents of a host share go, and documents that consist of them are rejected."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.shared import documents, free_name
from ledgerwatch.llm.text_columns import line_parts, lines, widespread, window_hashes, words

SYMBOLS = "#*$%&|<>"


def line_hash(host: Column, line: Column) -> Column:
    """Equal for lines of a host that differ only in case, blanks and numbers."""
    return F.xxhash64(host, F.regexp_replace(F.regexp_replace(F.lower(line), "[0-9]+", "0"), "[\\x09-\\x0D ]+", ""))


def repeated_words(ordered: str) -> Column:
    """Words in windows that occur twice or more; ``ordered`` holds the text's (hash, place) windows, sorted."""
    held = F.col(ordered)
    again = F.filter(held, lambda w, i: (w["hash"] == F.get(held, i - 1)["hash"]) | (w["hash"] == F.get(held, i + 1)["hash"]))
    places = F.sort_array(F.transform(again, lambda w: w["place"]))
    start = F.struct(F.lit(0).alias("words"), F.lit(-3).alias("last"))
    return F.aggregate(
        places,
        start,
        lambda seen, place: F.struct((seen["words"] + F.least(F.lit(3), place - seen["last"])).alias("words"), place.alias("last")),
        lambda seen: seen["words"],
    )


def measured(docs: DataFrame, host: str) -> DataFrame:
    """Counts of every text, a hash of it and its host, and its lines as ``line_parts``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), text.alias("text"))
    rows = rows.withColumns({"words": words(F.col("text")), "lines": lines(F.col("text"))})
    rows = rows.withColumn("windows", F.sort_array(window_hashes(F.col("words"))))
    removed = F.length("text") - F.length(F.translate("text", SYMBOLS, ""))
    return rows.select(
        "doc_id",
        F.xxhash64("host", "text").alias("text_hash"),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        removed.cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words("windows").cast("long").alias("n_repeat_words"),
        F.transform("lines", lambda x: line_parts(x, line_hash(F.col("host"), x))).alias("lines"),
    )


def judged(docs: DataFrame, host: str = "source", max_documents: int = 20, max_removed: float = 0.5) -> DataFrame:
    """The counts of every document, its widespread lines, and whether it is kept.

    A line is widespread if more than ``max_documents`` different documents of the
    host have it. A document is rejected if such lines hold more than
    ``max_removed`` of its words (it is depleted), if it has under 50 words, or if
    over half of them lie in repeated three-word windows. Missing texts have no
    words; rows without a host form one host; repeated rows are judged alike.
    """
    rows = measured(docs, host).checkpoint()
    texts = rows.groupBy("text_hash").agg(F.first("lines").alias("lines")).checkpoint()
    different = texts.select("text_hash", F.array_distinct("lines").alias("lines"))
    once = texts.select("text_hash", F.explode(F.array_distinct("lines.line")).alias("line"))
    found = texts.select("text_hash", F.inline("lines")).select("text_hash", "line", "size")
    found = found.join(widespread(once, different, ["line"], max_documents), "line")
    found = found.groupBy("text_hash").agg(F.sum("size").alias("n_removed"), F.collect_set("line").alias("widespread"))
    rows = rows.drop("lines").join(found, "text_hash", "left")
    gone = F.coalesce("n_removed", F.lit(0))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return rows.withColumns({"n_removed": gone, "base_failed": failed, "kept": ~failed & (gone <= max_removed * F.col("n_words"))})


def cleaned(docs: DataFrame, host: str = "source") -> DataFrame:
    """Keep the documents that pass, without their widespread lines; other columns stay, n_chars follows the text."""
    own, gone, kept = (free_name(docs, name) for name in ("own_hash", "gone_lines", "kept_text"))
    source = F.coalesce(F.col(host).cast("string"), F.lit(""))
    verdicts = judged(docs, host).groupBy(F.col("text_hash").alias(own))
    verdicts = verdicts.agg(F.first("kept").alias(kept), F.first("widespread").alias(gone)).filter(F.col(kept))
    rows = docs.withColumn(own, F.xxhash64(source, F.coalesce(F.col("text").cast("string"), F.lit("")))).join(verdicts, own)
    gone = F.col(gone)
    left = F.array_join(F.filter(F.split("text", "\n"), lambda x: ~F.array_contains(gone, line_hash(source, x))), "\n")
    return with_text(rows, F.when(gone.isNull(), F.col("text")).otherwise(left)).select(*docs.columns)


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    docs = docs.withColumn("text", text)
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality counts and the verdict of every document."""
    found = judged(documents(spark, data_dir))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_removed")
