"""Dropping lines of log-like templates that recur across documents.

Lines are parsed as by a log-template tree of fixed depth: the number of tokens
and the leading tokens lead to a leaf, numbers standing for any number. Within a
leaf, tokens that few lines have at their place are variable fields; what remains
is the line's template. Lines of templates that many documents have are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.line_frequency import with_text
from ledgerwatch.llm.shared import documents, free_name, let
from ledgerwatch.llm.text_columns import line_parts, lines, widespread, words

FIELD = "<*>"
SMALL = 1_000_000  # leaves (8 bytes each) that are sent to all tasks rather than shuffled
SHARES = (0.5, 0.05, 0.0)  # of a leaf's texts: high for fields with few values, low for leaves with many templates


def token(word: Column) -> Column:
    """The word itself, or a field if it has a digit."""
    return F.when(word.rlike("[0-9]"), FIELD).otherwise(word)


def leaf_of(line: Column, depth: int) -> Column:
    """The leaf of the tree that a line's number of tokens and its leading tokens lead to."""
    return let(words(line), lambda held: F.xxhash64(F.size(held), F.transform(F.slice(held, 1, depth), token)))


def recurring_lines(docs: DataFrame, more_than: int, depth: int, constant: float) -> DataFrame:
    """(text_hash, lines): hashes of the lines to drop from each text that has any."""
    texts = docs.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    texts = texts.select(F.xxhash64("text").alias("text_hash"), "text")

    def use(line: Column) -> Column:
        return F.struct(leaf_of(line, depth).alias("leaf"), F.xxhash64(line).alias("line_hash"))

    uses = texts.select("text_hash", F.inline(F.transform(lines(F.col("text")), use))).distinct().checkpoint()
    leaves = uses.select("text_hash", "leaf").distinct().groupBy("leaf").count().filter(F.col("count") > more_than)
    leaves = leaves.select("leaf").checkpoint()
    leaves = F.broadcast(leaves) if leaves.count() <= SMALL else leaves
    uses = uses.join(leaves, "leaf").checkpoint()

    # Each different line is parsed once, and weighs as much as the texts that have it.
    weights = uses.groupBy("line_hash").agg(F.count("*").alias("texts"))
    parsed = texts.select(F.explode(lines(F.col("text"))).alias("line"))
    parsed = parsed.withColumn("leaf", leaf_of(F.col("line"), depth)).join(leaves, "leaf", "left_semi").select("line").distinct()
    parsed = parsed.withColumn("line_hash", F.xxhash64("line")).join(weights, "line_hash")
    parsed = parsed.select("line_hash", "texts", leaf_of(F.col("line"), depth).alias("leaf"), "line").checkpoint()
    parsed = parsed.withColumn("tokens", F.transform(words(F.col("line")), token)).drop("line")

    places = parsed.select("leaf", "texts", F.posexplode("tokens").alias("place", "token"))
    places = places.groupBy("leaf", "place", "token").agg(F.sum("texts").alias("texts")).filter(F.col("texts") > more_than)
    # A line has a template for each share that a fixed token may need, and goes if any of them recurs.
    places = places.join(parsed.groupBy("leaf").agg(F.sum("texts").alias("total")), "leaf")
    sets = [F.collect_set(F.when(F.col("texts") > share * F.col("total"), F.xxhash64("place", "token"))) for share in SHARES]
    fixed = places.groupBy("leaf").agg(F.array_distinct(F.array(*map(F.sort_array, sets))).alias("sets"))
    fixed = fixed.select("leaf", F.explode("sets").alias("fixed"))
    template = F.transform("tokens", lambda t, i: F.when(F.array_contains("fixed", F.xxhash64(i, t)), t).otherwise(FIELD))
    parsed = parsed.join(fixed, "leaf").select("leaf", "line_hash", template.alias("template"))
    n_fixed, n_words = (F.size(F.filter(name, lambda t: t != FIELD)) for name in ("template", "tokens"))
    known = (n_fixed >= constant * n_words) & (n_fixed >= F.least(F.lit(3), constant * F.size("template")))
    parsed = parsed.filter(known).select("line_hash", F.xxhash64("leaf", "template").alias("template")).distinct()

    named = uses.join(parsed, "line_hash").select("text_hash", "line_hash", "template").checkpoint()
    parts = F.array_distinct(F.transform(lines(F.col("text")), lambda x: line_parts(x, F.xxhash64(x))))
    held = texts.select("text_hash", parts.alias("lines")).groupBy("text_hash").agg(F.first("lines").alias("lines")).checkpoint()
    found = named.join(widespread(named.drop("line_hash").distinct(), held, ["template"], more_than), "template")
    return found.groupBy("text_hash").agg(F.collect_set("line_hash").alias("lines"))


def without_recurring_lines(docs: DataFrame, more_than: int = 20, depth: int = 3, constant: float = 0.5) -> DataFrame:
    """Drop every line whose template more than ``more_than`` different documents have.

    A template needs at least the share ``constant`` of its tokens without digits
    fixed, and three fixed tokens, or that share of all tokens if it is less. All rows
    and columns stay, n_chars follows the text. Copies of a document count once
    and lose only what different documents share. Missing texts stay missing; a
    text may end up empty.
    """
    own, gone = free_name(docs, "own_hash"), free_name(docs, "gone_lines")
    # What is found grows with the documents, so it is never sent to all tasks.
    found = recurring_lines(docs, more_than, depth, constant).toDF(own, gone).hint("merge")
    rows = docs.withColumn(own, F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit("")))).join(found, own, "left")
    left = F.array_join(F.filter(F.split("text", "\n"), lambda x: ~F.array_contains(F.col(gone), F.xxhash64(x))), "\n")
    return with_text(rows, F.when(F.col(gone).isNull(), F.col("text")).otherwise(left)).select(*docs.columns)


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without recurring lines, and how many lines with words it had and kept."""
    count = F.coalesce(F.size(lines(F.col("text"))), F.lit(0)).cast("long")
    docs = documents(spark, data_dir).select("doc_id", "text", count.alias("n_lines"))
    return without_recurring_lines(docs).select("doc_id", "n_lines", count.alias("n_kept"), "text")
