"""Column expressions over texts that the line-based jobs share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.shared import let

BLANKS = "[\\x09-\\x0D ]+"  # what separates words
ENDS = 5  # words at either end of a line by which its changed forms are recognised


def words(text: Column) -> Column:
    return F.array_remove(F.split(text, BLANKS), "")


def lines(text: Column) -> Column:
    """Lines that have a word."""
    return F.filter(F.split(text, "\n"), lambda line: F.ltrim(line, F.lit(" \t\x0b\x0c\r")) != "")


def window_hashes(held: Column, size: int = 3) -> Column:
    """(hash, place) of every ``size`` consecutive words of the array ``held``."""
    firsts = F.slice(held, 1, F.greatest(F.size(held) - (size - 1), F.lit(0)))

    def window(word: Column, i: Column) -> Column:
        return F.struct(F.xxhash64(word, *[F.get(held, i + k) for k in range(1, size)]).alias("hash"), i.alias("place"))

    return F.transform(firsts, window)


def line_parts(line: Column, key: Column) -> Column:
    """A line as ``copied_texts`` reads it: its ``key``, its words, and hashes of its first and last ones."""

    def parts(held: Column) -> Column:
        last = F.slice(held, F.greatest(F.size(held) - (ENDS - 1), F.lit(1)), ENDS)
        ends = F.xxhash64(F.slice(held, 1, ENDS)).alias("head"), F.xxhash64(last).alias("tail")
        return F.struct(key.alias("line"), F.size(held).alias("size"), *ends)

    return let(words(line), parts)


def copied_texts(held: DataFrame, more_than: int) -> DataFrame:
    """(text_hash, document): for each text that is a copy with a few changes, what its other copies mostly share.

    Only texts that lines of more than ``more_than`` texts mostly cover can be such
    copies. They are if most of what they hold outside these lines are changed lines:
    more than ``more_than`` of the covered texts have a line with the same first or
    last words. So pages that share boilerplate, however much, stay different
    documents if what is left of them is their own. ``held`` has the different lines
    of each text, as ``line_parts`` gives them, in the array ``lines``.
    """
    total = F.aggregate("lines", F.lit(0), lambda sum_, x: sum_ + x["size"]).alias("total")
    each = held.select("text_hash", total, F.inline("lines"))
    common = each.groupBy("line").agg(F.count("*").alias("texts")).filter(F.col("texts") > more_than).checkpoint()
    met = each.select("text_hash", "total", "line", "size").join(common, "line").groupBy("text_hash", "total")
    met = met.agg(F.sum("size").alias("met"), F.sort_array(F.collect_list(F.struct("texts", "line"))).alias("common"))

    # Copies agree on the smallest of their usual lines, or on one of the next few if it was changed.
    usual = F.filter("common", lambda x: 4 * x["texts"] >= F.col("common")[F.floor(F.size("common") / 2).cast("int")]["texts"])
    covered = met.filter(2 * F.col("met") >= F.col("total"))
    covered = covered.select("text_hash", F.array_min(F.transform(usual, lambda x: x["line"])).alias("document")).checkpoint()

    own = each.drop("total").join(covered.select("text_hash"), "text_hash")
    own = own.withColumn("end", F.explode(F.array_distinct(F.array("head", "tail")))).drop("head", "tail").checkpoint()
    ends = own.select("text_hash", "end").distinct().groupBy("end").count().filter(F.col("count") > more_than)
    rest = own.join(common, "line", "left_anti").join(ends.select("end", F.lit(1).alias("changed")), "end", "left")
    rest = rest.groupBy("text_hash", "line", "size").agg(F.max("changed").alias("changed"))
    different = rest.groupBy("text_hash").agg(F.sum("size").alias("size"), F.sum(F.col("size") * F.coalesce("changed", F.lit(0))).alias("changed"))
    return covered.join(different.filter(2 * F.col("changed") < F.col("size")), "text_hash", "left_anti")


def widespread(found: DataFrame, held: DataFrame, by: list[str], more_than: int) -> DataFrame:
    """Groups ``by`` that occur in more than ``more_than`` different documents.

    ``found`` has a row for each text_hash and group, ``held`` the lines of each
    text_hash (see ``copied_texts``). Copies with a few changes count as one document.
    """
    often = found.groupBy(*by).count().filter(F.col("count") > more_than).drop("count")
    each = found.join(often, by).join(copied_texts(held, more_than), "text_hash", "left")
    each = each.select(*by, F.coalesce("document", "text_hash").alias("document")).distinct()
    return each.groupBy(*by).count().filter(F.col("count") > more_than).select(*by)
