"""Exact deduplication of texts that differ in white space alone.

Copies are combined in three steps, and each compares full texts, not only
digests: equal texts inside one input partition collapse first, the rest
meets per (digest, salt), and the winners of all salts meet last.  A text with
millions of copies is thus spread over all salts, and what reaches its last
group is at most one row per salt.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.tables import read_table, texts_of

WHITE_SPACE = " \t\n\x0b\x0c\r"

#: Groups that the copies of one text are dealt to before the last merge; a long holds one bit for each.
SALTS = 64


def without_white_space(text: Column) -> Column:
    """``text`` with every blank, tab, line or page break deleted."""
    return reduce(lambda value, char: F.replace(value, F.lit(char), F.lit("")), WHITE_SPACE, text)


def _rank(length: Column, doc_id: Column) -> Column:
    """One number that is greatest for the longest text and, among those, for the smallest id."""
    shift = F.lit(Decimal(2**64))
    return (length.cast("decimal(10,0)") * shift - doc_id.cast("decimal(20,0)")).cast("decimal(38,0)")


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """One row per document with the document that stays of all those with an equal text.

    Texts are equal when they are identical without white space; NULL counts
    as empty text, so all empty texts form one group.  The row with the most
    characters stays, then the smallest ``doc_id``.  Returns ``doc_id``,
    ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (of the text without
    white space).  An empty table gives an empty result; columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    bare = texts_of(documents).select(
        "doc_id", F.char_length("text").alias("length"), without_white_space(F.col("text")).alias("bare"))
    marked = bare.select(
        "doc_id", "length", "bare", F.unhex(F.sha2("bare", 256)).alias("digest"),
        F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int").alias("salt"))

    # The partial aggregation in front of the first shuffle is the local step.
    salted = (marked.groupBy("digest", "salt", "bare")
              .agg(F.max(_rank(F.col("length"), F.col("doc_id"))).alias("best"), F.count(F.lit(1)).alias("copies")))
    merged = (salted.groupBy("digest", "bare")
              .agg(F.max("best").alias("best"), F.sum("copies").alias("copies"),
                   F.bit_or(F.expr("shiftleft(1L, salt)")).alias("salts")))
    used = F.filter(F.sequence(F.lit(0), F.lit(SALTS - 1)), lambda salt: F.getbit("salts", salt) == 1)

    # A group is handed back once per salt, so its members never meet in one task.
    shift = F.lit(Decimal(2**64))
    winners = merged.select(
        "digest", F.explode(used).alias("salt"), F.col("copies").alias("group_size"),
        F.pmod(-F.col("best"), shift).cast("decimal(20,0)").alias("low"))
    half = F.lit(Decimal(2**63))
    keep_id = F.when(F.col("low") >= half, F.col("low") - shift).otherwise(F.col("low")).cast("long")
    return (marked.select("doc_id", "digest", "salt")
            .join(winners.select("digest", "salt", "group_size", keep_id.alias("keep_id")), ["digest", "salt"])
            .select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def document_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact-copy group of every document."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))
