"""Lines that many documents share, found without moving any text.

Each line is known by a hash of its key (white space stripped, ASCII letters in lower case).  The hashes
are range-partitioned and read in order of document and position, so a document's first occurrence
of a line is the row that follows another document's.  What comes back per document is a bitmap of the lines to
keep, with 64 lines to a number and only the numbers in which a line goes.

A line that fills much of the corpus would meet in one task.  An aggregate that tracks frequent items names such
lines beforehand (FREQUENT_LINES at most), and they are dealt out by document as well.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerscope.llm.tables import read_table, settled

MIN_DOCS = 10
MIN_CHARS = 1
# Frequent lines named at most, and lines that the aggregate tracks to find them.
FREQUENT_LINES = 1_000
TRACKED_LINES = 20_000
# Parts that a frequent line is dealt to.
PARTS = 1_024
_SPACES = " \t\n\x0b\f\r"
_BITS = 64


def text_digest(text: str = "text") -> Column:
    """Names a row's text beside its doc_id, so that rows without doc_id stay apart; null counts as empty."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def _hashed_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """(line, doc, position) of every line whose key has ``min_chars`` characters or more."""
    text = F.translate(F.coalesce("text", F.lit("")), ascii_uppercase, ascii_lowercase)
    rows = docs.select(F.struct("doc_id", text_digest().alias("digest")).alias("doc"),
                       F.posexplode(F.split(text, "\n")).alias("position", "line"))
    key = F.trim("line", F.lit(_SPACES))
    return rows.where(F.char_length(key) >= min_chars).select(F.xxhash64(key).alias("line"), "doc", "position")


def _frequent_lines(lines: DataFrame) -> DataFrame:
    """(line, all_docs, all_first) of at most FREQUENT_LINES lines: their documents and first place."""
    top = lines.agg(F.expr(f"approx_top_k(line, {FREQUENT_LINES}, {TRACKED_LINES})").alias("top"))
    named = top.select(F.explode("top.item").alias("line"))
    return lines.join(F.broadcast(named), "line").groupBy("line").agg(
        F.countDistinct("doc").alias("all_docs"), F.min(F.struct("doc", "position")).alias("all_first"))


def keep_bitmaps(docs: DataFrame, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS,
                 keep_first: bool = False) -> DataFrame:
    """(doc_id, digest, keep) of the documents that lose lines; ``digest`` is ``text_digest`` of the text.

    Lines of at least ``min_chars`` characters that stand in ``min_docs`` documents or more go, all of them or all but
    the first in order of doc_id and position.  ``keep`` lists (word, bits): bit b of ``bits`` is 1 if line
    64 * word + b stays; lines of words not listed stay.  A null text is one empty line; rows equal in doc_id and text
    are one document.
    """
    lines = settled(_hashed_lines(docs, min_chars))
    # At most FREQUENT_LINES rows, whatever the corpus.
    dealt = lines.join(F.broadcast(_frequent_lines(lines)), "line", "left").withColumn(
        "part", F.when(F.col("all_docs").isNotNull(), F.pmod(F.xxhash64("doc"), F.lit(PARTS))).otherwise(0))
    ordered = dealt.repartitionByRange("line", "part").sortWithinPartitions("line", "part", "doc", "position")
    group = Window.partitionBy("line", "part")
    place = F.struct("doc", "position")
    new_doc = ~F.lag("doc").over(group.orderBy("doc", "position")).eqNullSafe(F.col("doc"))
    counted = ordered.withColumn("new_doc", new_doc.cast("int")).select(
        "doc", "position", F.coalesce("all_docs", F.sum("new_doc").over(group)).alias("docs"),
        F.coalesce("all_first", F.min(place).over(group)).alias("first"))
    goes = F.col("docs") >= min_docs
    if keep_first:
        goes &= place != F.col("first")
    word = F.expr(f"position div {_BITS}").alias("word")
    bits = F.expr(f"~bit_or(shiftleft(1L, position % {_BITS}))").alias("bits")
    words = counted.where(goes).groupBy("doc", word).agg(bits)
    return words.groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("keep")).select(
        "doc.doc_id", "doc.digest", "keep")


def kept_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """(doc, lines, kept) of every row of ``docs``: the row itself, all its lines, and those its bitmap keeps."""
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.col("doc_id").alias("own_id"), text_digest().alias("own_digest"),
                       F.split(F.coalesce("text", F.lit("")), "\n").alias("lines"))
    same = F.col("own_id").eqNullSafe(F.col("doc_id")) & (F.col("own_digest") == F.col("digest"))
    gone = F.flatten(F.transform("keep", lambda k: F.filter(
        F.sequence(k["word"] * _BITS, k["word"] * _BITS + _BITS - 1),
        lambda p: F.getbit(k["bits"], (p % _BITS).cast("int")) == 0)))
    left = F.array_except(F.sequence(F.lit(0).cast("long"), F.size("lines") - F.lit(1).cast("long")), gone)
    kept = F.when(F.col("keep").isNull(), F.col("lines")).otherwise(
        F.transform(left, lambda p: F.get("lines", p.cast("int"))))
    return rows.join(bitmaps, same, "left").select("doc", "lines", kept.alias("kept"))


def without_shared_lines(docs: DataFrame, **rule) -> DataFrame:
    """``docs`` with texts that have lost the lines many documents share (``rule`` as in ``keep_bitmaps``);
    a null text becomes empty."""
    kept = kept_lines(docs, keep_bitmaps(docs, **rule))
    return kept.select(*[F.array_join("kept", "\n").alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])


def shared_lines_job(spark: SparkSession, base: str) -> DataFrame:
    """Lines, dropped lines and the digest of what is left, of every document."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return kept_lines(docs, keep_bitmaps(docs)).select(
        "doc.doc_id", F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"),
        F.sha2(F.array_join("kept", "\n"), 256).alias("kept_sha256"))
