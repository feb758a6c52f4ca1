"""SimHash near-duplicates, found at the codewords of a covering code.

A fingerprint holds, per bit, what most of a text's word shingles have there.  The anchors are the
codewords of the Hamming code on 63 bits, which lie within one bit of every point.  Two fingerprints
that differ in two bits or fewer have a point between them within one bit of both, and the anchor of
that point is then within two bits of both.  So each fingerprint goes to every anchor within two bits
(32 at most) and is compared there with the others.  Only about 4,000 different fingerprints are that
close to one anchor, so no comparison grows with the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ledgerscope.llm.components import component_roots
from ledgerscope.llm.tables import read_table, settled

SHINGLE_WORDS = 3
MAX_BITS = 2
_BLOCK = 1 << 16


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit fingerprint of a whole text: bit i is 1 if over half the shingles' XXH64 values have it.

    ASCII letters are lower-cased and words split at ASCII white space.  A text of fewer words is one
    shingle; one without words has fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(42)), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _BLOCK):
        bits = np.unpackbits(hashes[start:start + _BLOCK].astype(">u8").view(np.uint8)).reshape(-1, 64)
        ones += bits.sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def simhash_of(text: str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column, as a signed 64-bit number."""
    @pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return fingerprints(F.col(text))


# Bit of each place of the code; place 0 stands for no bit, and the 64th bit is outside the code.
_FLIP = np.array([0] + [1 << i for i in range(63)], np.uint64)


def anchors_near(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row number and anchor for every codeword within two bits of each point."""
    points = points.view(np.uint64)
    syndrome = np.zeros(len(points), np.int64)
    for place in range(1, 64):
        syndrome ^= np.where(points & _FLIP[place], place, 0)
    word = points & np.uint64((1 << 63) - 1)
    places = np.arange(64)
    partner = places ^ syndrome[:, None]
    row, first = np.nonzero(places < partner)
    exact = np.flatnonzero(syndrome == 0)
    return (np.concatenate([row, exact]),
            np.concatenate([word[row] ^ _FLIP[first] ^ _FLIP[partner[row, first]], word[exact]]).view(np.int64))


def _linked(points: np.ndarray, bits: int) -> list[tuple[int, int]]:
    """Links that join the points of one anchor into the groups reachable by ``bits`` or fewer."""
    left, links = points, []
    while len(left) > 1:
        root, queue, left = left[0], [left[0]], left[1:]
        while queue and len(left):
            near = np.bitwise_count(left ^ queue.pop()) <= bits
            queue += list(left[near])
            links += [(int(root), int(p)) for p in left[near]]
            left = left[~near]
    return links


def fingerprint_links(points: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct ``point`` values within ``max_bits`` (two at most) of
    each other, directly or through others."""
    if not 0 <= max_bits <= 2:
        raise ValueError("anchors of this code find differences of at most 2 bits")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy(zero_copy_only=False)
            row, anchor = anchors_near(own)
            yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(own[row])], ["anchor", "point"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((2, 0), np.int64)
        for last, columns in _with_last(np.stack([c.to_numpy(zero_copy_only=False) for c in b.columns]) for b in batches):
            held = np.concatenate([held, columns], axis=1)
            starts = np.flatnonzero(np.diff(held[0], prepend=held[0][:1] - 1)) if held.shape[1] else np.zeros(0, int)
            # The last anchor of a batch may go on in the next one.
            done = held.shape[1] if last else int(starts[-1]) if len(starts) else 0
            ends = np.append(starts[1:], held.shape[1])
            links = []
            for i in np.flatnonzero((ends - starts > 1) & (ends <= done)):
                links += _linked(held[1, starts[i]:ends[i]].view(np.uint64), max_bits)
            held = held[:, done:]
            pairs = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    spread_out = points.select("point").distinct().mapInArrow(spread, "anchor long, point long")
    return spread_out.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, "a long, b long")


def _with_last(items: Iterator) -> Iterator[tuple[bool, object]]:
    """Each item with whether it is the last."""
    item = next(items, None)
    while item is not None:
        following = next(items, None)
        yield following is None, item
        item = following


def near_duplicate_groups(fingerprints: DataFrame, key: str, max_bits: int = MAX_BITS) -> DataFrame:
    """``fingerprints`` (``key``, point) with component_id: the smallest key reachable by links.

    Null keys never name a component; one of null keys alone has a null name.
    """
    classes = fingerprints.groupBy("point").agg(F.min(key).alias("first"))
    roots = component_roots(fingerprint_links(classes, max_bits)).withColumnRenamed("node", "point")
    classes = classes.join(roots, "point", "left").withColumn("root", F.coalesce("root", "point"))
    names = classes.groupBy("root").agg(F.min("first").alias("component_id"))
    return fingerprints.join(classes.join(names, "root").select("point", "component_id"), "point")


def first_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One whole row of ``docs`` per group of near-duplicates: the one with the smallest doc_id.

    Rows without doc_id come after all others.  Of rows equal in doc_id and text one stays.
    """
    identity = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("digest"))
    points = settled(docs.select(identity.alias("row"), simhash_of("text", shingle_words).alias("point")))
    kept = near_duplicate_groups(points, "row", max_bits).select("component_id.digest", "component_id.doc_id").distinct()
    same = (F.xxhash64(docs["text"]) == kept["digest"]) & docs["doc_id"].eqNullSafe(kept["doc_id"])
    found = docs.join(kept, same, "left_semi").withColumn("_digest", F.xxhash64("text"))
    return found.dropDuplicates(["doc_id", "_digest"]).drop("_digest")


def near_duplicates_job(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and the smallest doc_id of its group."""
    points = settled(read_table(spark, base, "documents").select("doc_id", simhash_of().alias("point")))
    return near_duplicate_groups(points, "doc_id").select(
        "doc_id", F.lower(F.lpad(F.hex("point"), 16, "0")).alias("fingerprint"), "component_id")
