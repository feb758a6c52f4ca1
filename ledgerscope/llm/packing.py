"""Packing of tokenised documents into training sequences by large-item matching.

A piece over a third of a sequence is large: a sequence holds two of those at most, so each large
piece is matched with the largest one that still fits beside it.  Smaller pieces then fill the
remaining gaps, each going to the tightest gap that takes it.  Only lengths matter to this, so the
plan is made from the number of pieces of each length, whose size the sequence length bounds, and
every piece then looks up its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ledgerscope.llm.tables import read_table, settled

SEQUENCE_TOKENS = 1024
END_TOKEN = 2
# The one mark that the vocabulary reads as a token of its own, numbered after all others.
TEXT_MARK = "<|endoftext|>"
VOCABULARY = "byte_bpe_50k.tiktoken"
_WORDS_KEPT = 300_000
# How the byte-level vocabulary splits a text before merging.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class WordTokens(dict):
    """Token ids, as little-endian unsigned 32-bit bytes, of words that follow a space.

    The vocabulary never merges across the start of a spaced word, so words can be encoded once and
    reused; a text in which a space is followed by more white space, or ends it, is encoded whole.
    """

    def __init__(self, vocabulary: bytes):
        import tiktoken
        self.ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, vocabulary.splitlines())}
        self.encoding = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=self.ranks, special_tokens={TEXT_MARK: len(self.ranks)})

    @cached_property
    def unsplit(self):
        """The same vocabulary for stretches that are one word to the pattern."""
        import tiktoken
        return tiktoken.Encoding("unsplit", pat_str="(?s:.+)", mergeable_ranks=self.ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        """Encode any text; the pattern looks ahead in white space, which overflows on very long stretches of it."""
        ids, at = [], 0
        for space in _LONG_SPACE.finditer(text):
            # The last space belongs to what follows.
            end = space.end() - (space.end() < len(text))
            ids += self.encoding.encode_ordinary(text[at:space.start()]) + self.unsplit.encode_ordinary(text[space.start():end])
            at = end
        return np.array(ids + self.encoding.encode_ordinary(text[at:]), "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace():
            raise ValueError("not a word")
        ids = self[word] = self.encode(" " + word)
        return ids

    def of_text(self, text: str) -> np.ndarray:
        if TEXT_MARK in text:
            mark = np.array([self.encoding.encode_single_token(TEXT_MARK)], "<u4").tobytes()
            return np.frombuffer(mark.join(map(self.encode, text.split(TEXT_MARK))), "<u4")
        first, *words = text.split(" ")
        if len(self) > _WORDS_KEPT:
            self.clear()
        try:
            return np.frombuffer(self.encode(first) + b"".join(map(self.__getitem__, words)), "<u4")
        except ValueError:
            return np.frombuffer(self.encode(text), "<u4")


def vocabulary_path(folder: str | None = None) -> str:
    """Path of the default vocabulary in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def token_pieces(docs: DataFrame, vocabulary: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces of every document: doc_id, piece, start, length, ids_crc32, and the task that cut
    it with the piece's rank among those of its length there.

    A document is its tokens and an end token; a null text is empty.  Longer documents are cut into
    pieces of ``capacity`` tokens, of which the first may be shorter.
    """
    with open(vocabulary or vocabulary_path(), "rb") as file:
        ranks = file.read()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, seen, task = WordTokens(ranks), np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
        for batch in batches:
            keys, rows = [], []
            for key, text in zip(batch.column(0), batch.column(1)):
                ids = np.append(tokens.of_text(text.as_py() or ""), np.array([END_TOKEN], "<u4"))
                start, end = 0, len(ids) % capacity or capacity
                for piece in range(-(-len(ids) // capacity)):
                    size = end - start
                    rows.append((piece, start, size, zlib.crc32(ids[start:end].tobytes()), seen[size]))
                    keys.append(key.as_py())
                    seen[size] += 1
                    start, end = end, end + capacity
            columns = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), pa.array(columns[0].astype(np.int32)), *map(pa.array, columns[1:]),
                 pa.array(np.full(len(keys), task))], ["doc_id", "piece", "start", "length", "ids_crc32", "nth", "task"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, nth long, task long")


def plan_sequences(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[list[int], int]]:
    """Sequences for ``counts`` pieces by length, as (lengths in order, number of such sequences)."""
    left = {length: n for length, n in sorted(counts.items()) if n}
    open_by_gap: dict[int, list[tuple[list[int], int]]] = defaultdict(list)
    gaps: list[int] = []

    def put(lengths: list[int], times: int) -> None:
        gap = capacity - sum(lengths)
        if not open_by_gap[gap]:
            insort(gaps, gap)
        open_by_gap[gap].append((lengths, times))

    large = [length for length in left if 3 * length > capacity]
    while large:
        length = large[-1]
        n = left[length]
        if not n:
            large.pop()
            continue
        at = bisect_left(large, capacity - length + 1) - 1
        while at >= 0 and (not left[large[at]] or (large[at] == length and n < 2)):
            at -= 1
        mate = large[at] if at >= 0 else None
        if mate is None:
            times = n
            put([length], times)
        elif mate == length:
            times = n // 2
            put([length, length], times)
            left[length] -= times
        else:
            times = min(n, left[mate])
            put([length, mate], times)
            left[mate] -= times
        left[length] -= times
    for length in sorted((x for x in left if 3 * x <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                each = capacity // length
                times, rest = divmod(left[length], each)
                if times:
                    put([length] * each, times)
                if rest:
                    put([length] * rest, 1)
                break
            gap = gaps[at]
            lengths, times = open_by_gap[gap].pop()
            if not open_by_gap[gap]:
                gaps.pop(at)
            fits = min(gap // length, left[length])
            filled = min(times, left[length] // fits)
            put(lengths + [length] * fits, filled)
            if times > filled:
                put(lengths, times - filled)
            left[length] -= fits * filled
    return [plan for gap in gaps for plan in open_by_gap[gap]]


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` (length, nth, task) with sequence_id and the offset of each piece in its sequence."""
    by_task = pieces.groupBy("task", "length").agg(F.count("*").alias("own"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = by_task.select("task", "length", F.coalesce(F.sum("own").over(before), F.lit(0)).alias("before"))
    counts = {row["length"]: row["n"] for row in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    # For each length: from which rank on which run of sequences takes the pieces, and where in them.
    slots, taken, sequence = defaultdict(list), defaultdict(int), 0
    for lengths, times in plan_sequences(counts, capacity):
        offset = 0
        for length in lengths:
            slots[length].append((taken[length], sequence - taken[length], offset))
            taken[length] += times
            offset += length
        sequence += times
    table = {length: np.array(runs).T for length, runs in slots.items()}

    @pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        out = np.zeros((2, len(length)), np.int64)
        lengths, ranks = length.to_numpy(), rank.to_numpy()
        order = np.argsort(lengths, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1) if len(order) else []:
            first, shift, offset = table[lengths[rows[0]]]
            run = np.searchsorted(first, ranks[rows], side="right") - 1
            out[:, rows] = ranks[rows] + shift[run], offset[run]
        return pd.DataFrame({"sequence_id": out[0], "offset": out[1]})

    return (pieces.join(firsts, ["task", "length"])
            .withColumn("place", place("length", F.col("nth") + F.col("before"))).select("*", "place.*"))


def pack_documents(docs: DataFrame, vocabulary: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every piece of every document with its sequence and place there."""
    packed = pack(settled(token_pieces(docs, vocabulary, capacity)), capacity)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def packed_sequences_job(spark: SparkSession, base: str) -> DataFrame:
    """The documents table packed into sequences of ``SEQUENCE_TOKENS`` tokens."""
    return pack_documents(read_table(spark, base, "documents"))
