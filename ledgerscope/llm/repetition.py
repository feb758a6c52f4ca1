"""Stretches of a text that repeat one run of words over and over.

A run of period q is a stretch in which words q apart are the same.  Periods are searched an octave at a time, from
P to 2P - 1 words, in overlapping tiles of the text that grow with the octave.  Inside a tile every P-th word is a
boundary: a run holds the 2P words that follow its first boundary twice, q words apart, so the hashes of such blocks
name the only period worth trying there, and the Z-values of the boundary (how far the text agrees with itself q words
on, forwards and backwards) give the run's ends.  Tiles know nothing of each other.  Only their fragments are
shuffled, by document and period, and those that overlap are stitched together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ledgerscope.llm.lines import text_digest
from ledgerscope.llm.text import word_hashes

# A run repeats its words this often and has this many words at least.  The search relies on four repeats.
MIN_REPEATS = 4
MIN_WORDS = 6
TILE_WORDS = 1 << 16
_BASE = 0x9E3779B97F4A7C15


def _agreement(a: np.ndarray, b: np.ndarray) -> int:
    """How many words two stretches of one length share from the start."""
    at, size = 0, 64
    while at < len(a):
        differs = a[at:at + size] != b[at:at + size]
        if differs.any():
            return at + int(differs.argmax())
        at, size = at + size, size * 2
    return len(a)


def _repeats_less(stretch: np.ndarray) -> bool:
    """Whether a stretch of words is itself a shorter one repeated."""
    size, left, factor = len(stretch), len(stretch), 2
    while left > 1:
        if factor * factor > left:
            factor = left
        if left % factor == 0:
            part = size // factor
            if np.array_equal(stretch[part:], stretch[:-part]):
                return True
            while left % factor == 0:
                left //= factor
        factor += 1
    return False


class TileSolver:
    """Finds the runs of one octave in one tile; keeps the powers that block hashes need."""

    def __init__(self, words: int):
        self.powers, self.inverse = np.ones((2, words + 1), np.uint64)
        self.powers[1:], self.inverse[1:] = _BASE, pow(_BASE, -1, 1 << 64)
        np.cumprod(self.powers, out=self.powers)
        np.cumprod(self.inverse, out=self.inverse)

    def sums(self, words: np.ndarray) -> np.ndarray:
        return np.concatenate([np.zeros(1, np.uint64), (words * self.powers[:len(words)]).cumsum(dtype=np.uint64)])

    def runs(self, words: np.ndarray, sums: np.ndarray, octave: int) -> Iterator[tuple[int, int, int]]:
        """(period, start, end) of every run with a period from ``octave`` to ``2 * octave - 1``."""
        blocks = len(words) - 2 * octave + 1
        hashes = (sums[2 * octave:] - sums[:blocks]) * self.inverse[:blocks]
        rows = -(-blocks // octave)
        hashes = np.concatenate([hashes, np.zeros(rows * octave - blocks, np.uint64)]).reshape(rows, octave)
        same = hashes[1:] == hashes[:-1, :1]
        found: dict[int, int] = {}
        for row in np.flatnonzero(same.any(axis=1)):
            # A later match than the first would be a multiple of a shorter period.
            at, period = int(row) * octave, octave + int(same[row].argmax())
            if found.get(period, 0) >= at + period + 2 * octave:
                continue
            end = at + period + _agreement(words[at:len(words) - period], words[at + period:])
            start = at - _agreement(words[:at][::-1], words[period:at + period][::-1])
            found[period] = end
            if end - start >= max(MIN_WORDS, MIN_REPEATS * period) and not _repeats_less(words[start:start + period]):
                yield period, start, end


def run_fragments(words: np.ndarray, tile_words: int = TILE_WORDS, solver: TileSolver | None = None) -> Iterator[tuple[int, int, int]]:
    """(period, start, end) of the runs in every tile of a text's word hashes.

    A tile reaches eight octaves into the next, which holds four repeats of any of its periods; so each run is whole
    in one tile, or in fragments that overlap by more than a period.
    """
    octave, sums = 1, None
    while MIN_REPEATS * octave <= len(words) >= MIN_WORDS:
        step = max(tile_words, 8 * octave)
        for first in range(0, len(words), step):
            tile = words[first:first + step + 8 * octave]
            if len(tile) < MIN_REPEATS * octave:
                continue
            if solver is None or len(solver.powers) <= len(tile):
                solver = TileSolver(len(tile))
            if len(tile) < len(words) or sums is None or len(sums) != len(tile) + 1:
                sums = solver.sums(tile)
            yield from ((period, first + start, first + end) for period, start, end in solver.runs(tile, sums, octave))
        octave *= 2


def _fragments(docs: DataFrame, tile_words: int) -> DataFrame:
    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        solver = TileSolver(4_096)
        for batch in batches:
            rows, found = [], []
            for row, text in enumerate(batch.column(2)):
                for fragment in run_fragments(word_hashes(text.as_py().encode()), tile_words, solver):
                    rows.append(row)
                    found.append(fragment)
            found = np.array(found, np.int64).reshape(-1, 3)
            keys = batch.select([0, 1]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([*keys.columns, *map(pa.array, found.T)], ["doc_id", "digest", "period", "start", "end"])

    texts = docs.select("doc_id", text_digest().alias("digest"), F.coalesce("text", F.lit("")).alias("text"))
    kind = dict(docs.dtypes)["doc_id"]
    return texts.mapInArrow(solve, f"doc_id {kind}, digest long, period long, start long, end long")


def periodic_runs(docs: DataFrame, tile_words: int = TILE_WORDS) -> DataFrame:
    """(doc_id, digest, runs) of the documents that hold runs; ``runs`` lists (start, period, length) in words, in order.

    A run cannot be extended by a word on either side, and its period is its smallest.  ``digest`` is ``text_digest``
    of the text.  Null texts hold no runs; rows equal in doc_id and text are one document.
    """
    own = Window.partitionBy("doc_id", "digest", "period").orderBy("start", "end")
    before = F.max("end").over(own.rowsBetween(Window.unboundedPreceding, -1))
    # Runs of one period can touch, but only fragments of the same run share a whole period.
    parted = F.coalesce(F.col("start") + F.col("period") > before, F.lit(True)).cast("int")
    stitched = _fragments(docs, tile_words).withColumn("parted", parted).withColumn("run", F.sum("parted").over(own)).groupBy(
        "doc_id", "digest", "period", "run").agg(F.min("start").alias("start"), (F.max("end") - F.min("start")).alias("length"))
    return stitched.groupBy("doc_id", "digest").agg(F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))


def with_runs(docs: DataFrame, tile_words: int = TILE_WORDS) -> DataFrame:
    """(doc, runs) of every row of ``docs``: the row itself and its runs, an empty list where it has none."""
    found = periodic_runs(docs, tile_words)
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.col("doc_id").alias("own_id"), text_digest().alias("own_digest"))
    same = F.col("own_id").eqNullSafe(F.col("doc_id")) & (F.col("own_digest") == F.col("digest"))
    none = F.array().cast("array<struct<start: bigint, period: bigint, length: bigint>>")
    return rows.join(found, same, "left").select("doc", F.coalesce("runs", none).alias("runs"))


def collapsed_text(text: Column, runs: Column) -> Column:
    """``text`` with each run cut down to its first repeat, words joined by one space; null becomes empty."""
    @pandas_udf("string")
    def collapse(texts: pd.Series, starts: pd.Series, lengths: pd.Series) -> pd.Series:
        out = []
        for text, start, length in zip(texts, starts, lengths):
            # Bytes split at ASCII white space only.
            words = (text or "").encode().split()
            if len(start):
                edges = np.zeros(len(words) + 1, np.int64)
                np.add.at(edges, start, 1)
                np.add.at(edges, start + length, -1)
                words = [words[i] for i in np.flatnonzero(edges.cumsum()[:-1] == 0)]
            out.append(b" ".join(words).decode())
        return pd.Series(out)

    repeats = F.transform(runs, lambda r: r["start"] + r["period"])
    return collapse(text, repeats, F.transform(runs, lambda r: r["length"] - r["period"]))


def repetition_report(docs: DataFrame) -> DataFrame:
    """Per document: its number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the shorter period.
    """
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return with_runs(docs.select("doc_id", "text")).withColumn("best", best).select(
        "doc.doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"), "best.length",
        (-F.col("best.period")).alias("period"), F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2(collapsed_text(F.col("doc.text"), F.col("runs")), 256).alias("collapsed_sha256"))
