"""Document fingerprints by consistent weighted sampling.

A text is a set of weighted terms: its runs of five words, weighted by how often they occur.  For each
position of the fingerprint every term draws gamma-distributed values that depend on the term alone,
and the term with the smallest resulting value is the sample.  Two texts agree at a position with the
probability of their generalised Jaccard similarity (shared weight over combined weight), so the share
of equal positions estimates it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ledgerscope.llm.tables import read_table
from ledgerscope.llm.text import mixed, shingle_hashes, word_hashes

SHINGLE_WORDS = 5
SAMPLES = 64
_POOL = 4096
_BLOCK = 8192
# The term of a text without words.
_NO_TERMS = np.array([1], np.uint64)


class WeightedSampler:
    """Draws for every fingerprint position; two indexes from a term's hash choose among 4096 each.

    With r and c from Gamma(2, 1) and b uniform, a term of weight w has t = floor(log(w) / r + b) and
    the value c / exp(r (t - b + 1)); values are compared by their logarithms.
    """

    def __init__(self, samples: int = SAMPLES, seed: int = 11):
        random = np.random.default_rng(seed)
        self.log_c = np.log(random.gamma(2, 1, (samples, _POOL))).astype(np.float32)
        self.r = random.gamma(2, 1, (samples, _POOL)).astype(np.float32)
        self.b = random.random((samples, _POOL)).astype(np.float32)
        self.once = self.r * (self.b - 1)

    def signature(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """One unsigned 16-bit value per position for distinct ``terms`` with ``weights`` of 1 or more."""
        best = np.full(len(self.r), np.inf, np.float32)
        out = np.zeros(len(self.r), np.uint64)
        for start in range(0, len(terms), _BLOCK):
            own, w = terms[start:start + _BLOCK], weights[start:start + _BLOCK]
            i, j = (own & np.uint64(_POOL - 1)).astype(np.intp), (own >> np.uint64(52)).astype(np.intp)
            values = self.once.take(j, 1)
            steps = np.zeros(len(own), np.int64)
            heavy = np.flatnonzero(w > 1)
            if len(heavy):
                r, b = self.r.take(j[heavy], 1), self.b.take(j[heavy], 1)
                t = np.floor(np.log(w[heavy]).astype(np.float32) / r + b)
                values[:, heavy] = r * (b - t - 1)
                steps = np.zeros(values.shape, np.uint8)
                steps[:, heavy] = t
            values += self.log_c.take(i, 1)
            winner = values.argmin(1)
            lowest = values[np.arange(len(best)), winner]
            step = steps[np.arange(len(best)), winner] if len(heavy) else np.zeros(len(best))
            better = lowest < best
            best[better] = lowest[better]
            out[better] = mixed(own[winner] + step.astype(np.uint64))[better] >> np.uint64(48)
        return out.astype(">u2")

    def of_text(self, text: str) -> np.ndarray:
        """The signature of a whole text; texts without words share one of their own."""
        terms = shingle_hashes(word_hashes(text.encode()), SHINGLE_WORDS)
        return self.signature(*np.unique(terms if len(terms) else _NO_TERMS, return_counts=True))


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Share of equal positions of two signatures: 1 for equal texts, about 0 for unrelated ones."""
    return float((one == other).mean())


def _runs_by_key(docs: DataFrame, key: str, runs: int) -> tuple[np.ndarray, list[tuple[int | None, int]]]:
    """Edges that split the keys into ``runs`` similar stretches, and for each stretch but empty ones
    its highest key with the stretch whose last row precedes it in descending order."""
    edges = np.unique(docs.approxQuantile(key, list(np.linspace(0, 1, runs + 1)[1:-1]), 0.25 / runs) or [0.0])

    @pandas_udf("int")
    def run(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, keys.fillna(edges[0] - 1).to_numpy(), side="right").astype(np.int32))

    tops = docs.groupBy(run(F.col(key)).alias("run")).agg(F.max(key).alias("top")).collect()
    tops = sorted((row["run"], row["top"]) for row in tops)
    return edges, [(top, tops[(i + 1) % len(tops)][0]) for i, (_, top) in enumerate(tops)]


def compare_with_next(docs: DataFrame, runs: int | None = None) -> DataFrame:
    """Every document's fingerprint beside that of an edited text, whose last half comes from the next
    document in descending order of doc_id (after the last the first).

    Rows are dealt to stretches of similar size by doc_id and read in order; the first row of each
    stretch also goes to the one before it, so a text moves once.  Null texts are empty; rows without
    doc_id come last, and rows of one doc_id follow each other by text.
    """
    spark = docs.sparkSession
    runs = runs or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    edges, tops = _runs_by_key(docs.select("doc_id"), "doc_id", runs)
    guest_in = dict(tops)

    @pandas_udf("array<int>")
    def places(keys: pd.Series) -> pd.Series:
        """Twice the row's own stretch, and for a stretch's highest key twice the other one plus one."""
        own = np.searchsorted(edges, keys.fillna(edges[0] - 1).to_numpy(), side="right")
        keys = [None if missing else int(k) for k, missing in zip(keys, keys.isna())]
        return pd.Series([[2 * int(r), 2 * guest_in[k] + 1] if k in guest_in else [2 * int(r)] for k, r in zip(keys, own)])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler, before = WeightedSampler(), None
        for batch in batches:
            rows = []
            for place, key, text in zip(*(column.to_pylist() for column in batch.columns)):
                now = (place, key, text, sampler.of_text(text))
                if before and before[0] % 2 == 0 and place // 2 == before[0] // 2:
                    half = len(before[2]) // 2
                    edited = before[2][:len(before[2]) - half] + text[:half]
                    signature = sampler.of_text(edited)
                    rows.append((before[1], len(before[2]), hashlib.sha256(edited.encode()).hexdigest(),
                                 before[3].tobytes().hex(), signature.tobytes().hex(),
                                 likeness(before[3], signature), likeness(before[3], now[3])))
                before = now
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)

    schema = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                        ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                        ("near_edited", pa.float64()), ("near_next", pa.float64())])
    placed = docs.select(F.explode(places("doc_id")).alias("place"), "doc_id", "text").withColumn("run", F.expr("place div 2"))
    ordered = placed.repartition("run").sortWithinPartitions("place", F.col("doc_id").desc_nulls_last(), "text")
    return ordered.select("place", "doc_id", "text").mapInArrow(
        compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double")


def document_fingerprints_job(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of the documents table, each compared with an edited text and the next document."""
    return compare_with_next(read_table(spark, base, "documents"))
