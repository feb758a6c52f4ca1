"""Text quality classifier: a factorisation machine over hashed words, shape statistics and length.

The machine scores every pairwise interaction of its features through low-rank factors.  By the
sum-of-squares identity a score costs time linear in the number of features, not quadratic.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BinaryType, StructType

from ledgerscope.llm.tables import bounded_sample, held_out, read_table
from ledgerscope.llm.text import SHAPE_NAMES, shape_features, word_hashes

WORD_BUCKETS = 4096
FACTORS = 8
TRAINING_ROWS = 4000
KEEP_SCORE = 0.7


@dataclass
class FactorisationMachine:
    """Weights of a fitted machine; features are word buckets, then standardised shape statistics."""
    bias: float
    linear: np.ndarray
    factors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray

    def scores(self, words: np.ndarray, shapes: np.ndarray) -> np.ndarray:
        """Probability of good quality for rows of word shares and raw shape statistics."""
        x = np.hstack([words, np.clip((shapes - self.centre) / self.spread, -4, 4)])
        return _logistic(self.bias + x @ self.linear + _interactions(x, self.factors)[0])


def _logistic(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _interactions(x: np.ndarray, factors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Half of (sum of products squared minus sum of squared products), and the sums per factor."""
    sums = x @ factors
    return 0.5 * ((sums ** 2).sum(1) - (x ** 2) @ (factors ** 2).sum(1)), sums


def text_features(text: str | None, n_chars: float) -> tuple[np.ndarray, np.ndarray]:
    """Word counts per hash bucket scaled to length one, and the shape statistics, of a whole text."""
    data = (text or "").encode()
    words = word_hashes(data)
    counts = np.bincount((words & np.uint64(WORD_BUCKETS - 1)).astype(np.int64), minlength=WORD_BUCKETS)
    size = n_chars if n_chars == n_chars and n_chars is not None else len(text or "")
    return (counts / max(np.sqrt((counts ** 2.0).sum()), 1)).astype(np.float32), shape_features(data, words, size)


def fit_machine(words: np.ndarray, shapes: np.ndarray, good: np.ndarray, epochs: int = 30,
                rate: float = 0.05, decay: float = 1e-4, seed: int = 7) -> FactorisationMachine:
    """Fit the machine to labelled rows with mini-batch AdaGrad on the logistic loss."""
    centre, spread = shapes.mean(0), shapes.std(0) + 1e-3
    shapes = np.clip((shapes - centre) / spread, -4, 4)
    random = np.random.default_rng(seed)
    share = np.clip(good.mean(), 0.01, 0.99)
    bias = float(np.log(share / (1 - share)))
    linear = np.zeros(words.shape[1] + shapes.shape[1], np.float32)
    factors = random.normal(0, 0.02, (len(linear), FACTORS)).astype(np.float32)
    seen_linear, seen_factors = np.full_like(linear, 1e-2), np.full_like(factors, 1e-2)
    for _ in range(epochs):
        order = random.permutation(len(good))
        for start in range(0, len(order), 256):
            rows = order[start:start + 256]
            x = np.hstack([words[rows], shapes[rows]]).astype(np.float32)
            pairs, sums = _interactions(x, factors)
            error = ((_logistic(bias + x @ linear + pairs) - good[rows]) / len(rows)).astype(np.float32)
            bias -= rate * float(error.sum())
            step = x.T @ error + decay * linear
            seen_linear += step ** 2
            linear -= rate * step / np.sqrt(seen_linear)
            step = x.T @ (error[:, None] * sums) - factors * ((x ** 2).T @ error)[:, None] + decay * factors
            seen_factors += step ** 2
            factors -= rate * step / np.sqrt(seen_factors)
    return FactorisationMachine(bias, linear, factors, centre, spread)


@pandas_udf(StructType().add("words", BinaryType()).add("shapes", BinaryType()))
def _packed_features(text: pd.Series, n_chars: pd.Series) -> pd.DataFrame:
    pairs = [text_features(t, n) for t, n in zip(text, n_chars)]
    return pd.DataFrame({"words": [w.astype(np.float16).tobytes() for w, _ in pairs],
                         "shapes": [s.tobytes() for _, s in pairs]}, columns=["words", "shapes"])


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> FactorisationMachine | None:
    """Learn quality from at most ``rows`` labelled documents outside the held-out fold.

    The sample is chosen by a hash of the document's key and only its features reach the driver.
    Where a document has several labels the lowest counts.  Without labelled documents the result
    is None.
    """
    known = labels.where(F.col("quality").isNotNull() & ~held_out()).groupBy("doc_id").agg(F.min("quality").alias("good"))
    chosen = bounded_sample(known, "doc_id", rows)
    texts = docs.select("doc_id", "text", F.col("n_chars").cast("double").alias("n_chars"))
    found = (texts.join(F.broadcast(chosen), "doc_id")
             .select("good", _packed_features("text", "n_chars").alias("f")).select("good", "f.*").limit(rows).toPandas())
    if found.empty:
        return None
    # Rows arrive in any order; a fixed order keeps the fitted weights the same on every run.
    found = found.sort_values(["shapes", "words", "good"])
    words = np.frombuffer(b"".join(found["words"]), np.float16).reshape(len(found), -1)
    shapes = np.frombuffer(b"".join(found["shapes"]), np.float32).reshape(len(found), -1)
    return fit_machine(words, shapes, (found["good"] > 0).to_numpy(np.float32))


def quality_score(model: FactorisationMachine | None, text: str = "text", n_chars: str = "n_chars") -> Column:
    """Probability that a whole text is of good quality; 0.5 where there is no model.

    A null text counts as an empty one.
    """
    if model is None:
        return F.lit(0.5)

    @pandas_udf("double")
    def score(texts: pd.Series, sizes: pd.Series) -> pd.Series:
        out = np.zeros(len(texts))
        for start in range(0, len(texts), 256):
            pairs = [text_features(t, n) for t, n in zip(texts[start:start + 256], sizes[start:start + 256])]
            out[start:start + 256] = model.scores(np.stack([w for w, _ in pairs]), np.stack([s for _, s in pairs]))
        return pd.Series(out)

    return score(F.col(text), F.col(n_chars).cast("double"))


def quality_scores_job(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its quality score and whether it counts as good (``KEEP_SCORE`` or more)."""
    docs = read_table(spark, base, "documents")
    model = fit_quality(docs, read_table(spark, base, "labels"))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))


__all__ = ["FactorisationMachine", "SHAPE_NAMES", "fit_machine", "fit_quality", "quality_score", "quality_scores_job"]
