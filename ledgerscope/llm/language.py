"""Language identification: averaged hashed subword embeddings with a linear softmax.

A text is the average of the embeddings of its subwords (runs of three and four bytes, word ends
included), which a softmax layer turns into one probability per language.  Both are trained by
stochastic gradient descent in numpy on a bounded sample; a temperature fitted on rows kept from
training calibrates the probabilities, so that a rejection threshold means what it says.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BinaryType

from ledgerscope.llm.tables import bounded_sample, held_out, read_table

SUBWORD_BUCKETS = 4096
DIMENSIONS = 16
TRAINING_ROWS = 3000
UNKNOWN = "und"
_CHUNK_BYTES = 1 << 20


@dataclass
class LanguageModel:
    """Language names, subword embeddings, softmax weights and the calibrating temperature."""
    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def subword_scores(self) -> np.ndarray:
        """What each subword adds to each language's logit: the two layers are linear, so they fold."""
        return self.embeddings @ self.weights


def subword_counts(text: str | None) -> np.ndarray:
    """How often each subword bucket occurs in a whole text, read in pieces to bound memory."""
    data = (" " + " ".join((text or "").lower().split()) + " ").encode()
    counts = np.zeros(SUBWORD_BUCKETS, np.int64)
    for start in range(0, max(len(data) - 3, 0), _CHUNK_BYTES):
        b = np.frombuffer(data[start:start + _CHUNK_BYTES + 3], np.uint8).astype(np.uint32)
        three = b[:-3] * np.uint32(0x9E3779B1) ^ b[1:-2] * np.uint32(0x85EBCA77) ^ b[2:-1] * np.uint32(0xC2B2AE3D)
        four = three * np.uint32(5) ^ b[3:] * np.uint32(0x27D4EB2F)
        for grams in (three, four):
            counts += np.bincount((grams * np.uint32(0x9E3779B1)) >> np.uint32(20), minlength=SUBWORD_BUCKETS)
    return counts


def _softmax(z: np.ndarray) -> np.ndarray:
    z = np.exp(z - z.max(1, keepdims=True))
    return z / z.sum(1, keepdims=True)


def train_language_model(shares: np.ndarray, names: np.ndarray, epochs: int = 12, rate: float = 60.0,
                         seed: int = 3) -> LanguageModel:
    """Train on rows of subword shares (each sums to one) and their language names.

    A tenth of the rows is left out and sets the temperature.
    """
    languages = sorted(set(names))
    target = np.searchsorted(languages, names)
    random = np.random.default_rng(seed)
    order = random.permutation(len(names))
    tuning, training = order[:len(order) // 10], order[len(order) // 10:]
    model = LanguageModel(languages, random.normal(0, 0.1, (SUBWORD_BUCKETS, DIMENSIONS)).astype(np.float32),
                          random.normal(0, 0.3, (DIMENSIONS, len(languages))).astype(np.float32),
                          np.zeros(len(languages), np.float32))
    for epoch in range(epochs):
        random.shuffle(training)
        pace = rate * (1 - epoch / epochs)
        for start in range(0, len(training), 64):
            rows = training[start:start + 64]
            x = shares[rows].astype(np.float32)
            hidden = x @ model.embeddings
            error = _softmax(hidden @ model.weights + model.bias)
            error[np.arange(len(rows)), target[rows]] -= 1
            error /= len(rows)
            back = error @ model.weights.T
            model.weights -= 0.02 * pace * hidden.T @ error
            model.bias -= 0.002 * pace * error.sum(0)
            model.embeddings -= pace * x.T @ back
    if len(tuning):
        logits = shares[tuning].astype(np.float32) @ model.subword_scores() + model.bias
        loss = [-np.log(_softmax(logits / t)[np.arange(len(tuning)), target[tuning]] + 1e-9).mean()
                for t in TEMPERATURES]
        model.temperature = float(TEMPERATURES[int(np.argmin(loss))])
    return model


TEMPERATURES = np.geomspace(0.25, 4, 17)


@pandas_udf(BinaryType())
def _packed_shares(text: pd.Series) -> pd.Series:
    return pd.Series([(c / max(c.sum(), 1) * 1024).astype(np.float16).tobytes() for c in map(subword_counts, text)])


def fit_language(docs: DataFrame, rows: int = TRAINING_ROWS) -> LanguageModel | None:
    """Learn from at most ``rows`` documents with a language and a text, none of the held-out fold.

    Without such documents the result is None.
    """
    known = docs.where(F.col("lang").isNotNull() & ~held_out()).select("doc_id").distinct()
    chosen = bounded_sample(known, "doc_id", rows)
    found = (docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
             .join(F.broadcast(chosen), "doc_id").select("doc_id", "lang", _packed_shares("text").alias("shares"))
             .limit(rows).toPandas())
    if found.empty:
        return None
    # Rows arrive in any order; a fixed order keeps the fitted weights the same on every run.
    found = found.sort_values(["doc_id", "lang", "shares"])
    shares = np.frombuffer(b"".join(found["shares"]), np.float16).reshape(len(found), -1) / np.float16(1024)
    return train_language_model(shares, found["lang"].to_numpy(str))


def language_of(model: LanguageModel | None, text: str = "text", reject_below: float = 0.0) -> Column:
    """Struct of the likeliest language and its calibrated probability for a whole text.

    ``und`` with probability 0 where the text is null or has no letter or there is no model, and
    ``und`` with its probability where that is under ``reject_below``.
    """
    if model is None:
        return F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    table, names = model.subword_scores(), np.array(model.languages, dtype=object)

    @pandas_udf("lang string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        langs, scores = [], []
        for text in texts:
            if not text or not any(map(str.isalpha, text)):
                langs.append(UNKNOWN)
                scores.append(0.0)
                continue
            counts = subword_counts(text)
            chances = _softmax(((counts / max(counts.sum(), 1)) @ table + model.bias)[None] / model.temperature)[0]
            best = int(chances.argmax())
            scores.append(float(chances[best]))
            langs.append(names[best] if chances[best] >= reject_below else UNKNOWN)
        return pd.DataFrame({"lang": langs, "score": scores})

    return identify(F.col(text))


def document_languages_job(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its predicted language and that prediction's probability."""
    docs = read_table(spark, base, "documents")
    found = docs.select("doc_id", held_out().alias("held_out"), language_of(fit_language(docs)).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
