"""Personal data in texts: strict patterns, and boosted trees over candidates the patterns miss.

Strict patterns find e-mail addresses, IP addresses, payment cards and phone numbers as they are
normally written.  Wide generators then propose overlapping spans written otherwise; trees judge
each by format and context, and a threshold per kind, set for high precision on documents kept from
training, selects what is added.  The trees learn from the strict spans of the corpus, also rewritten
in looser forms, against the other candidates of the same texts.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ledgerscope.llm.boosting import BoostedTrees, fit_trees, precise_threshold
from ledgerscope.llm.tables import bounded_sample, read_table, settled

KINDS = ("email", "ip", "card", "phone")
TRAINING_DOCUMENTS = 4000
CANDIDATES_PER_DOCUMENT = 40
KIND_EXAMPLES = 20
PRECISION = 0.98

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]")
# Wide generators: addresses with spelled-out signs, and digit groups joined by usual separators.
_MAIL_DOMAIN = r"(?:@|[(\[]at[)\]]| at ) ?[\w-]{1,63}(?: ?(?:\.|[(\[]dot[)\]]| dot ) ?[\w-]{1,63})"
_LOOSE_MAIL = re.compile(rf"(?<![\w.%+-])[\w.%+-]{{1,64}} ?{_MAIL_DOMAIN}+", re.IGNORECASE)
# Every loose address holds this part, which is quick to look for.
_MAIL_SIGN = re.compile(_MAIL_DOMAIN, re.IGNORECASE)
_LOOSE_NUMBER = re.compile(r"(?<![\w.])[+(]{0,2}[0-9](?:[ ()./-]{0,3}[0-9])++(?!\w)")
# Words before a span that hint at its kind.
_CUES = re.compile(r"(mail|contact|write)|(ip|host|server|addr)|(card|visa|pay|account|iban)|(phone|tel|call|fax|mobile)", re.I)
_BEFORE, _AFTER = 24, 8

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether a digit string passes the check-digit test of payment cards."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> list[Span]:
    """Addresses found from their @ signs, so that long runs of word characters cost linear time."""
    spans, free, at = [], 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = len(before.rstrip(_LOCAL)) + free
        found = _DOMAIN.match(text, at) if start < at else None
        free = found.end() if found else at + 1
        if found:
            spans.append(("email", start, free))
        at = text.find("@", free)
    return spans


def strict_spans(text: str | None) -> list[Span]:
    """Spans (kind, start, end) in code points, by kind then start; kinds may overlap each other."""
    text = text or ""
    spans = _emails(text)
    if _DIGITS.search(text):
        spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p) < 4 and int(p or 0) < 256 for p in (p.lstrip("0") for p in m[0].split(".")))]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and luhn(digits):
                spans.append(("card", *m.span()))
        spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]
    return spans


def candidate_spans(text: str) -> list[Span]:
    """Spans that might be personal data; one stretch of digits can be proposed as several kinds."""
    spans = []
    if _MAIL_SIGN.search(text):
        spans += [("email", *m.span()) for m in _LOOSE_MAIL.finditer(text)]
    if _DIGITS.search(text):
        for m in _LOOSE_NUMBER.finditer(text):
            digits = sum(map(str.isdigit, m[0]))
            spans += [(kind, *m.span()) for kind, low, high in (("ip", 4, 12), ("card", 13, 19), ("phone", 7, 15))
                      if low <= digits <= high and (kind != "ip" or m[0].count(".") == 3)]
    return spans


def span_features(before: str, span: str, after: str) -> list[float]:
    """Format of a candidate and hints from the text on either side."""
    digits = [c for c in span if "0" <= c <= "9"]
    groups = re.findall(r"[0-9]+", span) or [""]
    cue = [float(any(m)) for m in zip(*_CUES.findall(before))] or [0.0] * 4
    return [len(span), len(digits), len(groups), max(map(len, groups)), min(map(len, groups)), float(len(groups[-1])),
            span.count("."), span.count(". "), span.count("-"), span.count(" "), span.count("("), span.count("/"), float("@" in span),
            float(span[:1] == "+"), float(len(digits) > 1 and luhn("".join(digits))), float(len(set(digits))),
            float(max((int(g[:9] or 0) for g in groups)) < 256), float(before[-1:].isspace() or not before),
            float(after[:1].isalnum()), *cue]


def _rewritten(kind: str, span: str) -> list[str]:
    """A strict span in looser forms that the strict pattern would miss."""
    if kind == "email":
        return [span.replace("@", " [at] ").replace(".", " [dot] "), span.replace("@", " at "),
                span.replace("@", " at ").replace(".", " dot ")]
    return [span.replace(" ", ".").replace("-", ".") if kind == "card" else span.partition(" ")[2] if kind == "phone" else span]


def training_candidates(text: str | None) -> list[tuple[str, bool, list[float]]]:
    """(kind, is personal data, features) of the first candidates of a text, for training only."""
    text = text or ""
    strict, out = strict_spans(text), []
    around = lambda a, b: (text[max(a - _BEFORE, 0):a], text[b:b + _AFTER])
    for kind, a, b in [s for kind in KINDS for s in [s for s in strict if s[0] == kind][:CANDIDATES_PER_DOCUMENT]]:
        before, after = around(a, b)
        out += [(kind, True, span_features(before, s, after)) for s in {text[a:b], *_rewritten(kind, text[a:b])} if s]
    for kind, a, b in candidate_spans(text)[:CANDIDATES_PER_DOCUMENT]:
        if not any(a < y and x < b for _, x, y in strict):
            before, after = around(a, b)
            out.append((kind, False, span_features(before, text[a:b], after)))
    return out


@dataclass
class CandidateModel:
    """Trees and selection threshold by kind; empty if the texts hold too few examples of all kinds together."""
    trees: dict[str, BoostedTrees]
    thresholds: dict[str, float]


def training_documents(docs: DataFrame, rows: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Keys of at most ``rows`` documents, chosen by a hash: up to an eighth for each kind from those that
    hold a strict span of it, however rare they are, and the others from all documents."""
    @pandas_udf("array<string>")
    def kinds(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted({kind for kind, _, _ in strict_spans(t)}) for t in texts])

    # Every strict span holds a digit or an @.
    held = F.when(F.col("text").rlike("[0-9@]"), F.col("text"))
    marked = settled(docs.where("doc_id is not null").select("doc_id", kinds(held).alias("kinds")))
    share = rows // (2 * len(KINDS))
    chosen = bounded_sample(marked.select("doc_id").distinct(), "doc_id", rows - share * len(KINDS))
    for kind in KINDS:
        chosen = chosen.union(bounded_sample(marked.where(F.array_contains("kinds", kind)).select("doc_id").distinct(), "doc_id", share))
    return chosen.distinct()


def fit_candidates(docs: DataFrame, rows: int = TRAINING_DOCUMENTS) -> CandidateModel:
    """Fit on candidates of the ``training_documents``.

    The trees of a kind learn its strict spans against every other candidate, other kinds included.  A kind with
    under ``KIND_EXAMPLES`` spans uses trees that learn the spans of all kinds.
    """
    @pandas_udf("array<struct<kind:string,positive:boolean,features:array<double>>>")
    def candidates(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "positive", "features"), c)) for c in training_candidates(t)] for t in texts])

    texts = docs.select("doc_id", "text").join(F.broadcast(training_documents(docs, rows)), "doc_id").limit(rows)
    found = texts.select(F.explode(candidates("text")).alias("c")).select("c.*").toPandas()
    model = CandidateModel({}, {})
    if found.empty:
        return model
    found = found.assign(order=found["features"].map(tuple)).sort_values(["order", "kind", "positive"])
    x, tuning = np.stack(found["features"]), np.arange(len(found)) % 4 == 2
    for kind in KINDS:
        own = found["positive"] & (found["kind"] == kind)
        y = (own if own.sum() >= KIND_EXAMPLES else found["positive"]).to_numpy(float)
        if min(y.sum(), len(y) - y.sum()) >= KIND_EXAMPLES:
            model.trees[kind] = fit_trees(x[~tuning], y[~tuning])
            model.thresholds[kind] = max(0.5, precise_threshold(model.trees[kind].chances(x[tuning]), y[tuning], PRECISION))
    return model


def added_spans(text: str, strict: list[Span], model: CandidateModel) -> list[Span]:
    """Candidates that the trees select, best first; none overlaps a strict span or a better one."""
    proposed = [c for c in candidate_spans(text) if c[0] in model.trees]
    if not proposed:
        return []
    taken = np.array(sorted((a, b) for _, a, b in strict)).reshape(-1, 2)
    ends = np.maximum.accumulate(taken[:, 1]) if len(taken) else taken[:, 1]
    free = [c for c in proposed if not (i := int(np.searchsorted(taken[:, 0], c[2]))) or ends[i - 1] <= c[1]]
    rated = []
    for kind in {c[0] for c in free}:
        own = [c for c in free if c[0] == kind]
        x = np.array([span_features(text[max(a - _BEFORE, 0):a], text[a:b], text[b:b + _AFTER]) for _, a, b in own])
        chances = model.trees[kind].chances(x)
        rated += [(a, -p, KINDS.index(kind), b) for (_, a, b), p in zip(own, chances) if p >= model.thresholds[kind]]
    chosen, end = [], -1
    for a, _, kind, b in sorted(rated):
        if a >= end:
            chosen.append((KINDS[kind], a, b))
            end = b
    return chosen


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1], s[2])))


def spans_of(model: CandidateModel, text: str = "text") -> Column:
    """Struct of strict and all spans of a whole text, each as ``kind:start:end`` joined by commas.

    A null or empty text has none.
    """
    @pandas_udf("strict string, spans string")
    def find(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            strict = strict_spans(text)
            out.append((_listed(strict), _listed(strict + added_spans(text or "", strict, model))))
        return pd.DataFrame(out, columns=["strict", "spans"])

    return find(F.col(text))


def redacted(model: CandidateModel, text: str = "text") -> Column:
    """The whole text with each span replaced by its kind in angle brackets; overlapping spans become one."""
    @pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            strict = strict_spans(text)
            spans = sorted((a, b, k) for k, a, b in strict + added_spans(text or "", strict, model))
            parts, end = [], 0
            for a, b, kind in spans:
                if a >= end:
                    parts += [text[end:a], f"<{kind}>"]
                end = max(end, b)
            out.append("".join(parts) + text[end:] if spans else text)
        return pd.Series(out, dtype=object)

    return redact(F.col(text))


def document_spans_job(spark: SparkSession, base: str) -> DataFrame:
    """Every document with the number of strict spans by kind, their digest, and all spans found."""
    docs = read_table(spark, base, "documents")
    found = docs.select("doc_id", spans_of(fit_candidates(docs)).alias("found")).select("doc_id", "found.*")
    counts = [F.regexp_count("strict", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(F.col("strict"), 256).alias("base_sha256"), "spans")


__all__ = ["KINDS", "document_spans_job", "fit_candidates", "redacted", "spans_of", "strict_spans"]
