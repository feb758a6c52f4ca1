"""Spelling variants: words that differ from a much more frequent one by a single letter.

Every beginning of a word is a node of a trie, and every ending a node of the trie of reversed words.  A word with
letter i skipped is the pair (node before i, node after i); a word with room for a letter at i is the pair of nodes that meet
there.  Two words differ by one replaced letter if they share a pair with a skipped letter, and by one more letter if such a pair of
the longer word is a meeting pair of the shorter.  So one shuffle on pairs of numbers finds exactly the near
words.  A pair holds at most one word per letter of the alphabet and one without it, however large the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.llm.tables import settled

LETTER = "[A-Za-zÀ-ÿ]"
MIN_CHARS = 6
MIN_COUNT = 5
# How much more frequent the usual form of a word is than the word.
FORM_RATIO = 5
_ROWS = 1 << 16
_LETTERS_AT_ONCE = 1 << 14
# What a pair of nodes leaves out: nothing, the first of equal letters in a row, a letter like the one before.
_NOTHING, _FIRST, _REPEATED = 0, 1, 2


def word_counts(docs: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n) of every run of Latin letters, A to Z in lower case, with its occurrences in all texts."""
    # Shorter runs are passed over in the search itself, so no row is made of them.
    words = docs.select(F.explode(F.regexp_extract_all("text", F.lit(f"{LETTER}{{{max(min_chars, 1)},}}"), F.lit(0))).alias("word"))
    # Letter by letter translation is slow, and most words have no capital that would need it.
    lowered = words.select(F.when(F.lower("word") == F.col("word"), F.col("word")).otherwise(
        F.translate("word", ascii_uppercase, ascii_lowercase)).alias("word"))
    return lowered.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def trie_nodes(word: str) -> np.ndarray:
    """Numbers of the nodes on the way through ``word``, from the root to its last letter.

    A node's number is a hash of the way to it, so every task gives it the same one without a shared dictionary.
    """
    way = xxhash.xxh64()
    nodes = [way.intdigest()]
    letters = word.encode("utf-32-le")
    for at in range(0, len(letters), 4):
        way.update(letters[at:at + 4])
        nodes.append(way.intdigest())
    return np.array(nodes, np.uint64).view(np.int64)


def pairs_of(words: list[str], ranks: list[int]) -> Iterator[pa.RecordBatch]:
    """(before, after, left_out, rank) for every letter and every gap of each word, computed for all words together."""
    # Gaps of all words in a row: the letter behind a gap has its index, and a space stands behind a word's last gap.
    before = np.concatenate([trie_nodes(word) for word in words])
    after = np.concatenate([trie_nodes(word[::-1])[::-1] for word in words])
    letters = np.frombuffer(" ".join([*words, ""]).encode("utf-32-le"), np.uint32)
    gaps = np.array([len(word) + 1 for word in words])
    ends = np.cumsum(gaps)
    repeated = letters == np.roll(letters, 1)
    repeated[ends - gaps] = False
    rank = np.repeat(np.array(ranks, np.int64), gaps)
    at = np.delete(np.arange(len(letters)), ends - 1)
    columns = (np.concatenate([before[at], before]), np.concatenate([after[at + 1], after]),
               np.concatenate([np.where(repeated[at], _REPEATED, _FIRST), np.full(len(before), _NOTHING)]).astype(np.int8),
               np.concatenate([rank[at], rank]))
    for start in range(0, len(columns[0]), _ROWS):
        yield pa.RecordBatch.from_arrays([pa.array(c[start:start + _ROWS]) for c in columns], ["before", "after", "left_out", "rank"])


def _node_pairs(words: DataFrame) -> DataFrame:
    """The pairs of nodes of all ``words``."""
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            taken, ranks, letters = [], [], 0
            for word, rank in zip(*(column.to_pylist() for column in batch.columns)):
                taken.append(word)
                ranks.append(rank)
                letters += len(word)
                # Words can be very long, so letters are counted, not words.
                if letters >= _LETTERS_AT_ONCE:
                    yield from pairs_of(taken, ranks)
                    taken, ranks, letters = [], [], 0
            if taken:
                yield from pairs_of(taken, ranks)

    return words.select("word", "rank").mapInArrow(spread, "before long, after long, left_out byte, rank long")


def near_words(words: DataFrame) -> DataFrame:
    """(rank, n_near, best) of every word with near words: how many, and the lowest rank among them.

    ``words`` holds distinct (word, rank).  Words are near if one letter inserted, deleted or replaced leads from one to the other.
    """
    pair = Window.partitionBy("before", "after")
    rank_of = lambda *kinds: F.when(F.col("left_out").isin(*kinds), F.col("rank"))
    replaced, first, room = rank_of(_FIRST, _REPEATED), rank_of(_FIRST), rank_of(_NOTHING)
    whole = pair.orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    met = _node_pairs(words).select(
        "rank", "left_out", F.count(replaced).over(whole).alias("replaced"), F.count(first).over(whole).alias("longer"),
        F.count(room).over(whole).alias("shorter"), F.min(replaced).over(whole).alias("best_replaced"),
        F.nth_value(replaced, 2, ignoreNulls=True).over(whole).alias("next_replaced"),
        F.min(first).over(whole).alias("best_longer"), F.min(room).over(whole).alias("best_shorter"))
    other = F.when(F.col("best_replaced") == F.col("rank"), F.col("next_replaced")).otherwise(F.col("best_replaced"))
    # Of equal letters in a row only the first counts as left out, or a shorter word would be met at each of them.
    near = F.when(F.col("left_out") == _NOTHING, F.col("longer")).when(
        F.col("left_out") == _FIRST, F.col("replaced") - 1 + F.col("shorter")).otherwise(F.col("replaced") - 1)
    best = F.when(F.col("left_out") == _NOTHING, F.col("best_longer")).when(
        F.col("left_out") == _FIRST, F.least(other, "best_shorter")).otherwise(other)
    return met.select("rank", near.alias("near"), best.alias("best")).where("near > 0").groupBy("rank").agg(
        F.sum("near").alias("n_near"), F.min("best").alias("best"))


def _last_forms(forms: DataFrame) -> DataFrame:
    """(rank, root) from (rank, form): where following forms from each word ends.

    Each round doubles the steps taken.  A form is FORM_RATIO times as frequent as its word, so ways are short.
    """
    roots = settled(forms.select("rank", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("rank").alias("root"), F.col("root").alias("further"))
        moved = settled(roots.join(onward, "root", "left").select("rank", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        if not moved.where("moved").limit(1).count():
            return moved.select("rank", "root")
        roots = moved.select("rank", "root")


def spelling_forms(counts: DataFrame, form_ratio: float = FORM_RATIO) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every row of ``counts`` (distinct word, n).

    A word's form is its most frequent near word (of equals the first in code-point order) if that is ``form_ratio``
    times as frequent, else null; the root is the last of the forms that follow from it, or the word itself.
    """
    # Ranks rise through the sorted partitions, so a lower one is a more frequent word.
    words = settled(counts.orderBy(F.desc("n"), "word").select("word", "n", F.monotonically_increasing_id().alias("rank")))
    near = words.join(near_words(words), "rank", "left")
    named = words.select(F.col("rank").alias("best"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    usual = F.col("form_n") >= form_ratio * F.col("n")
    known = settled(near.join(named, "best", "left").select(
        "rank", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best")).alias("best"),
        F.when(usual, F.col("form")).alias("form"), F.when(usual, F.col("form_n")).alias("form_n")))
    roots = _last_forms(known.where("form is not null").select("rank", F.col("best").alias("form")))
    ends = roots.join(words.select(F.col("rank").alias("root"), F.col("word").alias("end")), "root").select("rank", "end")
    return known.join(ends, "rank", "left").select("word", "form", F.coalesce("end", "word").alias("root"), "n", "n_near", "form_n")


def spelling_report(docs: DataFrame) -> DataFrame:
    """Spelling forms of every frequent enough word in the texts of ``docs``; null texts hold none, repeated rows count again."""
    return spelling_forms(word_counts(docs))
