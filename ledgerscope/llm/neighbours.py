"""Near-duplicate embeddings by NN-descent on a graph of nearest neighbours.

Equal vectors are folded into one first.  A first graph comes from random projections: vectors on the
same side of some random planes are compared with each other.  Each round then compares the neighbours
of every vector with one another, since neighbours of neighbours are likely neighbours, until few lists
change.  A list has places for linked vectors and as many for others, so one full of links still leads
on.  The links of every vector are finally counted against its whole group.  A sample compared with all
vectors audits the result; while it finds too many links missing, further planes are drawn, and in the
end all vectors are compared.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerscope.llm.components import component_roots
from ledgerscope.llm.tables import read_table, settled

MIN_COSINE = 0.9
LIST_LENGTH = 10
PROJECTIONS = 10
# After this many projections without enough recall, all vectors are compared.
MOST_PROJECTIONS = 160
# Rounds end when a smaller share of the list entries is new.
CHANGED = 0.05
GROUP_ROWS = 512
FINER_PLANES = 24
# Vectors compared with all others at a time, and how many with few links an audit needs.
AUDIT_ROWS = 4096
AUDIT_LINKED = 200
RECALL = 0.97
_FORMAT = "<f8"


def unit_vectors(vectors: DataFrame, size: int, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """(id, unit): vectors of ``size`` components scaled to length one in double precision, as bytes.

    Zero vectors and those with null or non-finite components are left out.
    """

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array(batch.column(1).flatten().to_numpy(zero_copy_only=False), np.float64).reshape(batch.num_rows, -1)
            with np.errstate(all="ignore"):
                rows = rows / np.abs(rows).max(1, keepdims=True, initial=0)
                rows = rows / np.sqrt((rows ** 2).sum(1, keepdims=True))
            good = np.isfinite(rows).all(1)
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(good)),
                                              pa.array([r.tobytes() for r in rows[good]], pa.binary())], ["id", "unit"])

    whole = vectors.where((F.size(column) == size) & F.col(key).isNotNull()
                          & ~F.exists(column, lambda x: x.isNull()))
    return whole.select(F.col(key).cast("long"), column).mapInArrow(scale, "id long, unit binary")


def _in_groups(frame: DataFrame, keys: list[str], compare: Callable, schema: str) -> DataFrame:
    """``compare(ids, units, marks, copies)`` on each group of rows equal in ``keys``; groups must be small.

    Rows are read in order, so a task holds one group at a time.  ``compare`` returns columns.
    """
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held = None, []

        def result() -> pa.RecordBatch:
            ids, units, marks, copies = map(list, zip(*held))
            columns = compare(np.array(ids), np.frombuffer(b"".join(units), _FORMAT).reshape(len(ids), -1), np.array(marks),
                              np.array(copies))
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

        for batch in batches:
            columns = [column.to_pylist() for column in batch.columns]
            for own, row in zip(zip(*columns[4:]), zip(*columns[:4])):
                if own != group and held:
                    if len(held) > 1:
                        yield result()
                    held = []
                group = own
                held.append(row)
        if len(held) > 1:
            yield result()

    dealt = frame.select("id", "unit", "mark", "copies", *keys).repartition(*keys).sortWithinPartitions(*keys)
    return dealt.mapInArrow(run, schema)


def _in_blocks(members: DataFrame, keys: list[str], compare: Callable, schema: str) -> DataFrame:
    """``_in_groups`` for groups of any size: each is split into blocks at random, and every two blocks meet once.

    The mark of a row is its block.
    """
    sizes = members.groupBy(*keys).agg(F.count("*").alias("size")).where(F.col("size") > 2 * GROUP_ROWS)
    blocks = F.ceil(F.coalesce("size", F.lit(1)) / GROUP_ROWS)
    marked = members.join(sizes, keys, "left").withColumn("blocks", blocks).withColumn("mark", F.pmod(F.xxhash64("id"), "blocks"))
    meetings = marked.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    dealt = meetings.select("id", "unit", "mark", "copies", *keys, F.least("mark", "other").alias("low"), F.greatest("mark", "other").alias("high"))
    return _in_groups(dealt, [*keys, "low", "high"], compare, schema)


_PAIRS = "a long, b long, cosine double"


def _close_pairs(min_cosine: float) -> Callable:
    """Compares a group: the closest linked and the closest other vectors of each, and pairs that join all linked ones."""
    def compare(ids: np.ndarray, units: np.ndarray, marks: np.ndarray, copies: np.ndarray) -> list[np.ndarray]:
        cosines = units @ units.T
        np.fill_diagonal(cosines, -2)
        linked = cosines >= min_cosine
        width = min(LIST_LENGTH, len(ids) - 1)
        own, pairs = np.repeat(np.arange(len(ids)), width), []
        for wanted in (np.where(linked, -2, cosines), np.where(linked, cosines, -2)) if linked.any() else (cosines,):
            nearest = np.argpartition(-wanted, width - 1, axis=1)[:, :width].ravel()
            real = wanted[own, nearest] > -2
            pairs.append(np.stack([own[real], nearest[real]]))
        left = np.flatnonzero(linked.any(1))
        while len(left):
            queue, left = [left[0]], left[1:]
            while queue and len(left):
                at = queue.pop()
                joined = linked[at, left]
                queue += list(left[joined])
                pairs.append(np.stack([np.full(joined.sum(), at), left[joined]]))
                left = left[~joined]
        a, b = np.concatenate(pairs, axis=1)
        a, b = np.divmod(np.unique(np.minimum(a, b) * len(ids) + np.maximum(a, b)), len(ids))
        return [ids[a], ids[b], cosines[a, b]]

    return compare


def projected_pairs(units: DataFrame, rows: int, first: int, projections: int, min_cosine: float) -> DataFrame:
    """Close pairs among vectors on the same side of random planes, for each of several draws.

    The number of planes grows with ``rows`` so that groups stay near ``GROUP_ROWS``.  Further planes split
    groups that are larger, and what stays large is compared in blocks.
    """
    planes = max(0, math.ceil(math.log2(max(rows, 2) / GROUP_ROWS)))

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = np.frombuffer(b"".join(batch.column(1).to_pylist()), _FORMAT).reshape(batch.num_rows, -1)
            for draw in range(first, first + projections):
                sides = own @ np.random.default_rng(draw).normal(size=(own.shape[1], planes + FINER_PLANES)) > 0
                code = sides @ (1 << np.arange(planes + FINER_PLANES, dtype=np.int64))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(own), draw)),
                                                  pa.array(code % (1 << planes)), pa.array(code >> planes)],
                                                 ["id", "unit", "copies", "draw", "code", "finer"])

    coded = units.select("id", "unit", "copies").mapInArrow(
        codes, "id long, unit binary, copies long, draw long, code long, finer long")
    crowded = coded.groupBy("draw", "code").agg(F.count("*").alias("held")).where(F.col("held") > 2 * GROUP_ROWS)
    parts = F.pow(F.lit(2), F.least(F.ceil(F.log2(F.coalesce("held", F.lit(1)) / GROUP_ROWS)), F.lit(FINER_PLANES))).cast("long")
    dealt = coded.join(crowded, ["draw", "code"], "left").select(
        "id", "unit", "copies", "draw", "code", F.pmod("finer", F.greatest(parts, F.lit(1))).alias("part"))
    return _in_blocks(dealt, ["draw", "code", "part"], _close_pairs(min_cosine), _PAIRS)


def neighbour_lists(pairs: DataFrame, min_cosine: float) -> DataFrame:
    """(id, other, cosine, round) for the ``LIST_LENGTH`` closest linked neighbours of each vector and as many
    others, from pairs (a, b, cosine, round) in either direction."""
    both = (pairs.select(F.col("a").alias("id"), F.col("b").alias("other"), "cosine", "round").union(pairs.select("b", "a", "cosine", "round"))
            .groupBy("id", "other").agg(F.max("cosine").alias("cosine"), F.min("round").alias("round")))
    order = Window.partitionBy("id", F.col("cosine") >= min_cosine).orderBy(F.desc("cosine"), F.xxhash64("id", "other"))
    return both.withColumn("place", F.row_number().over(order)).where(F.col("place") <= LIST_LENGTH).drop("place")


def descend(lists: DataFrame, units: DataFrame, min_cosine: float, last: int) -> DataFrame:
    """Close pairs among the neighbours of each vector, the vector included, where round ``last`` changed its list."""
    changed = lists.where(F.col("round") == last).select("id").distinct()
    members = lists.join(changed, "id", "left_semi").select(F.col("id").alias("centre"), F.col("other").alias("id")).union(
        changed.select("id", "id"))
    dealt = members.join(units, "id").withColumn("mark", F.lit(0))
    return _in_groups(dealt, ["centre"], _close_pairs(min_cosine), _PAIRS)


def links_in_groups(groups: DataFrame, units: DataFrame, min_cosine: float) -> DataFrame:
    """(id, n_others, n_links): how many other vectors of its group (node, root) each links with, and how many
    rows these stand for."""
    def count(ids: np.ndarray, own: np.ndarray, marks: np.ndarray, copies: np.ndarray) -> list[np.ndarray]:
        linked = own @ own.T >= min_cosine
        np.fill_diagonal(linked, False)
        if marks.min() != marks.max():
            linked &= marks[:, None] != marks
        return [ids, linked.sum(1), linked @ copies]

    members = groups.withColumnRenamed("node", "id").join(units, "id")
    counts = _in_blocks(members, ["root"], count, "id long, others long, n long")
    return counts.groupBy("id").agg(F.sum("others").alias("n_others"), F.sum("n").alias("n_links"))


def audited_recall(units: DataFrame, rows: int, found: DataFrame, min_cosine: float) -> float:
    """Mean share of its links that ``found`` has for a linked vector, from vectors compared with all others.

    Vectors are drawn until ``AUDIT_LINKED`` of them have few links, or all are drawn.  The mean over those
    with few links counts if it is lower, so large groups cannot hide what small ones miss.
    """
    slices, shares = math.ceil(rows / AUDIT_ROWS), {True: [], False: []}
    for part in range(slices):
        drawn = units.where(F.pmod(F.xxhash64("id", F.lit(slices)), F.lit(slices)) == part)
        sample = drawn.join(found, "id", "left").select("id", "unit", F.coalesce("n_others", F.lit(0)).alias("seen")).collect()
        if not sample:
            continue
        queries = np.frombuffer(b"".join(bytes(row["unit"]) for row in sample), _FORMAT).reshape(len(sample), -1)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(queries), np.int64)
            for batch in batches:
                own = np.frombuffer(b"".join(batch.column(0).to_pylist()), _FORMAT).reshape(batch.num_rows, -1)
                for at in range(0, len(own), GROUP_ROWS):
                    total += (own[at:at + GROUP_ROWS] @ queries.T >= min_cosine).sum(0)
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["place", "n"])

        # Every vector also meets itself.
        for place, n in units.select("unit").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n")).collect():
            if n > 1:
                shares[n - 1 <= LIST_LENGTH].append(min(sample[place]["seen"] / (n - 1), 1.0))
        if len(shares[True]) >= AUDIT_LINKED:
            break
    return min((float(np.mean(s)) for s in (shares[True], shares[True] + shares[False]) if s), default=1.0)


def _linked_units(whole: DataFrame, min_cosine: float, recall: float) -> DataFrame:
    """(unit, n_links, root) of every distinct unit vector in ``whole`` (id, unit)."""
    units = settled(whole.groupBy("unit").agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    rows, lists, links, drawn, last = units.count(), None, None, 0, 0
    while True:
        # Twice as many projections each time the audit asks for more.
        more, exact = max(drawn, PROJECTIONS), drawn >= MOST_PROJECTIONS
        found = (_in_blocks(units.withColumn("all", F.lit(0)), ["all"], _close_pairs(min_cosine), _PAIRS) if exact
                 else projected_pairs(units, rows, drawn, more, min_cosine))
        drawn += more
        while True:
            last += 1
            found = settled(found)
            near = found.where(F.col("cosine") >= min_cosine).select("a", "b")
            links = near if links is None else links.union(near)
            pairs = found.withColumn("round", F.lit(last))
            lists = settled(neighbour_lists(pairs if lists is None else pairs.union(
                lists.select(F.col("id").alias("a"), F.col("other").alias("b"), "cosine", "round")), min_cosine))
            new, entries = lists.agg(F.count_if(F.col("round") == last), F.count("*")).first()
            if exact or new <= CHANGED * entries:
                break
            found = descend(lists, units, min_cosine, last)
        groups = settled(component_roots(links))
        counts = settled(links_in_groups(groups, units, min_cosine))
        if exact or audited_recall(units, rows, counts, min_cosine) >= recall:
            break
    return (units.join(groups.withColumnRenamed("node", "id"), "id", "left").join(counts, "id", "left")
            .select("unit", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "id").alias("root")))


def linked_vectors(vectors: DataFrame, key: str = "vec_id", column: str = "embedding", min_cosine: float = MIN_COSINE,
                   recall: float = RECALL) -> DataFrame:
    """Every vector with its number of links, the smallest key of its group, and whether it is that one.

    Vectors without a direction (see ``unit_vectors``) and those without a key link with nothing.  Vectors are
    compared with those of as many components, one search for each number of components.  Keys
    are taken to be unique; of rows that share one, the first vector found stands for all.
    """
    sizes = [row["size"] for row in vectors.groupBy(F.size(column).alias("size")).count().where("size > 0 and count > 1").collect()]
    found = None
    for size in sizes or [1]:
        whole = settled(unit_vectors(vectors, size, key, column).dropDuplicates(["id"]))
        part = whole.join(_linked_units(whole, min_cosine, recall), "unit").drop("unit")
        found = part if found is None else found.unionByName(part)
    return (vectors.select(F.col(key).cast("long").alias("id")).join(found, "id", "left")
            .select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                    F.coalesce("root", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("component_id") == F.col(key), F.lit(False))))


def embedding_duplicates_job(spark: SparkSession, base: str) -> DataFrame:
    """Every embedding with its links at ``MIN_COSINE`` and its group."""
    return linked_vectors(read_table(spark, base, "embeddings"))
