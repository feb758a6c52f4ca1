"""Time and height lookups: day height ranges, thinning, as-of rates and cycle intervals.

The lookup tables here (blocks, rates, cycles) grow with the length of the chain, not with
transaction volume.  They are still broadcast only after their size has been counted;
beyond the bound the same joins run as shuffled equi-joins.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.functions import SECONDS_PER_DAY, cycle_phase, date_epoch, epoch_day

# Largest lookup table (rows) that may be copied to every executor.  Above it, joins shuffle.
BROADCAST_MAX_ROWS = 2_000_000
# Width of the height buckets that index the days.
HEIGHT_BUCKET = 100


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when a count shows it holds at most ``max_rows`` rows;
    a lookup over the bound is joined by a shuffle instead.

    The lookups passed here are derived from chain-length tables (blocks, rates, cycles), so
    computing them once for the count and once more for the join is cheap, and nothing stays
    cached in a long-running session after the job.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def top_k_distinct(rows: DataFrame, order: list, k: int, copy_key: list[str] | None = None) -> DataFrame:
    """The first k rows in ``order`` after dropping copies (rows equal in ``copy_key``, or in
    every column), without de-duplicating the whole input.

    Copies share their ordering values, so the first k distinct rows lie within the first
    m raw rows as soon as those hold k distinct ones.  A distributed top-m (each task keeps
    m rows) finds them; only when copies crowd the top m does it fall back to a full
    de-duplication.
    """
    def dedupe(df: DataFrame) -> DataFrame:
        return df.dropDuplicates(copy_key) if copy_key else df.distinct()

    m = 4 * k
    head = dedupe(rows.orderBy(*order).limit(m)).persist(StorageLevel.MEMORY_AND_DISK)
    if head.count() >= k or rows.limit(m + 1).count() <= m:
        return head.orderBy(*order).limit(k)
    head.unpersist()
    return dedupe(rows).orderBy(*order).limit(k)


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def day_bounds(start: dt.date, end: dt.date) -> tuple[int, int]:
    """Epoch seconds [lo, hi) covering the UTC days start..end inclusive."""
    lo = (as_date(start) - dt.date(1970, 1, 1)).days * SECONDS_PER_DAY
    hi = ((as_date(end) - dt.date(1970, 1, 1)).days + 1) * SECONDS_PER_DAY
    return lo, hi


def canonical_block_times(blocks: DataFrame, axis: str = "block_height") -> DataFrame:
    """(height, burn_block_time) of canonical blocks on either height axis."""
    return blocks.where("canonical").select(axis, "burn_block_time")


def day_height_ranges(blocks: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """(day, lo, hi): lowest and highest height of the blocks (canonical or not) of each day."""
    lo, hi = day_bounds(start, end)
    return (blocks.where((F.col("burn_block_time") >= lo) & (F.col("burn_block_time") < hi))
            .groupBy(epoch_day("burn_block_time").alias("day"))
            .agg(F.min("block_height").alias("lo"), F.max("block_height").alias("hi")))


def day_height_index(ranges: DataFrame) -> DataFrame:
    """(height_bucket, day, lo, hi): each day's range of heights, once for every bucket of heights that it touches.

    It has far fewer rows than the chain has heights, so it can be broadcast for long chains too.
    """
    touched = F.sequence(F.floor(F.col("lo") / HEIGHT_BUCKET), F.floor(F.col("hi") / HEIGHT_BUCKET))
    return ranges.select(F.explode(touched).alias("height_bucket"), "day", "lo", "hi")


def on_days(rows: DataFrame, index: DataFrame) -> DataFrame:
    """Attach every day of a day height index whose range holds the row's block_height.  A height on a
    day boundary can belong to two days, exactly as the ranges overlap."""
    height = F.col("block_height")
    held = (F.floor(height / HEIGHT_BUCKET) == F.col("height_bucket")) & height.between(F.col("lo"), F.col("hi"))
    return rows.join(index, held).drop("height_bucket", "lo", "hi")


def with_days(rows: DataFrame, blocks: DataFrame, start: dt.date, end: dt.date,
              days: DataFrame | None = None) -> DataFrame:
    """Attach every day in [start, end] whose height range holds the row's block_height.

    ``days`` is a day height index already sized by :func:`bounded_broadcast`, for jobs that
    date several tables with the same index.
    """
    if days is None:
        days = bounded_broadcast(day_height_index(day_height_ranges(blocks, start, end)))
    return on_days(rows, days)


def with_canonical_time(rows: DataFrame, blocks: DataFrame, height_col: str = "block_height",
                        axis: str = "block_height", how: str = "inner") -> DataFrame:
    """Attach burn_block_time of the canonical block at the row's height (inner join)."""
    times = canonical_block_times(blocks, axis).withColumnRenamed(axis, height_col)
    return rows.join(bounded_broadcast(times), height_col, how)


def day_spine(spark, start: dt.date, end: dt.date) -> DataFrame:
    """One row per date in [start, end] (empty when start > end)."""
    start, end = as_date(start), as_date(end)
    n = (end - start).days + 1
    base = F.lit(start.isoformat()).cast("date")
    return spark.range(max(n, 0)).select(F.date_add(base, F.col("id").cast("int")).alias("day"))


def every_nth(rows: DataFrame, day_col: str, start: dt.date, end: dt.date, n: int = 2) -> DataFrame:
    """Keep days whose number from ``start`` is a multiple of n, plus ``end`` itself."""
    num = F.datediff(F.col(day_col), F.lit(as_date(start).isoformat()).cast("date"))
    return rows.where((num % n == 0) | (F.col(day_col) == F.lit(as_date(end).isoformat()).cast("date")))


def every_nth_position(rows: DataFrame, pos_col: str, n: int) -> DataFrame:
    """Keep positions 0, n, 2n, ... and the last position of the (bounded) series."""
    last = rows.agg(F.max(pos_col)).scalar()
    return rows.where((F.col(pos_col) % n == 0) | (F.col(pos_col) == last))


# Width of the time buckets that index rate intervals for the as-of join.
RATE_BUCKET_SECONDS = SECONDS_PER_DAY


def rate_intervals(rates: DataFrame, symbol: str, bucket_seconds: int = RATE_BUCKET_SECONDS) -> DataFrame:
    """Validity intervals [lo, hi) of one symbol's rates, one row per time bucket they touch.

    The newest rate has no end (hi null) and is indexed in its own bucket only; facts later
    than that bucket are pointed at it by :func:`asof_bucket`.
    """
    r = (rates.where(F.col("symbol") == symbol)
         .dropDuplicates(["unix_timestamp"])
         .select(F.col("unix_timestamp").alias("lo"), F.col("price_usd").alias("rate")))
    # Rates are put in order within each bucket; the last one there ends with the next bucket's first.
    b_lo = F.floor(F.col("lo") / bucket_seconds)
    firsts = r.groupBy(b_lo.alias("own")).agg(F.min("lo").alias("first"))
    following = firsts.select("own", F.lead("first").over(Window.orderBy("own")).alias("next_first"))
    inside = F.lead("lo").over(Window.partitionBy("own").orderBy("lo"))
    iv = (r.withColumn("own", b_lo).withColumn("hi_inside", inside).join(following, "own")
          .withColumn("hi", F.coalesce("hi_inside", "next_first")))
    b_hi = F.when(F.col("hi").isNull(), b_lo).otherwise(F.floor((F.col("hi") - 1) / bucket_seconds))
    return iv.select("lo", "hi", "rate", F.explode(F.sequence(b_lo, b_hi)).alias("bucket"))


def asof_rate(facts: DataFrame, rates: DataFrame, time_col: str, symbol: str,
              out_col: str = "rate", bucket_seconds: int = RATE_BUCKET_SECONDS) -> DataFrame:
    """Attach the ``symbol`` rate in force at ``time_col``: price_usd at the greatest
    unix_timestamp <= time, null when there is none.  Every fact row is kept once.

    The facts never shuffle: rate intervals are bucketed by time, broadcast after a size
    check, and matched by an equi-join on the bucket plus the interval test.
    """
    intervals = rate_intervals(rates, symbol, bucket_seconds)
    max_bucket = intervals.agg(F.max("bucket")).scalar()
    iv = bounded_broadcast(intervals).alias("iv")
    t = F.col(time_col)
    keyed = facts.withColumn("_asof_bucket", F.least(F.floor(t / bucket_seconds), max_bucket))
    cond = ((F.col("_asof_bucket") == F.col("iv.bucket")) & (F.col("iv.lo") <= t)
            & (F.col("iv.hi").isNull() | (t < F.col("iv.hi"))))
    return (keyed.join(iv, cond, "left")
            .select(*[keyed[c] for c in facts.columns], F.col("iv.rate").alias(out_col)))


def latest_rate_at(rates: DataFrame, symbol: str, at: int | Column) -> Column:
    """Scalar subquery: ``symbol`` price_usd at the greatest unix_timestamp <= ``at``."""
    at = F.lit(at) if not isinstance(at, Column) else at
    return (rates.where((F.col("symbol") == symbol) & (F.col("unix_timestamp") <= at))
            .agg(F.max_by("price_usd", "unix_timestamp")).scalar())


# Width of the Bitcoin-height buckets that index cycles (one cycle is 2100 Bitcoin blocks).
CYCLE_BUCKET = 2100


def cycle_index(cycles: DataFrame, bucket: int = CYCLE_BUCKET) -> DataFrame:
    """(bucket, candidates): for each height bucket, the cycles touching it, lowest number first."""
    b = F.explode(F.sequence(F.floor(F.col("start_height") / bucket),
                             F.floor((F.col("end_height") - 1) / bucket))).alias("bucket")
    exploded = cycles.where(F.col("end_height") > F.col("start_height")).select(
        b, F.struct("cycle_no", "start_height", "end_height").alias("c"))
    return exploded.groupBy("bucket").agg(F.sort_array(F.collect_list("c")).alias("candidates"))


def with_cycle(rows: DataFrame, cycles: DataFrame, height_col: str = "burn_block_height",
               bucket: int = CYCLE_BUCKET) -> DataFrame:
    """Attach cycle_no, blocks_left and phase of the lowest cycle with start <= h < end.

    Rows are matched to the few candidate cycles of their height bucket, so the fact side
    neither shuffles nor multiplies; rows without a cycle get nulls.
    """
    idx = bounded_broadcast(cycle_index(cycles, bucket)).alias("ci")
    h = F.col(height_col)
    keyed = rows.withColumn("_cycle_bucket", F.floor(h / bucket))
    joined = keyed.join(idx, F.col("_cycle_bucket") == F.col("ci.bucket"), "left")
    match = F.filter(F.coalesce(F.col("ci.candidates"), F.array()),
                     lambda c: (c["start_height"] <= h) & (h < c["end_height"]))
    hit = F.get(match, 0)
    return joined.select(
        *[keyed[c] for c in rows.columns],
        hit["cycle_no"].alias("cycle_no"),
        (hit["end_height"] - h).alias("blocks_left"),
        cycle_phase(h, hit["start_height"], hit["end_height"]).alias("phase"),
        hit["start_height"].alias("cycle_start_height"),
        hit["end_height"].alias("cycle_end_height"))


def date_lit(d: dt.date) -> Column:
    return F.lit(as_date(d).isoformat()).cast("date")


def midnight_epoch(d: dt.date) -> int:
    return (as_date(d) - dt.date(1970, 1, 1)).days * SECONDS_PER_DAY


__all__ = ["BROADCAST_MAX_ROWS", "bounded_broadcast", "as_date", "day_bounds",
           "canonical_block_times", "day_height_ranges", "day_height_index", "on_days", "with_days",
           "with_canonical_time", "day_spine", "every_nth", "every_nth_position", "rate_intervals",
           "asof_rate", "latest_rate_at", "cycle_index", "with_cycle", "date_lit", "midnight_epoch",
           "date_epoch"]
