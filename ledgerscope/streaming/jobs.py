"""Streaming jobs over the ledger tables, run until the available input is consumed."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope import schemas
from ledgerscope.functions import epoch_day, timestamp_day
from ledgerscope.operators.activity import event_parties
from ledgerscope.operators.temporal import bounded_broadcast
from ledgerscope.plans.common import source_key
from ledgerscope.session import path_exists, work_dir
from ledgerscope.sinks.versions import BucketedTable, replace_by
from ledgerscope.sources.tables import read_table, row_hashes, stream_table


def stream_root(spark: SparkSession, base: str, name: str) -> str:
    """Checkpoint and output folder of one stream over source ``base``: under
    ``ledgerscope.stream.dir`` when set, else under the shared checkpoint folder."""
    root = spark.conf.get("ledgerscope.stream.dir", None) or work_dir(spark, "streams")
    return f"{root}/{source_key(base)}/{name}"


# Buckets of a stream's current table: few for one row per day, more for one row per address.
SERIES_BUCKETS = 8
ADDRESS_BUCKETS = 64


def current_table(spark: SparkSession, root: str, schema: str, key: str, buckets: int = SERIES_BUCKETS) -> BucketedTable:
    """The table that a stream keeps up to date by ``key``, in buckets by its hash."""
    return BucketedTable(spark, f"{root}/out", schema, F.pmod(F.xxhash64(key), F.lit(buckets)))


def merge_into(table: BucketedTable, key: str) -> Callable[[DataFrame, int], None]:
    """A sink in which each batch's rows replace those of the same key, in the buckets they fall into.

    A batch that runs again after a stop puts the same rows in their place, so nothing counts twice.
    """
    return lambda batch, batch_id: table.update(batch, replace_by(key))


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_updates(spark: SparkSession, updates: DataFrame, root: str, sink: Callable[[DataFrame, int], None],
                mode: str = "update") -> None:
    """Run ``updates`` over all input available now, each batch given to ``sink``.

    State is kept in RocksDB, on disk, whatever the session's default.  Restarting resumes from
    ``<root>/checkpoint``: files already read are skipped and the aggregation state is restored.
    """
    usual = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        query = (updates.writeStream.outputMode(mode).foreachBatch(sink)
                 .option("checkpointLocation", f"{root}/checkpoint")
                 .trigger(availableNow=True).start())
    finally:
        spark.conf.set(STATE_STORE, usual)
    query.awaitTermination()


def keep_current(spark: SparkSession, updates: DataFrame, root: str, schema: str, buckets: int = SERIES_BUCKETS) -> DataFrame:
    """Run ``updates`` into the current table under ``root`` and return it; the first column of ``schema`` is the key."""
    key = schema.split()[0]
    table = current_table(spark, root, schema, key, buckets)
    run_updates(spark, updates, root, merge_into(table, key))
    return table.read()


def once_each(txs: DataFrame, value: Column, name: str) -> DataFrame:
    """``value`` of every transaction row, exact repeated rows once, every row however late.

    The stream remembers a row by 128 bits of hashes, not by its columns.
    """
    return txs.select(value.alias(name), *row_hashes(txs)).dropDuplicates([name, "h1", "h2"])


def daily_tx_count_updates(txs: DataFrame) -> DataFrame:
    """Streaming (day, tx_count): exact repeated rows once, every row however late."""
    return once_each(txs, epoch_day("burn_block_time"), "day").groupBy("day").agg(F.count("*").alias("tx_count"))


def stream_daily_tx_counts_job(spark: SparkSession, base: str) -> DataFrame:
    """Transaction counts per UTC day, maintained from the transaction table as a stream."""
    root = stream_root(spark, base, "daily_tx_counts")
    return keep_current(spark, daily_tx_count_updates(stream_table(spark, base, "txs")), root, "day date, tx_count bigint")


def _dated_parties(spark: SparkSession, base: str) -> DataFrame:
    events = stream_table(spark, base, "stx_events").select("block_height", "sender", "recipient")
    canon = read_table(spark, base, "blocks").where("canonical").select(
        "block_height", epoch_day("burn_block_time").alias("day"))
    # Stream-static join: the block dimension is static and grows with the chain's length; it
    # is broadcast only after a count shows it fits, else the join shuffles.
    return event_parties(events.join(bounded_broadcast(canon), "block_height"), "day")


def daily_active_updates(parties: DataFrame) -> DataFrame:
    """Streaming (day, active_addresses) from (day, address) rows."""
    return parties.dropDuplicates(["day", "address"]).groupBy("day").agg(F.count("*").alias("active_addresses"))


def stream_daily_active_addresses_job(spark: SparkSession, base: str) -> DataFrame:
    """Distinct active addresses per day from token events read as a stream, dated by the
    canonical block at their height."""
    root = stream_root(spark, base, "daily_active_addresses")
    return keep_current(spark, daily_active_updates(_dated_parties(spark, base)), root, "day date, active_addresses bigint")


def stream_microblocks_per_day_job(spark: SparkSession, base: str) -> DataFrame:
    """Microblocks received per UTC day, from the microblock table read as a stream."""
    mb = stream_table(spark, base, "microblocks")
    updates = (mb.dropDuplicates(["microblock_hash"])
               .groupBy(timestamp_day("receive_timestamp").alias("day")).agg(F.count("*").alias("microblock_count")))
    return keep_current(spark, updates, stream_root(spark, base, "microblocks_per_day"), "day date, microblock_count bigint")


# A sliding window of WINDOW_SECONDS that advances every SLICE_SECONDS is the sum of the
# WINDOW_SECONDS / SLICE_SECONDS slices it covers.
SLICE_SECONDS = 1800
WINDOW_SECONDS = 86400


def slice_count_updates(txs: DataFrame) -> DataFrame:
    """Streaming (slice, tx_count) per 30-minute slice of burn_block_time (epoch seconds of
    its start); exact repeated rows once, every row however late.

    Each row updates one slice, not the 48 sliding windows it falls in, so the state store
    does 1/48 of the work a sliding-window aggregation would.
    """
    start = (F.floor(F.col("burn_block_time") / SLICE_SECONDS) * SLICE_SECONDS).cast("long")
    return once_each(txs, start, "slice").groupBy("slice").agg(F.count("*").alias("tx_count"))


def trailing_windows(slices: DataFrame) -> DataFrame:
    """(window_start, window_end, tx_count) of every 24-hour window [e - 86400, e), e a
    multiple of 30 minutes, that holds at least one transaction, from per-slice counts.

    A slice starting at s lies in the windows ending at s + 1800, ..., s + 86400; the slice
    table has one row per 30 minutes of history, so this expansion stays small.
    """
    steps = F.explode(F.sequence(F.lit(1), F.lit(WINDOW_SECONDS // SLICE_SECONDS))).alias("k")
    ends = slices.select("slice", "tx_count", steps).select(
        (F.col("slice") + F.col("k") * SLICE_SECONDS).alias("e"), "tx_count")
    return ends.groupBy("e").agg(F.sum("tx_count").alias("tx_count")).select(
        F.timestamp_seconds(F.col("e") - WINDOW_SECONDS).alias("window_start"),
        F.timestamp_seconds("e").alias("window_end"), F.col("tx_count").cast("long").alias("tx_count"))


def stream_trailing_24h_txs_job(spark: SparkSession, base: str) -> DataFrame:
    """Transactions in sliding 24-hour windows advancing every 30 minutes, from the
    transaction table read as a stream: the stream keeps per-slice counts, and the windows
    are summed from the newest count of each slice."""
    return trailing_windows(keep_current(spark, slice_count_updates(stream_table(spark, base, "txs")),
                                         stream_root(spark, base, "trailing_24h_slices"), "slice bigint, tx_count bigint"))


def stream_address_first_seen_job(spark: SparkSession, base: str) -> DataFrame:
    """First day each address appears in token events, kept as per-address state."""
    updates = _dated_parties(spark, base).groupBy("address").agg(F.min("day").alias("first_day"))
    return keep_current(spark, updates, stream_root(spark, base, "address_first_seen"), "address string, first_day date", ADDRESS_BUCKETS)


def _append_batch(table: str) -> Callable[[DataFrame, int], None]:
    """Appends each batch in a folder of its own, which a repeated batch replaces."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")
    return write


def stream_price_ingest_job(spark: SparkSession, base: str) -> DataFrame:
    """Append hourly USD rates from a stream to a rate table, each (symbol, timestamp) once,
    across restarts too: the stream's own state knows the rates already stored."""
    root = stream_root(spark, base, "price_ingest")
    table = f"{root}/table"
    rates = stream_table(spark, base, "usd_rates").dropDuplicates(["symbol", "unix_timestamp"])
    run_updates(spark, rates, root, _append_batch(table), mode="append")
    if not path_exists(spark, table):
        return spark.createDataFrame([], schemas.USD_RATES)
    return spark.read.parquet(table).select("symbol", "unix_timestamp", "price_usd")


# DuckDB statements for the final state of each stream, which equals the batch answer.

_DAY = "(DATE '1970-01-01' + CAST(burn_block_time // 86400 AS INTEGER))"

STREAM_DAILY_TX_COUNTS_SQL = f"SELECT {_DAY} AS day, count(*) AS tx_count FROM (SELECT DISTINCT * FROM txs) GROUP BY 1"

STREAM_DAILY_ACTIVE_ADDRESSES_SQL = f"""
WITH e AS (SELECT {_DAY} AS day, s.sender, s.recipient FROM stx_events s
           JOIN blocks b ON b.block_height = s.block_height AND b.canonical),
p AS (SELECT day, sender AS a FROM e WHERE sender IS NOT NULL UNION SELECT day, recipient FROM e WHERE recipient IS NOT NULL)
SELECT day, count(*) AS active_addresses FROM p GROUP BY 1
"""

STREAM_MICROBLOCKS_PER_DAY_SQL = """
SELECT CAST(receive_timestamp AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT microblock_hash) AS microblock_count
FROM microblocks GROUP BY 1
"""

STREAM_TRAILING_24H_TXS_SQL = """
WITH t AS (SELECT DISTINCT * FROM txs),
e AS (SELECT DISTINCT (burn_block_time // 1800 + k) * 1800 AS e FROM t, range(1, 49) r(k))
SELECT make_timestamp((e.e - 86400) * 1000000) AS window_start, make_timestamp(e.e * 1000000) AS window_end,
       count(*) AS tx_count
FROM e JOIN t ON t.burn_block_time >= e.e - 86400 AND t.burn_block_time < e.e GROUP BY e.e
"""

STREAM_ADDRESS_FIRST_SEEN_SQL = f"""
WITH e AS (SELECT {_DAY} AS day, s.sender, s.recipient FROM stx_events s
           JOIN blocks b ON b.block_height = s.block_height AND b.canonical),
p AS (SELECT day, sender AS a FROM e WHERE sender IS NOT NULL UNION ALL SELECT day, recipient FROM e WHERE recipient IS NOT NULL)
SELECT a AS address, min(day) AS first_day FROM p GROUP BY 1
"""

STREAM_PRICE_INGEST_SQL = """
SELECT DISTINCT ON (symbol, unix_timestamp) symbol, unix_timestamp, price_usd FROM usd_rates
"""
