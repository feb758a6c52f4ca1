"""Streams equal their batch twins after late files arrive and after a restart."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq

from ledgerscope import schemas
from ledgerscope.plans import activity
from ledgerscope.streaming import jobs
from tests.conftest import data_dir, duckdb_over, rows_of


def _split_source(scratch: str, scale: str = "sf0.001") -> tuple[str, list]:
    """A source folder whose txs, stx_events, microblocks and usd_rates are folders of files;
    the second half of each table (late rows included) is held back for a later arrival."""
    src = data_dir(scale)
    base = os.path.join(scratch, "src")
    os.makedirs(base)
    shutil.copy(os.path.join(src, "blocks.parquet"), os.path.join(base, "blocks.parquet"))
    held = []
    for name in ("txs", "stx_events", "microblocks", "usd_rates"):
        table = pq.read_table(os.path.join(src, f"{name}.parquet"))
        folder = os.path.join(base, f"{name}.parquet")
        os.makedirs(folder)
        half = table.num_rows // 2
        # Reversed halves: the later file carries the older rows, so they arrive late.
        pq.write_table(table.slice(half), os.path.join(folder, "part-0.parquet"))
        held.append((table.slice(0, half), os.path.join(folder, "part-1.parquet")))
    return base, held


def _batch_daily(spark, base):
    from ledgerscope.sources.tables import read_table
    from ledgerscope.functions import epoch_day
    from pyspark.sql import functions as F
    txs = read_table(spark, base, "txs").distinct()
    return txs.groupBy(epoch_day("burn_block_time").alias("day")).agg(F.count("*").alias("tx_count"))


def _batch_trailing(spark, base):
    """Sliding 24-hour windows every 30 minutes straight from Spark's window function."""
    from ledgerscope.sources.tables import read_table
    from pyspark.sql import functions as F
    txs = read_table(spark, base, "txs").distinct()
    w = F.window(F.timestamp_seconds("burn_block_time"), "24 hours", "30 minutes")
    return txs.groupBy(w.alias("w")).agg(F.count("*").alias("n")).select("w.start", "w.end", "n")


def test_streams_catch_late_files_and_restart(spark, scratch):
    base, held = _split_source(scratch)
    first = rows_of(jobs.stream_daily_tx_counts_job(spark, base).collect())
    assert first == rows_of(_batch_daily(spark, base).collect())
    trailing = rows_of(jobs.stream_trailing_24h_txs_job(spark, base).collect())
    assert trailing == rows_of(_batch_trailing(spark, base).collect())
    jobs.stream_daily_active_addresses_job(spark, base).collect()
    jobs.stream_address_first_seen_job(spark, base).collect()
    jobs.stream_price_ingest_job(spark, base).collect()
    jobs.stream_microblocks_per_day_job(spark, base).collect()
    for table, path in held:
        pq.write_table(table, path)
    # A restart resumes from the checkpoints and reads only the new files.
    daily = rows_of(jobs.stream_daily_tx_counts_job(spark, base).collect())
    assert daily == rows_of(_batch_daily(spark, base).collect())
    again = rows_of(jobs.stream_daily_tx_counts_job(spark, base).collect())
    assert again == daily
    trailing = rows_of(jobs.stream_trailing_24h_txs_job(spark, base).collect())
    assert trailing == rows_of(_batch_trailing(spark, base).collect())
    rates = jobs.stream_price_ingest_job(spark, base)
    assert rates.count() == rates.select("symbol", "unix_timestamp").distinct().count()
    # Both files together hold the whole table, so each stream ends at the whole table's result.
    whole = duckdb_over(data_dir("sf0.001"))
    for job, sql in ((jobs.stream_address_first_seen_job, jobs.STREAM_ADDRESS_FIRST_SEEN_SQL),
                     (jobs.stream_daily_active_addresses_job, jobs.STREAM_DAILY_ACTIVE_ADDRESSES_SQL),
                     (jobs.stream_microblocks_per_day_job, jobs.STREAM_MICROBLOCKS_PER_DAY_SQL),
                     (jobs.stream_price_ingest_job, jobs.STREAM_PRICE_INGEST_SQL)):
        assert rows_of(job(spark, base).collect()) == rows_of(whole.execute(sql).fetchall())


def test_transaction_stream_keeps_hashes_as_state(spark):
    txs = spark.createDataFrame([], schemas.TXS)
    plan = jobs.daily_tx_count_updates(txs)._jdf.queryExecution().analyzed().toString()
    assert "Deduplicate [day" in plan and "sender_address" not in plan[plan.index("Deduplicate"):].split("\n")[0]


def test_stream_twins_match_batch_on_daily_series(spark):
    base = data_dir("sf0.001")
    streamed = dict(jobs.stream_daily_tx_counts_job(spark, base).collect())
    batch = dict(activity.daily_transactions_job(spark, base, publish=False).collect())
    for day, n in batch.items():
        if n:
            assert streamed[day] == n
