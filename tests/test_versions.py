"""Stored tables: buckets rewritten, places held, overlapping runs."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ledgerscope import schemas
from ledgerscope.plans import market
from ledgerscope.sinks import versions, writers
from ledgerscope.streaming import jobs
from tests.conftest import data_dir, rows_of


def _files(path):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/rows/**/*.parquet", recursive=True)}


def test_update_rewrites_only_the_buckets_it_touches(spark, scratch):
    table = versions.BucketedTable(spark, f"{scratch}/t", "name string, n long", F.pmod(F.xxhash64("name"), F.lit(8)))
    assert table.read().count() == 0
    table.update(spark.range(200).select(F.concat(F.lit("a"), "id").alias("name"), F.lit(1).cast("long").alias("n")), versions.replace_by("name"))
    before = _files(f"{scratch}/t")
    touched = table.update(spark.createDataFrame([("new", 5), ], "name string, n long"), versions.replace_by("name"))
    after = _files(f"{scratch}/t")
    assert len(touched) == 1 and all(after[f] == t for f, t in before.items())
    assert {f.split("bucket=")[1].split("/")[0] for f in set(after) - set(before)} == {str(touched[0])}
    table.update(spark.createDataFrame([("a7", 9)], "name string, n long"), versions.replace_by("name"))
    assert table.read().count() == 201 and table.read().agg(F.sum("n")).first()[0] == 199 + 5 + 9


def test_twenty_batches_of_a_stream_leave_two_places_per_bucket(spark, scratch):
    base = f"{scratch}/src/{'txs'}.parquet"
    os.makedirs(base)
    txs = pq.read_table(os.path.join(data_dir("sf0.001"), "txs.parquet"))
    size = txs.num_rows // 20 + 1
    for i in range(20):
        pq.write_table(txs.slice(i * size, size), f"{base}/part-{i:02}.parquet")
    from ledgerscope.sources.tables import stream_table
    root, schema = f"{scratch}/stream", "day date, tx_count bigint"
    rows = jobs.keep_current(spark, jobs.daily_tx_count_updates(stream_table(spark, f"{scratch}/src", "txs", 1)), root, schema)
    whole = spark.read.schema(schemas.TXS).parquet(base).distinct().groupBy(F.to_date(F.timestamp_seconds("burn_block_time"))).count()
    assert rows_of(rows.collect()) == rows_of(whole.collect())
    folders = glob.glob(f"{root}/out/rows/place=*/bucket=*")
    assert len(folders) == len({f.split("bucket=")[1] for f in folders}) * 2
    assert len(os.listdir(f"{root}/out/rows")) <= 4 and len([n for n in os.listdir(f"{root}/out/log") if n.isdigit()]) == 2
    assert not glob.glob(f"{root}/out/arrived-*")


def _overlap(monkeypatch, other_run):
    """Let ``other_run`` finish just before the first commit that follows."""
    commit, waiting = versions.VersionLog.commit, [other_run]

    def late(self, version, content):
        if waiting:
            waiting.pop()()
        return commit(self, version, content)

    monkeypatch.setattr(versions.VersionLog, "commit", late)


def test_overlapping_price_ingests_store_each_timestamp_once(spark, scratch, monkeypatch):
    base, path = data_dir("sf0.001"), f"{scratch}/prices"
    alone = market.price_history_ingest_job(spark, base, history=f"{scratch}/alone").count()
    _overlap(monkeypatch, lambda: market.price_history_ingest_job(spark, base, history=path))
    rows = market.price_history_ingest_job(spark, base, history=path)
    assert rows.count() == rows.select("unix_timestamp").distinct().count() == alone > 0
    assert writers.read_history(spark, path, schemas.PRICE_HISTORY).count() == alone
    assert len(glob.glob(f"{path}/rows-*")) == 1


def test_buckets_can_be_read_alone_and_started_afresh(spark, scratch):
    table = versions.BucketedTable(spark, f"{scratch}/t", "n long", F.col("n") % 2)
    for low, high in ((0, 6), (4, 9)):
        table.update(spark.range(low, high).toDF("n"), versions.union_distinct, {"high": high})
    assert sorted(r["n"] for r in table.read().collect()) == list(range(9)) and table.facts() == {"high": 9}
    assert sorted(r["n"] for r in table.read([1]).collect()) == [1, 3, 5, 7]
    table.update(spark.range(1, 2).toDF("n"), versions.union_distinct, afresh=True)
    assert [r["n"] for r in table.read().collect()] == [1]
