"""Daily series over tables that land file by file equal full runs, and read only what a new file affects."""

from __future__ import annotations

import glob
import os
import shutil

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from ledgerscope.operators import activity as operators
from ledgerscope.operators.activity import event_parties
from ledgerscope.plans import activity, kept_series
from ledgerscope.plans.common import state_root
from tests.conftest import data_dir, duckdb_over, rows_of


@pytest.fixture()
def landed(scratch):
    """A source folder with the older rows of txs and stx_events, one row of each twice, and the rest to land later."""
    src, base, later = data_dir("sf0.001"), f"{scratch}/src", []
    os.makedirs(base)
    blocks = pq.read_table(f"{src}/blocks.parquet")
    tip = pc.max(blocks["block_height"]).as_py()
    pq.write_table(blocks.filter(pc.less(blocks["block_height"], tip - 300)), f"{base}/blocks.parquet")
    for name in ("txs", "stx_events"):
        table = pq.read_table(f"{src}/{name}.parquet")
        new = pc.greater_equal(table["block_height"], tip - 200)
        os.makedirs(f"{base}/{name}.parquet")
        pq.write_table(table.filter(pc.invert(new)), f"{base}/{name}.parquet/part-0.parquet")
        # The later file repeats a row of the first one.
        later.append((pa.concat_tables([table.filter(new), table.slice(0, 1)]), f"{base}/{name}.parquet/part-1.parquet"))
    return base, later, src


JOBS = ((activity.daily_transactions_job, activity.DAILY_TRANSACTIONS_SQL), (activity.address_growth_job, activity.ADDRESS_GROWTH_SQL),
        (activity.daily_active_addresses_job, activity.DAILY_ACTIVE_ADDRESSES_SQL), (activity.known_addresses_job, activity.KNOWN_ADDRESSES_SQL))


def _views(base):
    con = duckdb_over(base)
    for name in ("txs", "stx_events"):
        con.execute(f"DROP VIEW IF EXISTS {name}")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet/*.parquet')")
    return con


def test_second_run_reads_what_a_new_file_affects_and_equals_a_full_run(spark, landed, monkeypatch):
    base, later, src = landed
    for job, sql in JOBS:
        assert rows_of(job(spark, base).collect()) == rows_of(_views(base).execute(sql).fetchall()), sql
    for table, path in later:
        pq.write_table(table, path)
    shutil.copy(f"{src}/blocks.parquet", f"{base}/blocks.parquet")
    opened, weeks = [], []
    taken, read = kept_series.new_files, kept_series.BucketedTable.read
    monkeypatch.setattr(kept_series, "new_files", lambda *a: opened.append(taken(*a)) or opened[-1])
    monkeypatch.setattr(kept_series.BucketedTable, "read", lambda self, buckets=None: weeks.append((self.rows, buckets)) or read(self, buckets))
    for job, sql in JOBS:
        assert rows_of(job(spark, base).collect()) == rows_of(_views(base).execute(sql).fetchall()), sql
    assert {os.path.basename(f) for _, new, _ in opened for f in new} == {"part-1.parquet"} and not any(afresh for _, _, afresh in opened)
    # Of four weeks, the row repeated from the first one and the newest rows touch two or three.
    rows = [buckets for path, buckets in weeks if "parties" in path or "tx_rows" in path]
    assert rows and all(len(buckets) < 5 for buckets in rows)


def test_a_file_that_goes_starts_the_series_afresh(spark, landed):
    base, later, src = landed
    shutil.copy(f"{src}/blocks.parquet", f"{base}/blocks.parquet")
    for table, path in later:
        pq.write_table(table, path)
    for job, _ in JOBS:
        job(spark, base).collect()
    for table, path in later:
        # Replaced by fewer rows: a table of another length.
        pq.write_table(table.slice(0, 40), path)
    for job, sql in JOBS:
        assert rows_of(job(spark, base).collect()) == rows_of(_views(base).execute(sql).fetchall()), sql


def test_first_days_are_stored_without_the_events_behind_them(spark, landed):
    base, _, _ = landed
    known = activity.known_addresses_job(spark, base).count()
    stored = glob.glob(f"{state_root(spark, base)}/daily_series/**/*.parquet", recursive=True)
    assert sum(pq.read_metadata(path).num_rows for path in stored) == known > 0


@pytest.mark.parametrize("as_folder", [True, False])
def test_events_of_a_long_chain_are_dated_where_they_are_read(spark, scratch, monkeypatch, as_folder):
    # Made up for the test: three million heights on two days that share one height, and addresses from a to d.
    day = 1_704_067_200
    blocks = [(0, day), (3_000_000, day + 3_600), (3_000_000, day + 86_400), (3_000_150, day + 90_000)]
    events = [(0, "a", None), (2_999_999, "b", "a"), (3_000_000, "c", "b"), (3_000_001, "d", "c"), (3_000_151, "e", "a")]
    for name, rows, columns in (("blocks", blocks, "block_height bigint, burn_block_time bigint"),
                                ("stx_events", events, "block_height bigint, sender string, recipient string")):
        spark.createDataFrame(rows, columns).coalesce(1).write.parquet(f"{scratch}/{name}.parquet" if as_folder else f"{scratch}/made/{name}")
        if not as_folder:
            shutil.copy(glob.glob(f"{scratch}/made/{name}/*.parquet")[0], f"{scratch}/{name}.parquet")
    plans, parties = [], event_parties
    for module in (kept_series, operators):
        monkeypatch.setattr(module, "event_parties", lambda rows, *keep: plans.append(rows) or parties(rows, *keep))
    # No table is small enough to be sent to every task unless the job asks for it.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        known = {(r["address"], str(r["first_day"])) for r in activity.known_addresses_job(spark, scratch).collect()}
        joins = [rows._jdf.queryExecution().executedPlan().toString() for rows in plans]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert known == {("a", "2024-01-01"), ("b", "2024-01-01"), ("c", "2024-01-01"), ("d", "2024-01-02")}
    assert joins and all("BroadcastHashJoin" in plan and "SortMergeJoin" not in plan for plan in joins)
