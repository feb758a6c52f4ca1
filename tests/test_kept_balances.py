"""Balances from checkpoints equal those summed from all events, at any height and after late events."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

from ledgerscope import schemas
from ledgerscope.operators import wealth
from ledgerscope.plans import kept_balances
from ledgerscope.plans.wealth import ledger_balances_job
from tests.conftest import data_dir, rows_of


def test_balances_at_any_height_read_only_events_after_a_checkpoint(spark, scratch, monkeypatch):
    events = pq.read_table(os.path.join(data_dir("sf0.001"), "stx_events.parquet"))
    base, half = f"{scratch}/src", events.num_rows * 3 // 4
    os.makedirs(f"{base}/stx_events.parquet")
    pq.write_table(events.slice(0, half), f"{base}/stx_events.parquet/part-0.parquet")
    full = lambda height: rows_of(wealth.ledger_balances(spark.read.schema(schemas.STX_EVENTS).parquet(f"{base}/stx_events.parquet"), height).collect())
    kept = kept_balances.KeptBalances(spark, base, weeks=1).refresh()
    assert rows_of(kept.at().collect()) == full(None)
    # The rest arrives with rows of all ages, some of them repeated from the first file.
    pq.write_table(pa.concat_tables([events.slice(half), events.slice(0, 50)]), f"{base}/stx_events.parquet/part-1.parquet")
    kept = kept_balances.KeptBalances(spark, base, weeks=1).refresh()
    read, weeks = kept.events.read, []
    monkeypatch.setattr(kept.events, "read", lambda buckets=None: weeks.append(buckets) or read(buckets))
    for height in (None, 0, 700, 1007, 1008, 2500, 3023, 10 ** 9):
        assert rows_of(kept.at(height).collect()) == full(height), height
    assert all(len(own) <= 2 for own in weeks)
    assert rows_of(ledger_balances_job(spark, base).collect()) == full(None)
    assert kept_balances.KeptBalances(spark, base, weeks=1).refresh().at(1500).count() == len(full(1500))


def test_weeks_that_arrive_in_order_all_count(spark, scratch):
    # Made up for the test: every file holds one later week, so no file touches a week that has ended.
    base = f"{scratch}/src"
    for week in range(4):
        event = [(True, week * 1_008, bytes([week]), 0, "a", "b", 10 ** week), (True, week * 1_008, b"mint", week, None, "a", 5)]
        rows = spark.createDataFrame(event, "canonical boolean, block_height bigint, tx_id binary, event_index int, sender string, recipient string, amount bigint")
        rows.coalesce(1).write.mode("append").parquet(f"{base}/stx_events.parquet")
        kept = kept_balances.KeptBalances(spark, base, weeks=1).refresh()
        for height in range(0, (week + 1) * 1_008, 1_008):
            moved = sum(10 ** w for w in range(height // 1_008 + 1))
            assert rows_of(kept.at(height).collect()) == [("a", 5 * (height // 1_008 + 1) - moved), ("b", moved)], (week, height)


def test_all_checkpoints_come_from_one_read_of_the_events(spark, scratch, monkeypatch):
    # Made up for the test: events without a party, to oneself, repeated or orphaned, and weeks in which some addresses rest.
    rows = [(True, 10, b"1", 0, None, "a", 50), (True, 10, b"1", 0, None, "a", 50), (True, 20, b"2", 0, None, None, 7),
            (True, 2_100, b"3", 0, "a", "b", 20), (True, 2_100, b"3", 1, "b", "b", 9), (False, 2_200, b"4", 0, "a", "b", 1),
            (True, 5_100, b"5", 0, "b", None, 25), (True, 5_100, b"5", 1, "a", "", 1)]
    events = spark.createDataFrame(rows, "canonical boolean, block_height bigint, tx_id binary, event_index int, sender string, recipient string, amount bigint")
    events.write.parquet(f"{scratch}/src/stx_events.parquet")
    kept, weeks = kept_balances.KeptBalances(spark, f"{scratch}/src", weeks=1), []
    read = kept.events.read
    monkeypatch.setattr(kept.events, "read", lambda buckets=None: weeks.append(buckets) or read(buckets))
    kept.refresh()
    assert weeks == [[0, 1, 2, 3, 4]]
    stored = rows_of(kept.checkpoints.read().collect())
    assert stored == [(0, "a", 50), (1, "a", 50), (2, "a", 30), (2, "b", 20), (3, "a", 30), (3, "b", 20), (4, "a", 30), (4, "b", 20)]
    assert rows_of(kept.at().collect()) == [("", 1), ("a", 29), ("b", -5)]
