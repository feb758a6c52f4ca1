"""Realised profit against a queue of single lots, and flow ranks against a direct solution."""

from __future__ import annotations

import random
from collections import defaultdict, deque

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerscope import schemas
from ledgerscope.operators import flows
from ledgerscope.plans.flows import address_flow_rank_job
from tests.conftest import data_dir, duckdb_over

DAY0 = 1704067200  # 2024-01-01 00:00:00 UTC


def _events(spark, rows):
    """(height, sender, recipient, amount) rows, each an event of its own."""
    return spark.createDataFrame([(i.to_bytes(4, "big"), 0, h, True, 1, a, s, r) for i, (h, s, r, a) in enumerate(rows)],
                                 schemas.STX_EVENTS)


def _queue_profit(rows, rate):
    """First in, first out, one lot after the other."""
    held, sums = defaultdict(deque), defaultdict(lambda: [0, 0, 0.0, 0.0])
    for height in sorted({r[0] for r in rows}):
        here = [r for r in rows if r[0] == height and r[3] > 0 and r[1] != r[2]]
        for _, _, recipient, amount in here:
            if recipient is not None:
                held[recipient].append([amount, rate.get(height)])
        for _, sender, _, amount in here:
            if sender is None:
                continue
            own = sums[sender]
            own[0] += amount
            while amount and held[sender]:
                lot = held[sender][0]
                used = min(amount, lot[0])
                amount, lot[0] = amount - used, lot[0] - used
                if lot[1] is not None and rate.get(height) is not None:
                    own[1] += used
                    own[2] += used / 1e6 * rate[height]
                    own[3] += used / 1e6 * lot[1]
                if not lot[0]:
                    held[sender].popleft()
    return {a: (s / 1e6, p / 1e6, got, cost, got - cost) for a, (s, p, got, cost) in sums.items()}


def test_profit_equals_a_queue_of_lots(spark):
    pick = random.Random(5)
    names = ["a", "A", "a ", "b", "", None]
    rows = [(pick.randint(1, 25), pick.choice(names), pick.choice(names), pick.choice([0, 1_000_000, 2_500_000, 7_000_000])) for _ in range(400)]
    # Heights 1 and 2 come before the first rate; height 9 has no canonical block.
    blocks = spark.createDataFrame([(bytes([h]), h, h, DAY0 + 3600 * h, h != 9) for h in range(1, 26)], schemas.BLOCKS)
    rates = spark.createDataFrame([("STX", DAY0 + 3600 * h, 1.0 + h % 5) for h in range(3, 26, 2)], "symbol string, unix_timestamp bigint, price_usd double")
    rate = {h: 1.0 + (h if h % 2 else h - 1) % 5 for h in range(3, 26) if h != 9}
    got = {r[0]: tuple(r)[1:] for r in flows.realized_profit(_events(spark, rows), blocks, rates).collect()}
    want = _queue_profit(rows, rate)
    assert got.keys() == want.keys()
    for address, values in want.items():
        assert got[address] == pytest.approx(values, abs=0.006)


def _solved(transfers, followed=0.85):
    """The exact ranks of {(sender, recipient): amount}."""
    names = sorted({a for pair in transfers for a in pair})
    at, n = {a: i for i, a in enumerate(names)}, len(names)
    handed = np.zeros((n, n))
    for (s, r), amount in transfers.items():
        handed[at[r], at[s]] += float(amount)
    sent = handed.sum(axis=0)
    handed = np.where(sent > 0, handed / np.where(sent > 0, sent, 1), 1 / n)
    ranks = np.linalg.solve(np.eye(n) - followed * handed, np.full(n, (1 - followed) / n))
    return dict(zip(names, ranks))


@pytest.mark.parametrize("transfers", [
    {("a", "b"): 5, ("b", "c"): 1, ("b", "a"): 3, ("d", "a"): 2},
    {(f"leaf{i}", "hub"): 1 for i in range(50)} | {("hub", f"leaf{i}"): i + 1 for i in range(50)},
    {(f"r{i}", f"r{(i + 1) % 7}"): 1 for i in range(7)} | {("x", "r0"): 1},
    {("a", "b"): 1},
], ids=["small", "star", "ring", "pair"])
def test_ranks_equal_the_direct_solution(spark, monkeypatch, transfers):
    monkeypatch.setattr(flows, "RECIPIENTS_AT_ONCE", 10)
    rows = [(1, s, r, a) for (s, r), a in transfers.items()] + [(1, "a", "a", 9), (1, None, "a", 9), (1, "a", None, 9), (1, "z", "a", 0)]
    got = {r["address"]: r["rank"] for r in flows.flow_rank(_events(spark, rows)).collect()}
    assert got == pytest.approx(_solved(transfers), rel=0.01)


def test_steps_move_numbers_that_no_two_addresses_share(spark, monkeypatch):
    written, write, hashed = {}, flows.write_table, flows._hashed
    monkeypatch.setattr(flows, "write_table", lambda df, path: written.update({path.split("/")[-1]: df.dtypes}) or write(df, path))
    # With the first seed all addresses have the same hash.
    monkeypatch.setattr(flows, "_hashed", lambda name, seed: hashed(name, seed) if seed else F.length(name).cast("long"))
    got = {r["address"]: r["rank"] for r in flows.flow_rank(_events(spark, [(1, "a", "b", 5), (1, "b", "c", 2)])).collect()}
    assert got == pytest.approx(_solved({("a", "b"): 5, ("b", "c"): 2}), rel=0.01)
    assert [name for name, types in written.items() if "string" in dict(types).values()] == ["addresses"]


def test_no_transfers_give_no_ranks(spark):
    assert flows.flow_rank(_events(spark, [(1, "a", "a", 5)])).collect() == []
    with pytest.raises(ValueError):
        flows.flow_rank(_events(spark, [(1, "a", "b", 5)]), followed=1.0)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_ranks_of_the_tables(spark, scale):
    pairs = duckdb_over(data_dir(scale)).execute(
        "SELECT sender, recipient, sum(amount) FROM (SELECT DISTINCT ON (tx_id, event_index) * FROM stx_events WHERE canonical "
        "AND amount > 0 AND sender <> recipient) GROUP BY 1, 2").fetchall()
    got = {r["address"]: r["rank"] for r in address_flow_rank_job(spark, data_dir(scale)).collect()}
    assert got == pytest.approx(_solved({(s, r): a for s, r, a in pairs}), rel=0.01)
    assert sum(got.values()) == pytest.approx(1)
