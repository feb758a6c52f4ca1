"""Expected values of the scalar functions and the small operators, on rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerscope.functions import cycle_phase, event_type_label, parse_percent, round_half_even, split_asset_id
from ledgerscope.operators import mining, staking, wealth
from ledgerscope.operators.temporal import asof_rate, every_nth, every_nth_position, with_cycle


def test_split_asset_id(spark):
    df = spark.createDataFrame([("SP1.punks::punk",), ("SP2.a.b",), ("nodot",)], "a string")
    contract, name = split_asset_id("a")
    got = [tuple(r) for r in df.select(contract, name).collect()]
    assert got == [("SP1", "punks::punk"), ("SP2", "a"), ("nodot", "nodot")]


def test_event_type_label(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (99,), (None,)], "c int")
    assert [r[0] for r in df.select(event_type_label("c")).collect()] == ["transfer", "mint", "burn", "burn", "burn"]


def test_cycle_phase(spark):
    df = spark.createDataFrame([(1100,), (1101,), (3009,), (3010,)], "h long")
    got = [r[0] for r in df.select(cycle_phase("h", F.lit(1000), F.lit(3100))).collect()]
    assert got == ["Prepare", "PoX", "PoX", "Burn"]


def test_parse_percent(spark):
    df = spark.createDataFrame([("9.7%",), ("-.-%",), (None,)], "t string")
    assert [r[0] for r in df.select(parse_percent("t")).collect()] == [9.7, None, None]


def test_round_half_even_uses_binary_value(spark):
    df = spark.createDataFrame([(0.0625,), (0.0375,), (2.5,), (-1.2345,)], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 3)).collect()]
    assert got == [0.062, 0.038, 2.5, -1.234]


def _per_address(spark, stx_values, date=dt.date(2024, 1, 30)):
    rows = [(date, f"SP{i}", int(v * 1_000_000)) for i, v in enumerate(stx_values)]
    return spark.createDataFrame(rows, "snapshot_date date, address string, balance long")


def test_histogram_edges(spark):
    per = _per_address(spark, [0, 5, 10000, 10499, 10500, 100000, 20000000])
    got = dict(wealth.balance_histogram(per).collect())
    assert got == {10500: 2, 11000: 1, 100500: 1, 10000000: 1}
    edge = _per_address(spark, [9999499, 9999500])
    assert sorted(dict(wealth.balance_histogram(edge).collect())) == [9999500, 10000000]


def test_concentration_expected(spark):
    per = _per_address(spark, [0, 5, 10000, 10499, 10500, 100000, 20000000])
    row = wealth.concentration(per).first()
    assert row["gini"] == 0.8
    assert row["median_balance"] == 10500
    assert row["whale_percent"] == 40.0
    assert wealth.nonzero_counts(per).first()["nonzero_addresses"] == 6


def test_concentration_matches_sorted_formula(spark):
    import random
    rng = random.Random(7)
    # Made-up balances: many ties, a long tail and values across many rank buckets.
    values = [rng.choice([10000, 10000, 12345.5, 50000]) for _ in range(300)]
    values += [10000 * (1.05 ** rng.randint(0, 250)) for _ in range(700)]
    values = [round(v, 6) for v in values]
    per = _per_address(spark, values)
    row = wealth.concentration(per).first()
    xs = sorted(v + 1e-7 for v in values)
    n = len(xs)
    gini = sum((2 * i - n - 1) * x for i, x in enumerate(xs, start=1)) / (n * sum(xs))
    b = sorted(values)
    median = (b[(n - 1) // 2] + b[n // 2]) / 2
    assert row["gini"] == round(gini, 2)
    assert abs(row["median_balance"] - median) < 1e-6


def test_value_ranks_with_crowded_values(spark):
    import random
    rng = random.Random(11)
    # Made-up balances: most distinct values crowd into one narrow stretch, a few lie far out,
    # and some repeat; ranks must stay exact and the crowd must spread over many bands.
    values = [10_000_000_000 + rng.randint(0, 5_000) for _ in range(2000)]
    values += [rng.randint(10**10, 10**15) for _ in range(50)] + [10_000_000_123] * 30
    df = spark.createDataFrame([(dt.date(2024, 1, 1), v) for v in values], "d date, v long")
    got = {r["v"]: (r["m"], r["k"], r["n"]) for r in wealth.value_ranks(df, ["d"], "v", bands=16).collect()}
    want = {v: (values.count(v), sum(1 for x in values if x < v), len(values)) for v in set(values)}
    assert got == want
    splits = wealth.rank_band_splits(df, "v", 16)
    crowd = [v for v in set(values) if 10_000_000_000 <= v <= 10_000_005_000]
    per_band = {}
    for v in crowd:
        band = sum(1 for e in splits[1:-1] if e <= v)
        per_band[band] = per_band.get(band, 0) + 1
    assert len(per_band) >= 8 and max(per_band.values()) < len(crowd) / 4


def test_concentration_odd_count_and_empty(spark):
    per = _per_address(spark, [10000, 20000, 30000])
    assert wealth.concentration(per).first()["median_balance"] == 20000
    assert wealth.concentration(_per_address(spark, [1, 2])).count() == 0


def test_every_nth(spark):
    start = dt.date(2024, 1, 1)
    def days(n):
        return spark.createDataFrame([(start + dt.timedelta(days=i),) for i in range(n)], "day date")

    def got(df, end, n):
        return sorted((r[0] - start).days for r in every_nth(df, "day", start, end, n).collect())

    assert got(days(6), start + dt.timedelta(days=5), 2) == [0, 2, 4, 5]
    assert got(days(7), start + dt.timedelta(days=6), 3) == [0, 3, 6]
    assert got(days(1), start, 2) == [0]
    pos = spark.createDataFrame([(i,) for i in range(7)], "position int")
    assert sorted(r[0] for r in every_nth_position(pos, "position", 3).collect()) == [0, 3, 6]


def test_asof_rate(spark):
    rates = spark.createDataFrame([("STX", 100, 2.0), ("STX", 200, 3.0), ("STX", 200, 3.0), ("BTC", 150, 9.0)],
                                  "symbol string, unix_timestamp long, price_usd double")
    facts = spark.createDataFrame([(i, t) for i, t in enumerate([99, 100, 199, 200, 5000, 100])],
                                  "id int, t long")
    for bucket in (86400, 50, 7):
        out = asof_rate(facts, rates, "t", "STX", bucket_seconds=bucket)
        got = {r["id"]: (None if r["rate"] is None else 10 * r["rate"]) for r in out.collect()}
        assert got == {0: None, 1: 20.0, 2: 20.0, 3: 30.0, 4: 30.0, 5: 20.0}


def test_with_cycle_lowest_match(spark):
    cycles = spark.createDataFrame([(1, 1000, 3100), (2, 3100, 5200), (3, 1000, 5200)],
                                   "cycle_no int, start_height long, end_height long")
    rows = spark.createDataFrame([(999,), (1000,), (3100,), (5199,), (5200,)], "h long")
    got = {r["h"]: (r["cycle_no"], r["blocks_left"]) for r in with_cycle(rows, cycles, "h").collect()}
    assert got == {999: (None, None), 1000: (1, 2100), 3100: (2, 2100), 5199: (2, 1), 5200: (None, None)}


def test_merge_cycle_rewards(spark):
    rewards = spark.createDataFrame([(10, 10, 1), (9, 9, 2), (9, 10, 3)],
                                    "cycle_no int, burn_block_height long, total_amount long")
    assert dict(staking.merge_cycle_rewards(rewards, 10).collect()) == {9: 2, 10: 3}


def test_block_win_probability(spark):
    commits = spark.createDataFrame([
        (1, "SPA", 100, 1, True), (1, "SPB", 300, 1, False),
        (2, "SPB", 50, 1, True), (2, "SPA", 70, 1, True), (2, "SPA", 70, 1, True),
        (3, "SPC", 10, 1, False)],
        "block_height long, stx_address string, commit_value long, commit_btc_gas_fee long, is_winner boolean")
    info = spark.createDataFrame([(1, "SPA", 1000, 5), (2, "SPA", 1000, 5), (3, None, 1000, 5), (4, None, 1, 1)],
                                 "block_height long, winner_stx_address string, block_reward long, tx_reward long")
    got = {r["block_height"]: (r["total_btc"], r["winner_btc"], r["win_probability"])
           for r in mining.mining_blocks(commits, info, 0, 10).collect()}
    assert got[1] == (0.0, 1e-06, 0.25)
    assert got[2][1] == 7e-07 and got[2][2] == round(70 / 120, 3)
    assert got[3] == (0.0, None, None)
    assert got[4] == (None, None, None)


def test_top_k_distinct_with_crowded_copies(spark):
    from ledgerscope.operators.temporal import top_k_distinct
    # Made-up rows: the top value is copied 50 times, so copies crowd the first 4k raw rows.
    rows = [(100, "a")] * 50 + [(i, f"r{i}") for i in range(60)]
    df = spark.createDataFrame(rows, "v int, s string")
    got = [tuple(r) for r in top_k_distinct(df, [F.desc("v"), F.asc("s")], 5).collect()]
    assert got == [(100, "a"), (59, "r59"), (58, "r58"), (57, "r57"), (56, "r56")]
    few = [tuple(r) for r in top_k_distinct(df.limit(3), [F.desc("v")], 5).collect()]
    assert len(few) == 1
