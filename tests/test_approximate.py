"""The approximate jobs stay inside their stated error bounds against exact answers."""

from __future__ import annotations

import pytest

from ledgerscope.plans import activity, wealth
from tests.conftest import data_dir, duckdb_over


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_balance_quantiles_within_one_percent_rank(spark, scale):
    base = data_dir(scale)
    got = {(r["snapshot_date"], r["quantile"]): r["balance"]
           for r in wealth.balance_quantiles_approx_job(spark, base).collect()}
    con = duckdb_over(base)
    per = con.execute("""SELECT snapshot_date, list(balance ORDER BY balance) FROM
                         (SELECT snapshot_date, address, max(balance) AS balance FROM balances
                          WHERE balance IS NOT NULL GROUP BY 1, 2) GROUP BY 1""").fetchall()
    for day, values in per:
        n = len(values)
        for q in (0.1, 0.25, 0.5, 0.75, 0.9, 0.99):
            lo = values[max(0, min(n - 1, int(-(-(q - 0.01) * n // 1)) - 1))]
            hi = values[max(0, min(n - 1, int(-(-(q + 0.01) * n // 1)) - 1))]
            assert lo <= got[(day, q)] <= hi


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_active_approx_within_five_percent(spark, scale):
    base = data_dir(scale)
    got = dict(activity.daily_active_addresses_approx_job(spark, base).collect())
    exact = dict(duckdb_over(base).execute("""
        WITH e AS (SELECT DATE '1970-01-01' + CAST(b.burn_block_time // 86400 AS INTEGER) AS day, s.sender, s.recipient
                   FROM stx_events s JOIN blocks b ON b.block_height = s.block_height AND b.canonical)
        SELECT day, count(DISTINCT a) FROM (SELECT day, sender AS a FROM e UNION ALL SELECT day, recipient FROM e)
        WHERE a IS NOT NULL GROUP BY 1""").fetchall())
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n
