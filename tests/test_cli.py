"""The command line finds every job and writes a job's result as Parquet."""

from __future__ import annotations

from ledgerscope.__main__ import find_jobs, main, run
from tests.conftest import data_dir


def test_list_names_every_job(capsys):
    main(["list"])
    names = capsys.readouterr().out.split()
    for name in ("daily_transactions", "wealth_concentration", "market_indicators", "stream_daily_tx_counts",
                 "nft_holder_concentration", "address_cohort_retention", "fee_rate_daily",
                 "pool_deposits_daily", "miner_economics_daily", "tx_type_daily"):
        assert name in names
    assert names == sorted(find_jobs())


def test_run_writes_the_result(spark, scratch):
    out = f"{scratch}/tip"
    assert run(spark, "chain_tip", data_dir("sf0.001"), out) == 1
    again = run(spark, "chain_tip", data_dir("sf0.001"), out)
    assert again == 1 and spark.read.parquet(out).columns == ["current_height"]
