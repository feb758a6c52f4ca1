"""Jobs that run again after their source has changed leave what a first run on it would."""

from __future__ import annotations

import os
import re
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from ledgerscope.plans import activity, loads
from ledgerscope.sources.tables import read_table
from tests.conftest import data_dir, duckdb_over, rows_of


@pytest.fixture()
def source(scratch):
    base = f"{scratch}/src"
    shutil.copytree(data_dir("sf0.001"), base)
    for name in os.listdir(base):
        os.chmod(f"{base}/{name}", 0o644)
    os.chmod(base, 0o755)
    return base


def _rewrite(base, name, keep):
    path = f"{base}/{name}.parquet"
    table = pq.read_table(path)
    pq.write_table(table.filter(keep(table)), path)
    return table


def test_load_forgets_days_that_left_the_source(spark, source):
    loads.ledger_load_job(spark, source).count()
    day = lambda t: pc.divide(t["burn_block_time"], 86400)
    _rewrite(source, "txs", lambda t: pc.greater(day(t), pc.min(day(t))))
    found = rows_of(loads.ledger_load_job(spark, source).drop("day").collect())
    assert found == rows_of(read_table(spark, source, "txs").distinct().collect())


def test_newest_heights_come_from_a_few_days_of_the_loaded_table(spark, source):
    expected = rows_of(activity.txs_per_block_last100_job(spark, source).collect())
    loads.ledger_load_job(spark, source)
    job = activity.txs_per_block_last100_job(spark, source)
    assert rows_of(job.collect()) == expected
    scan = next(line for line in job._jdf.queryExecution().executedPlan().toString().split("\n") if "PartitionFilters: [" in line)
    days = scan.split("PartitionFilters: [")[1].split("]")[0]
    # The newest 101 heights lie in one or two days, of 30.  Numbers after # are Spark's column ids, not days.
    assert "bucket" in days and len(set(re.findall(r"(?<!#)\b\d{5}\b", days))) in (1, 2)
    # Once the source has changed, the loaded table no longer stands for it.
    _rewrite(source, "txs", lambda t: pc.less(t["block_height"], pc.max(t["block_height"])))
    changed = activity.txs_per_block_last100_job(spark, source)
    assert rows_of(changed.collect()) == rows_of(duckdb_over(source).execute(activity.TXS_PER_BLOCK_LAST100_SQL).fetchall()) != expected
