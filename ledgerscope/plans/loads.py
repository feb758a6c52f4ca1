"""Loading and publishing jobs: the clean transaction table, the freshness check and the
"latest" form of dated datasets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from ledgerscope import schemas
from ledgerscope.functions import SECONDS_PER_DAY, epoch_day
from ledgerscope.operators import wealth
from ledgerscope.operators.temporal import as_date, date_lit, midnight_epoch
from ledgerscope.plans.common import last_day, ledger, loaded_table, publish_root, state_root
from ledgerscope.sinks import latest_snapshot, publish_dated, read_or_empty
from ledgerscope.sources.tables import source_files

# Columns a transaction row must carry to be loaded; rows missing any are quarantined.
REQUIRED_TX_COLUMNS = ("tx_id", "block_height", "burn_block_time", "canonical", "tx_type", "sender_address")

CHECKPOINT_SCHEMA = StructType([StructField("height", LongType())])
CHECK_SCHEMA = StructType([StructField("old_height", LongType()), StructField("new_height", LongType()),
                           StructField("ok", BooleanType())])


class StaleChainError(RuntimeError):
    """The chain tip did not advance past the stored checkpoint."""


def ledger_load_job(spark: SparkSession, base: str, target: str | None = None,
                    quarantine: str | None = None) -> DataFrame:
    """Load raw transactions into a clean table, partitioned by UTC day and in order of height.

    Rows are read with the declared schema; rows missing a required column go to the
    quarantine table; exact repeats are dropped.  The table is written beside the one before and then takes
    its place, so a rerun, or a rerun after a stop part way, leaves the same table, without days that the source no longer has.
    """
    files, root = source_files(spark, base, "txs"), publish_root(spark, base)
    quarantine = quarantine or f"{root}/ledger/txs_quarantine"
    txs = ledger(spark, base).txs
    valid = F.lit(True)
    for c in REQUIRED_TX_COLUMNS:
        valid = valid & F.col(c).isNotNull()
    txs.where(~valid).write.mode("overwrite").parquet(quarantine)
    refused = spark.read.schema(schemas.TXS).parquet(quarantine).count()
    table = loaded_table(spark, base, target)
    table.replace(txs.where(valid).withColumn("day", epoch_day("burn_block_time")).distinct(), "block_height",
                  {"files": files, "refused": refused})
    return table.read()


def sync_sanity_check_job(spark: SparkSession, base: str, checkpoint: str | None = None) -> DataFrame:
    """Data-freshness check: the tip of ``txs`` must exceed the stored checkpoint height.

    Writes the check result; when the tip advanced (or no checkpoint exists yet) stores it
    as the new checkpoint, otherwise fails the job.
    """
    state = state_root(spark, base)
    checkpoint = checkpoint or f"{state}/sync_checkpoint"
    stored = read_or_empty(spark, checkpoint, CHECKPOINT_SCHEMA)
    old = stored.agg(F.max("height").alias("old_height"))
    new = ledger(spark, base).txs.agg(F.max("block_height").alias("new_height"))
    check = old.crossJoin(new).select(
        "old_height", "new_height",
        F.coalesce(F.col("old_height").isNull() | (F.col("new_height") > F.col("old_height")), F.lit(False)).alias("ok"))
    row = check.first()
    result = spark.createDataFrame([tuple(row)], CHECK_SCHEMA)
    result.write.mode("overwrite").parquet(f"{state}/sync_check")
    if not row["ok"]:
        raise StaleChainError(f"chain tip {row['new_height']} has not advanced past {row['old_height']}")
    if row["new_height"] is not None:
        spark.createDataFrame([(row["new_height"],)], CHECKPOINT_SCHEMA).write.mode("append").parquet(checkpoint)
    return spark.read.schema(CHECK_SCHEMA).parquet(f"{state}/sync_check")


# Daily series published as one dated snapshot per run date.
DATED_SERIES = ("daily_txs", "addx_growth", "addx_dailyactive", "stx_stacked_over_time")
# Balance datasets published for the newest snapshot up to the run date.
DATED_BALANCES = ("wallet_balances", "wallet_balances_raw")


def publish_latest_datasets_job(spark: SparkSession, base: str, root: str | None = None,
                                run_date: dt.date | None = None) -> DataFrame:
    """Publish the dated datasets and expose each one's newest date as its latest form.

    The four daily series (transactions, address growth, active addresses, stacked STX) are
    written as the snapshot of the run date (default: the newest block day), with the stacked series
    cut at its end; the balance histogram and per-address balances are those of the newest snapshot
    by then.  Other dates are not touched.  Returns one row per dataset: its latest run date and row count.  Republishing an older date (a backfill)
    leaves the latest form where it is.
    """
    from ledgerscope.plans import activity, staking
    root = root or f"{publish_root(spark, base)}/dated"
    lg = ledger(spark, base)
    d = as_date(run_date) if run_date is not None else last_day(lg.blocks)
    series = {
        "daily_txs": activity.daily_transactions_job(spark, base, run_date=d, publish=False),
        "addx_growth": activity.address_growth_job(spark, base, run_date=d, publish=False),
        "addx_dailyactive": activity.daily_active_addresses_job(spark, base, run_date=d),
        "stx_stacked_over_time": staking.stacked_over_time_job(spark, base).where(
            (F.col("ts") < midnight_epoch(d) + SECONDS_PER_DAY) | F.lit(run_date is None)),
    }
    for name in DATED_SERIES:
        publish_dated(series[name], root, name, d)
    taken = lg.balances.where(F.col("snapshot_date") <= date_lit(d)).agg(F.max("snapshot_date")).scalar()
    per = wealth.one_balance_per_address(lg.balances.where(F.col("snapshot_date") == taken)).where("balance is not null")
    hist = wealth.balance_histogram_by(per, "snapshot_date").withColumnRenamed("snapshot_date", "run_date")
    raw = (per.select(F.col("snapshot_date").alias("run_date"), "address", (F.col("balance") / 1e6).alias("stx"))
           .repartitionByRange("run_date", "address"))
    for name, df in (("wallet_balances", hist), ("wallet_balances_raw", raw)):
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("run_date").parquet(f"{root}/{name}"))
    out = None
    for name in (*DATED_SERIES, *DATED_BALANCES):
        latest = latest_snapshot(spark, root, name).agg(
            F.max("run_date").alias("latest_run_date"), F.count("*").alias("rows"))
        part = latest.select(F.lit(name).alias("dataset"), "latest_run_date", "rows")
        out = part if out is None else out.unionByName(part)
    return out


