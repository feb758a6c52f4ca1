"""Defaults and locations shared by the jobs."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from ledgerscope import schemas
from ledgerscope.functions import epoch_day
from ledgerscope.session import work_dir
from ledgerscope.sinks.versions import BucketedTable
from ledgerscope.sources.tables import Ledger, source_files

GENESIS = dt.date(2024, 1, 1)
# First snapshot date of the non-zero balance history.
NONZERO_HISTORY_START = dt.date(2022, 2, 28)
# Smallest token amount (micro-STX) of a whale movement: one million STX.
WHALE_MIN_AMOUNT = 10 ** 12


def ledger(spark: SparkSession, base: str) -> Ledger:
    return Ledger(spark, base)


def last_day(df: DataFrame, seconds_col: str = "burn_block_time") -> dt.date | None:
    """The UTC date of the newest epoch-seconds value in ``df`` (one scalar)."""
    return df.agg(F.max(epoch_day(seconds_col))).first()[0]


def max_value(df: DataFrame, col: str):
    """The largest value of ``col`` (one scalar)."""
    return df.agg(F.max(col)).first()[0]


def source_key(base: str) -> str:
    """A short stable name for one source folder, so outputs of different sources never mix."""
    return hashlib.sha1(base.rstrip("/").encode()).hexdigest()[:12]


def publish_root(spark: SparkSession, base: str) -> str:
    """Folder of the datasets published from source ``base``: under ``ledgerscope.publish.dir``
    when set, else under the shared checkpoint folder."""
    root = spark.conf.get("ledgerscope.publish.dir", None) or work_dir(spark, "published")
    return f"{root}/{source_key(base)}"


def state_root(spark: SparkSession, base: str) -> str:
    """Folder of stored job state for source ``base`` (histories, freshness checkpoints)."""
    root = spark.conf.get("ledgerscope.state.dir", None) or work_dir(spark, "state")
    return f"{root}/{source_key(base)}"


def loaded_table(spark: SparkSession, base: str, target: str | None = None) -> BucketedTable:
    """The clean transaction table that the load job writes: partitioned by day, in order of height."""
    schema = StructType([*schemas.TXS.fields, StructField("day", DateType())])
    day = F.datediff("day", F.lit("1970-01-01").cast("date"))
    return BucketedTable(spark, target or f"{publish_root(spark, base)}/ledger/txs", schema, day)


def txs_between(spark: SparkSession, base: str, newest: int) -> tuple[DataFrame, int | None]:
    """Transactions of the ``newest`` heights up to the tip, and the tip (None without transactions).

    They come from the few days of the loaded table that hold these heights if a load took in every row of the source's
    present files, else from the source.
    """
    table = loaded_table(spark, base)
    facts = table.facts()
    if facts.get("refused") == 0 and facts["files"] == source_files(spark, base, "txs"):
        tip = max((last for _, last in facts["spans"].values()), default=None)
        txs = table.read(table.between((tip or 0) - newest + 1, tip or 0)).drop("day")
    else:
        txs = ledger(spark, base).txs
        tip = max_value(txs, "block_height")
    return txs.where(F.col("block_height") > (tip or 0) - newest), tip
