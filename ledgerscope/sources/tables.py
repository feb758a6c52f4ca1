"""Typed reads of the ledger tables and their clean (de-duplicated) forms.

Each table lives at ``<base>/<name>.parquet`` (a file or a folder of files).  Reads always
use the declared schema, so Parquet pushes filters and prunes columns at the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope import schemas


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{base.rstrip('/')}/{name}.parquet")


def stream_table(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None):
    """Read one table as a stream of its Parquet files.

    When ``<base>/<name>.parquet`` is a folder, every file landing in it becomes part of a new
    micro-batch; when it is a single file, that file is the whole stream.
    """
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = f"{base.rstrip('/')}/{name}.parquet"
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base.rstrip("/"))


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def source_files(spark: SparkSession, base: str, name: str) -> dict[str, list[int]]:
    """Path of every file of a table, with its size and time of change."""
    path = f"{base.rstrip('/')}/{name}.parquet"
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    found = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    return {str(f.getPath()): [f.getLen(), f.getModificationTime()] for f in found
            if f.isFile() and not str(f.getPath().getName()).startswith(("_", "."))}


def lands_in_files(spark: SparkSession, base: str, name: str) -> bool:
    """Whether a table is a folder to which files are added, not a single file."""
    return _is_dir(spark, f"{base.rstrip('/')}/{name}.parquet")


def row_hashes(rows: DataFrame) -> list[Column]:
    """128 bits in two columns, h1 and h2, that tell a row from any that differs from it.

    A hash passes over nulls, so which columns are null is hashed too.
    """
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in rows.columns])
    return [F.xxhash64(nulls, *rows.columns).alias("h1"), F.xxhash64(F.lit("second"), nulls, *rows.columns).alias("h2")]


# Clean forms.  The tables carry exact repeated rows; each helper states which key makes
# two rows copies of each other, so the de-duplication shuffles on that key only.

def clean_txs(txs: DataFrame, *columns: str | Column) -> DataFrame:
    """Transactions with exact repeated rows counted once (orphaned copies stay).

    With ``columns`` only those are shuffled, beside hashes of the whole row.
    """
    return txs.select(*columns, *row_hashes(txs)).distinct() if columns else txs.distinct()


def clean_stx_events(events: DataFrame, *columns: str) -> DataFrame:
    """Token events once each, with ``columns`` (default: all) beside the key.

    Copies are equal in every column, so whole rows are compared by hashing, without a sort, and only
    the columns asked for are shuffled.
    """
    return events.select(*dict.fromkeys(["tx_id", "event_index", *(columns or events.columns)])).distinct()


def clean_nft_events(events: DataFrame, *columns: str) -> DataFrame:
    """Canonical NFT events once each, with ``columns`` (default: all) beside the key, by hashing whole rows."""
    return events.where("canonical").select(*dict.fromkeys(["event_id", *(columns or events.columns)])).distinct()


def clean_microblocks(microblocks: DataFrame) -> DataFrame:
    """Microblocks; rows equal in microblock_hash are copies."""
    return microblocks.dropDuplicates(["microblock_hash"])


def clean_commits(commits: DataFrame) -> DataFrame:
    """Block commits with exact repeated rows counted once."""
    return commits.distinct()


class Ledger:
    """Lazy accessor for the tables under one folder: ``Ledger(spark, base).txs``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)
