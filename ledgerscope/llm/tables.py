"""Table reads, lineage cuts and bounded samples shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.session import fresh_run_dir


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def settled(df: DataFrame) -> DataFrame:
    """``df`` written once to a new folder under the shared checkpoint folder and read back, so that
    later steps neither repeat its work nor depend on the executors that made it."""
    path = fresh_run_dir(df.sparkSession, "llm")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def key_fold(key: str) -> Column:
    """Fold 0 to 3 of a row by the CRC-32 of its key as text; fold 2 is held out of training."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 4


def held_out(key: str = "doc_id") -> Column:
    return F.coalesce(key_fold(key) == 2, F.lit(False))


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """At most ``rows`` rows of ``df``, chosen by a hash of ``key``: the same rows on every run.

    A count says how low a hash must be to matter, so tasks pass on a few times ``rows`` rows in all.
    """
    drawn = F.pmod(F.xxhash64(F.col(key)), F.lit(1 << 40))
    limit = int((1 << 40) * min(1.0, (4 * rows + 100) / max(df.count(), 1)))
    return df.where(drawn <= limit).orderBy(drawn, F.col(key)).limit(rows)
