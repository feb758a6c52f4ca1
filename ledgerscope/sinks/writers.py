"""Sinks: Parquet tables, keyed JSON documents, CSV exports, dated snapshots and histories."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerscope.session import path_exists
from ledgerscope.sinks.versions import VersionLog


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet; with ``partition_by`` and overwrite, only the partitions present
    in ``df`` are replaced (dynamic partition overwrite)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def read_or_empty(spark: SparkSession, path: str | None, schema: StructType) -> DataFrame:
    """The Parquet table at ``path``, or an empty frame of ``schema`` when it does not exist yet."""
    if path and path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def keyed_document(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """One row holding ``{key: value, ...}`` as JSON text, keys in ascending order.

    Meant for bounded series (one point per day or block); a repeated key keeps its last
    value in key order.
    """
    entries = df.select(F.col(key_col).alias("k"), F.col(value_col).alias("v"))
    per_key = entries.groupBy("k").agg(F.last("v").alias("v"))
    pairs = F.sort_array(F.collect_list(F.struct("k", "v")))
    doc = F.to_json(F.map_from_entries(F.transform(
        pairs, lambda p: F.struct(p["k"].cast("string").alias("k"), p["v"].alias("v")))),
        {"ignoreNullFields": "false"})
    return per_key.agg(doc.alias("value"))


def write_series_document(df: DataFrame, key_col: str, value_cols: list[str], path: str,
                          compression: str = "gzip") -> None:
    """Replace the document at ``path`` with ``{column: {key: value, ...}, ...}`` for several
    series sharing one key, built in a single aggregation (bounded series only)."""
    pairs = F.sort_array(F.collect_list(F.struct(F.col(key_col).cast("string").alias("k"),
                                                 *[F.col(c).alias(c) for c in value_cols])))
    doc = F.struct(*[_series_map(F.col("pairs"), c).alias(c) for c in value_cols])
    (df.agg(pairs.alias("pairs")).select(F.to_json(doc, {"ignoreNullFields": "false"}).alias("value"))
     .coalesce(1).write.mode("overwrite").option("compression", compression).text(path))


def _series_map(pairs, value_col: str):
    return F.map_from_entries(F.transform(pairs, lambda p: F.struct(p["k"], p[value_col])))


def write_keyed_json(df: DataFrame, key_col: str, value_col: str, path: str, compression: str = "gzip") -> None:
    """Replace the document at ``path`` with one JSON object of the series."""
    keyed_document(df, key_col, value_col).coalesce(1).write.mode("overwrite").option(
        "compression", compression).text(path)


def write_long_keyed_json(df: DataFrame, key_col: str, value_col: str, path: str, compression: str = "gzip") -> None:
    """Replace the document at ``path`` with one JSON object of a series of any length, keys in ascending order.

    Each task writes the entries of its range of keys, one to a line.  The files in order of their names are the
    document.  ``df`` is read twice.
    """
    entries = df.groupBy(F.col(key_col).alias("k")).agg(F.last(value_col).alias("v"))
    first, last = entries.agg(F.min("k"), F.max("k")).first()
    entry = F.to_json(F.create_map(F.col("k").cast("string"), "v"), {"ignoreNullFields": "false"})
    line = F.concat(F.when(F.col("k") == F.lit(first), "{\n").otherwise(","), F.substring(entry, F.lit(2), F.length(entry) - 2),
                    F.when(F.col("k") == F.lit(last), "\n}").otherwise(""))
    lines = entries.repartitionByRange("k").sortWithinPartitions("k").select(line.alias("value"))
    if first is None:
        lines = df.sparkSession.createDataFrame([("{}",)], "value string")
    lines.write.mode("overwrite").option("compression", compression).text(path)


def write_csv_export(df: DataFrame, path: str, compression: str = "gzip") -> None:
    """Replace the export at ``path`` with one gzipped CSV file with a header.

    Only for bounded results (top-k reports, one asset's daily table): one task writes it.
    """
    (df.coalesce(1).write.mode("overwrite").option("header", "true").option("escape", '"')
     .option("compression", compression).csv(path))


def replace_snapshot(df: DataFrame, table: str, key_col: str, key_value) -> None:
    """Make the ``key_col=key_value`` partition of ``table`` hold exactly ``df``'s rows.

    The partition folder is overwritten as a whole, so a rerun leaves no repeated rows and
    an empty snapshot still clears the earlier rows; other partitions are untouched.
    """
    df.drop(key_col).write.mode("overwrite").parquet(f"{table.rstrip('/')}/{key_col}={key_value}")


def publish_dated(df: DataFrame, root: str, dataset: str, run_date: dt.date) -> str:
    """Write one dated snapshot of a published dataset; returns its partition path."""
    path = f"{root.rstrip('/')}/{dataset}/run_date={run_date.isoformat()}"
    df.write.mode("overwrite").parquet(path)
    return path


def latest_snapshot(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    """The newest dated snapshot of ``dataset``, as its "latest" form.

    The newest run date wins, so a backfill of an older date never moves it.  The filter on
    the partition column prunes every other snapshot at planning time.
    """
    base = f"{root.rstrip('/')}/{dataset}"
    all_snaps = spark.read.parquet(base)
    newest = all_snaps.select(F.max("run_date")).scalar()
    return all_snaps.where(F.col("run_date") == newest)


def history_insert_if_absent(spark: SparkSession, path: str, new: DataFrame, key: list[str],
                             schema: StructType) -> DataFrame:
    """Append the rows of ``new`` whose key is not stored yet; the first stored value wins.

    Safe to rerun: a second run finds every key stored and appends nothing.  Safe to run twice at once: the run that
    comes second to the next version looks again at what is stored.  Returns the history after the run.
    """
    log = VersionLog(spark, path)
    while True:
        version, content = log.newest()
        stored = _history(spark, path, content, schema)
        folder = f"rows-{uuid.uuid4().hex[:12]}"
        new.select(*schema.names).join(stored.select(*key), key, "left_anti").write.parquet(f"{path}/{folder}")
        content = {"folders": [*content.get("folders", []), folder]}
        if spark.read.schema(schema).parquet(f"{path}/{folder}").isEmpty():
            log.discard(folder)
            return stored
        if log.commit(version + 1, content):
            return _history(spark, path, content, schema)
        log.discard(folder)


def _history(spark: SparkSession, path: str, content: dict, schema: StructType) -> DataFrame:
    folders = [f"{path}/{name}" for name in content.get("folders", [])]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_history(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows that ``history_insert_if_absent`` has stored at ``path``."""
    return _history(spark, path, VersionLog(spark, path).newest()[1], schema)
