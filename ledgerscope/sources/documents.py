"""Reads of published documents and exports: keyed JSON series, JSON rows, CSV exports,
nested-field flattening and ranges of dated snapshots.

These are the read side of the sinks, for jobs that consume what other jobs published.
Spark picks the codec from the file suffix, so gzipped files need no extra step.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType

from ledgerscope.operators.temporal import date_lit


def read_keyed_document(spark: SparkSession, path: str, value_type: DataType | str = StringType()) -> DataFrame:
    """(key, value) rows of every ``{key: value, ...}`` document under ``path``.

    A document is one line, or has an entry on each line as long series are written; values are cast to
    ``value_type`` (null when they do not convert).
    """
    line = F.col("value")
    entry = F.when(line.startswith("{"), line).otherwise(F.concat(F.lit("{"), F.ltrim(line, F.lit(",")), F.lit("}")))
    docs = spark.read.text(path).where(~F.trim("value").isin("{", "}", "")).select(entry.alias("value"))
    entries = F.explode(F.from_json("value", "map<string,string>"))
    return (docs.select(entries.alias("key", "raw"))
            .select("key", F.col("raw").try_cast(value_type).alias("value")))


def read_json_rows(spark: SparkSession, path: str, schema: StructType | str, multiline: bool = False) -> DataFrame:
    """JSON records under ``path`` (one per line, or whole documents with ``multiline``)
    read with a declared schema, so no inference pass runs over the files."""
    return spark.read.schema(schema).option("multiLine", multiline).json(path)


def read_csv_export(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A CSV export with a header row, quoted with '"' as the exports are written."""
    return (spark.read.schema(schema).option("header", "true").option("escape", '"')
            .option("enforceSchema", "false").csv(path))


def flatten(df: DataFrame, sep: str = ".") -> DataFrame:
    """One column per leaf field of nested structs, named by its dotted path."""
    def leaves(schema: StructType, prefix: list[str]):
        for field in schema.fields:
            path = [*prefix, field.name]
            if isinstance(field.dataType, StructType):
                yield from leaves(field.dataType, path)
            else:
                yield path

    cols = []
    for path in leaves(df.schema, []):
        ref = F.col(path[0])
        for name in path[1:]:
            ref = ref.getField(name)
        cols.append(ref.alias(sep.join(path)))
    return df.select(*cols)


def snapshot_range(spark: SparkSession, root: str, dataset: str, start: dt.date, end: dt.date,
                   field: str) -> DataFrame:
    """(run_date, value) of one field from every dated snapshot of ``dataset`` with run date
    in [start, end]; days without a snapshot are simply absent.

    The range is a filter on the partition column, so only the matching snapshot folders are
    listed and read.
    """
    snaps = spark.read.parquet(f"{root.rstrip('/')}/{dataset}")
    return (snaps.where(F.col("run_date").between(date_lit(start), date_lit(end)))
            .select("run_date", F.col(field).alias("value")))


__all__ = ["read_keyed_document", "read_json_rows", "read_csv_export", "flatten", "snapshot_range"]
