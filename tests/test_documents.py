"""Exact round trips between the sinks and the document readers."""

from __future__ import annotations

import datetime as dt
import glob
import gzip
import json

import pytest
from pyspark.sql import functions as F

from ledgerscope.sinks import publish_dated, write_csv_export, write_keyed_json, write_long_keyed_json
from ledgerscope.sources import documents as docs
from tests.conftest import rows_of


def test_keyed_document_round_trip(spark, scratch):
    rows = [(dt.date(2024, 1, 1) + dt.timedelta(days=i), i * 7) for i in range(40)]
    df = spark.createDataFrame(rows, "day date, tx_count bigint")
    write_keyed_json(df, "day", "tx_count", f"{scratch}/daily")
    back = docs.read_keyed_document(spark, f"{scratch}/daily", "bigint").collect()
    assert rows_of(back) == rows_of([(d.isoformat(), n) for d, n in rows])


def test_keyed_document_keeps_nulls_and_drops_unconvertible(spark, scratch):
    df = spark.createDataFrame([("a", 1.5), ("b", None), ("c", 2.0)], "k string, v double")
    write_keyed_json(df, "k", "v", f"{scratch}/doc")
    back = docs.read_keyed_document(spark, f"{scratch}/doc", "double").collect()
    assert rows_of(back) == rows_of([("a", 1.5), ("b", None), ("c", 2.0)])
    as_int = docs.read_keyed_document(spark, f"{scratch}/doc", "int").collect()
    assert rows_of(as_int) == rows_of([("a", None), ("b", None), ("c", None)])


def test_csv_export_round_trip_with_quotes(spark, scratch):
    # Made-up rows with commas, quotes and an empty text, to exercise the quoting.
    rows = [(1, 'say "hi", then go', 2.5), (2, "", None), (3, "plain", -1.0)]
    schema = "rank int, name string, value double"
    write_csv_export(spark.createDataFrame(rows, schema), f"{scratch}/export")
    back = docs.read_csv_export(spark, f"{scratch}/export", schema).collect()
    assert rows_of(back) == rows_of([(1, 'say "hi", then go', 2.5), (2, None, None), (3, "plain", -1.0)])


def test_json_rows_gzip_round_trip(spark, scratch):
    schema = "id bigint, body struct<a: int, b: array<string>>"
    rows = [(1, (10, ["x", "y"])), (2, None), (3, (None, []))]
    spark.createDataFrame(rows, schema).write.option("compression", "gzip").json(f"{scratch}/rows")
    back = docs.read_json_rows(spark, f"{scratch}/rows", schema).collect()
    assert sorted((r["id"], r["body"] and (r["body"]["a"], r["body"]["b"])) for r in back) == \
        [(1, (10, ["x", "y"])), (2, None), (3, (None, []))]


def test_flatten_nested_fields(spark):
    df = spark.createDataFrame([(1, ((2, "u"), 3.0))], "id int, m struct<ath: struct<usd: int, cur: string>, pct: double>")
    flat = docs.flatten(df)
    assert flat.columns == ["id", "m.ath.usd", "m.ath.cur", "m.pct"]
    assert tuple(flat.first()) == (1, 2, "u", 3.0)


def test_snapshot_range_skips_missing_days(spark, scratch):
    for day, value in ((dt.date(2024, 1, 1), 5), (dt.date(2024, 1, 3), 7), (dt.date(2024, 1, 9), 9)):
        publish_dated(spark.createDataFrame([(value, "x")], "n long, other string"), scratch, "counts", day)
    got = docs.snapshot_range(spark, scratch, "counts", dt.date(2024, 1, 1), dt.date(2024, 1, 5), "n").collect()
    assert sorted(tuple(r) for r in got) == [(dt.date(2024, 1, 1), 5), (dt.date(2024, 1, 3), 7)]


@pytest.fixture()
def many_tasks(spark):
    """Small shuffles are not drawn together into one task."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_long_document_is_one_object_over_many_files(spark, scratch, many_tasks):
    rows = spark.range(5000).select((F.col("id") * 7 % 5000).alias("k"), F.when(F.col("id") % 5 > 0, F.col("id") / 2).alias("v"))
    for name, part in (("long", rows.repartition(7)), ("one", rows.where("k = 3")), ("none", rows.limit(0))):
        write_long_keyed_json(part, "k", "v", f"{scratch}/{name}")
        files = sorted(glob.glob(f"{scratch}/{name}/part-*"))
        document = json.loads(b"".join(gzip.open(f).read() for f in files))
        assert document == {str(r["k"]): r["v"] for r in part.collect()} and list(map(int, document)) == sorted(map(int, document))
        assert {r["key"]: r["value"] for r in docs.read_keyed_document(spark, f"{scratch}/{name}", "double").collect()} == document
    assert len(glob.glob(f"{scratch}/long/part-*")) > 1
