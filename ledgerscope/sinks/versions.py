"""Stored tables that are updated in place of being written anew.

Every table has a log: one small JSON file per version that says which folders hold its rows.  A version's file
appears whole, by a rename, and is never replaced.  So of two runs that start from the same version only one can
write the next; the other is told and starts again.  The file system must rename atomically, as HDFS does.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType


class VersionLog:
    """The log of the table at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path, self._written = spark, path.rstrip("/"), []
        self._jvm = spark.sparkContext._jvm
        self._files = self._at("log").getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _at(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")

    def newest(self) -> tuple[int, dict]:
        """Number and content of the newest version; (0, {}) before the first."""
        found = self._files.listStatus(self._at("log")) if self._files.exists(self._at("log")) else []
        names = [str(status.getPath().getName()) for status in found]
        version = max((int(name) for name in names if name.isdigit()), default=0)
        if not version:
            return 0, {}
        stream = self._files.open(self._at(f"log/{version}"))
        try:
            return version, json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def commit(self, version: int, content: dict) -> bool:
        """Make ``content`` version ``version``; False if another run has written that version."""
        draft, final = self._at(f"log/draft-{uuid.uuid4().hex}"), self._at(f"log/{version}")
        stream = self._files.create(draft, False)
        stream.write(json.dumps(content).encode())
        stream.close()
        if self._files.exists(final) or not self._files.rename(draft, final):
            self._files.delete(draft, False)
            return False
        # Earlier versions that this run wrote are of no more use.
        self._written.append(version)
        if len(self._written) > 2:
            self._files.delete(self._at(f"log/{self._written.pop(0)}"), False)
        return True

    def discard(self, name: str) -> None:
        """Remove a folder that this run wrote and could not commit."""
        self._files.delete(self._at(name), True)


def replace_by(*key: str) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """A way to combine rows: arrived ones replace stored ones of the same key."""
    return lambda stored, arrived: stored.join(arrived, list(key), "left_anti").unionByName(arrived)


def union_distinct(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """A way to combine rows: each distinct row stays once."""
    return stored.unionByName(arrived).distinct()


class BucketedTable:
    """A table in buckets, of which an update rewrites only those that its rows fall into.

    A bucket has two places on disk.  An update writes to the one not in use and the log then points there, so
    readers keep the rows they began with, a stopped update leaves no trace, and no bucket is held more than twice.
    Only one run at a time may update a table, as a stream's checkpoint sees to.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str | StructType, bucket: Column):
        self.spark, self.log, self.bucket = spark, VersionLog(spark, path), bucket
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.rows = f"{self.log.path}/rows"

    def replace(self, rows: DataFrame, span: str, facts: dict | None = None) -> None:
        """Make ``rows`` the whole table, with the lowest and highest ``span`` of each bucket as the fact ``spans``.

        A table filled this way is not to be updated.
        """
        version, content = self.log.newest()
        place = 1 - max(content.get("places", {}).values(), default=1)
        whole = f"{self.rows}/place={place}"
        (rows.select(*self.schema.names, self.bucket.cast("int").alias("bucket")).hint("rebalance", "bucket").sortWithinPartitions("bucket", span)
         .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("bucket").parquet(whole))
        written = self.spark.read.schema(StructType([*self.schema.fields, StructField("bucket", IntegerType())])).parquet(whole)
        spans = {str(b): [low, high] for b, low, high in written.groupBy("bucket").agg(F.min(span), F.max(span)).collect()}
        if not self.log.commit(version + 1, {"places": dict.fromkeys(spans, place), "facts": {**(facts or {}), "spans": spans}}):
            raise RuntimeError(f"another run has updated {self.log.path}")

    def between(self, low: int, high: int) -> list[int]:
        """The buckets of a replaced table whose spans meet [low, high]."""
        return [int(b) for b, (first, last) in self.facts().get("spans", {}).items() if first <= high and last >= low]

    def facts(self) -> dict:
        """What the newest version says about itself beside its buckets."""
        return self.log.newest()[1].get("facts", {})

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        """The current rows, of ``buckets`` only if given; the scan opens no other folders."""
        return self._read(self.log.newest()[1].get("places", {}), buckets).select(*self.schema.names)

    def _read(self, places: dict[str, int], buckets: list[int] | None) -> DataFrame:
        chosen = {int(b): place for b, place in places.items() if buckets is None or int(b) in set(buckets)}
        schema = StructType([*self.schema.fields, StructField("place", IntegerType()), StructField("bucket", IntegerType())])
        if not chosen:
            return self.spark.createDataFrame([], schema)
        current = [(F.col("place") == p) & F.col("bucket").isin([b for b, place in chosen.items() if place == p]) for p in (0, 1)]
        return self.spark.read.schema(schema).parquet(self.rows).where(current[0] | current[1])

    def buckets_of(self, rows: DataFrame) -> list[int]:
        """The buckets that ``rows`` fall into; reads only the columns that tell."""
        return sorted(row[0] for row in rows.select(self.bucket.cast("int").alias("bucket")).distinct().collect())

    def update(self, arrived: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame],
               facts: dict | None = None, afresh: bool = False, buckets: list[int] | None = None) -> list[int]:
        """Combine ``arrived`` with the stored rows of the same buckets; returns those buckets.

        ``afresh`` starts from an empty table.  Giving the same rows again changes nothing if ``combine`` is one of
        the functions above.  ``facts`` are stored with the version.  With ``buckets``, exactly those that the rows fall
        into, the rows go straight to their places.
        """
        arrived, touched = arrived.select(*self.schema.names, self.bucket.cast("int").alias("bucket")), buckets
        landed = f"arrived-{uuid.uuid4().hex[:12]}"
        if touched is None:
            # The rows are used twice, to find their buckets and to fill them, so they are computed once.
            arrived.write.parquet(f"{self.log.path}/{landed}")
            arrived = self.spark.read.schema(StructType([*self.schema.fields, StructField("bucket", IntegerType())])).parquet(
                f"{self.log.path}/{landed}")
            touched = sorted(row[0] for row in arrived.select("bucket").distinct().collect())
        version, content = self.log.newest()
        places = content.get("places", {})
        new = {str(b): 1 - places.get(str(b), 1) for b in touched}
        if touched:
            stored = self._read({} if afresh else places, touched).drop("place")
            place = F.col("bucket").isin([int(b) for b, p in new.items() if p]).cast("int")
            (combine(stored, arrived).withColumn("place", place).hint("rebalance", "bucket").write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("place", "bucket").parquet(self.rows))
        if buckets is None:
            self.log.discard(landed)
        kept = {} if afresh else places
        if not self.log.commit(version + 1, {"places": kept | new, "facts": content.get("facts", {}) if facts is None else facts}):
            raise RuntimeError(f"another run has updated {self.log.path}")
        return touched
