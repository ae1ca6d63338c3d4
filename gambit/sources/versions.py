"""Parquet tables whose every change becomes visible at once.

A table is a folder of written versions and a list of snapshots. A change first
writes its rows as a new version, in a folder of its own, and then publishes a
snapshot that names the versions to read. Publishing is one rename, so readers
see the table before the change or after it, wherever a job stops, and files
once written are never touched again.

Rows are replaced by key, such as a player's month: a version also lists the
keys that it replaces, and older rows of these keys no longer count. A key
listed without rows is thereby deleted.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from gambit.sources.tables import empty

VERSION = StructField("version", StringType())


class VersionedTable:
    """A table at ``path`` with rows of ``schema``, replaced by ``key`` (columns that are never null in merges).

    ``details`` are further columns kept for each key, such as when it was landed.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: list[str], partition_by: list[str] | None = None, details: StructType | None = None):
        self.spark, self.path, self.schema, self.key = spark, path.rstrip("/"), schema, key
        self.partition_by = partition_by or []
        self.key_schema = StructType([schema[name] for name in key] + list((details or StructType()).fields))

    def _snapshots(self) -> list[str]:
        pattern = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/_snapshots/*.json")
        found = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
        return sorted(status.getPath().getName() for status in found or [])

    def versions(self) -> list[dict]:
        """What the newest snapshot reads, oldest first: each version's id, whether it lists its keys, and whether it replaces older rows."""
        names = self._snapshots()
        if not names:
            return []
        context = self.spark.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(f"{self.path}/_snapshots/{names[-1]}")
        file = path.getFileSystem(context._jsc.hadoopConfiguration()).open(path)
        try:
            return json.loads(bytes(file.readAllBytes()))
        finally:
            file.close()

    def exists(self) -> bool:
        return bool(self._snapshots())

    def _publish(self, versions: list[dict]) -> None:
        """One rename, which fails if another job has published the same number meanwhile."""
        context = self.spark.sparkContext
        hadoop, conf = context._jvm.org.apache.hadoop.fs, context._jsc.hadoopConfiguration()
        number = int(versions[-1]["id"].split("-")[0])
        draft = hadoop.Path(f"{self.path}/_snapshots/draft-{uuid.uuid4().hex}")
        out = draft.getFileSystem(conf).create(draft, False)
        out.write(bytearray(json.dumps(versions).encode()))
        out.close()
        rename = getattr(hadoop, "Options$Rename")
        never_replace = context._gateway.new_array(rename, 1)
        never_replace[0] = rename.NONE
        files = hadoop.FileContext.getFileContext(draft.getFileSystem(conf).getUri(), conf)
        files.rename(files.makeQualified(draft), files.makeQualified(hadoop.Path(f"{self.path}/_snapshots/{number:08d}.json")), never_replace)

    def _write(self, rows: DataFrame, keys: DataFrame | None, older: list[dict]) -> dict:
        number = int(self._snapshots()[-1].split(".")[0]) + 1 if self.exists() else 1
        version = {"id": f"{number:08d}-{uuid.uuid4().hex[:8]}", "keys": keys is not None, "replaces": False}
        writer = rows.select(*self.schema.fieldNames()).write.mode("errorifexists").option("compression", "snappy")
        (writer.partitionBy(*self.partition_by) if self.partition_by else writer).parquet(f"{self.path}/version={version['id']}")
        if keys is not None:
            listed = [F.col(f.name) if f.name in keys.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in self.key_schema.fields]
            keys.select(*listed).dropDuplicates(self.key).write.mode("errorifexists").parquet(f"{self.path}/_keys/version={version['id']}")
            if older:
                version["replaces"] = not self._keys(older).join(self._keys([version]), self.key, "left_semi").isEmpty()
        return version

    def _read(self, root: str, schema: StructType, versions: list[dict]) -> DataFrame:
        with_version = StructType([*schema.fields, VERSION])
        if not versions:
            return empty(self.spark, with_version)
        return self.spark.read.schema(with_version).option("basePath", root).parquet(*[f"{root}/version={v['id']}" for v in versions])

    def _keys(self, versions: list[dict]) -> DataFrame:
        """The keys in some versions; from the rows of a version that has no list of them."""
        listed = self._read(f"{self.path}/_keys", self.key_schema, [v for v in versions if v["keys"]])
        rest = [v for v in versions if not v["keys"]]
        return listed.unionByName(self._read(self.path, self.schema, rest).select(*self.key, "version").distinct(), allowMissingColumns=True) if rest else listed

    def _rows(self, versions: list[dict]) -> DataFrame:
        rows = self._read(self.path, self.schema, versions)
        replacing = [v for v in versions[1:] if v["replaces"]]
        if replacing:
            later = self._keys(replacing).groupBy(*[F.col(c).alias(f"new_{c}") for c in self.key]).agg(F.max("version").alias("new_version"))
            match = [F.col(c) == F.col(f"new_{c}") for c in self.key]
            rows = rows.join(later, [*match, F.col("version") < F.col("new_version")], "left_anti")
        return rows.select(*self.schema.fieldNames())

    def read(self) -> DataFrame:
        """The rows that count. An absent table is empty."""
        return self._rows(self.versions())

    def _newest_keys(self, versions: list[dict]) -> DataFrame:
        names = self.key_schema.fieldNames()
        newest = self._keys(versions).groupBy(*self.key).agg(F.max_by(F.struct(*names), "version").alias("newest"))
        return newest.select(*[F.col(f"newest.{name}") for name in names])

    def keys(self) -> DataFrame:
        """Every key merged so far, with rows or without, and the details of its newest version."""
        return self._newest_keys(self.versions())

    def replace(self, rows: DataFrame, keys: DataFrame | None = None) -> None:
        """Make ``rows`` the whole table."""
        self._publish([self._write(rows, keys, [])])

    def merge(self, rows: DataFrame, keys: DataFrame) -> None:
        """Replace the rows of ``keys`` by ``rows``; a key without rows is deleted. Files of other keys stay as they are."""
        older = self.versions()
        self._publish([*older, self._write(rows, keys, older)])

    def compact(self, after: int = 16, keep: int = 1) -> None:
        """Join all but the ``keep`` oldest versions into one, once there are more than ``after`` of them."""
        versions = self.versions()
        head, tail = versions[:keep], versions[keep:]
        if len(tail) > after:
            joined = self._write(self._rows(tail), self._newest_keys(tail), [])
            joined["replaces"] = bool(head) and any(v["replaces"] for v in tail)
            self._publish([*head, joined])

