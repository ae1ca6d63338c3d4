"""Read the input tables of a table folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gambit import schemas


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def empty(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def read_parquet(spark: SparkSession, path: str, schema: StructType, missing_ok: bool = False) -> DataFrame:
    """Parquet with a declared schema; an absent path gives an empty typed table when allowed."""
    if missing_ok and not path_exists(spark, path):
        return empty(spark, schema)
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str, missing_ok: bool = False) -> DataFrame:
    """Table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    return read_parquet(spark, path, schemas.TABLES[name], missing_ok=missing_ok)
