"""Sinks: Parquet tables and per-player CSV files with stable names."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gambit.session import cut_lineage
from gambit.sources.files import BATCH_ROWS, file_system, folder_value, list_files, value_folder, write_whole


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    overwrite: bool = True,
    dynamic: bool = False,
    single_file: bool = False,
) -> None:
    """Snappy Parquet. ``overwrite`` replaces the whole table unless ``dynamic`` limits it to
    the partitions written; ``overwrite=False`` fails if the path exists."""
    out = df.repartition(1) if single_file else df
    writer = out.write.mode("overwrite" if overwrite else "errorifexists").option("compression", "snappy")
    writer = writer.option("partitionOverwriteMode", "dynamic" if dynamic else "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _player_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.RecordBatch]]:
    """The batches cut where the player, their first column, changes; without that column."""
    for batch in batches:
        start = 0
        for player, own in groupby(batch.column(0).to_pylist()):
            size = sum(1 for _ in own)
            yield player, batch.slice(start, size).select(batch.schema.names[1:])
            start += size


def _player_writer(path: str, player: str):
    """Task function: writes the rows of each player, which come one after another, to that player's Parquet file."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = file_system(path)
        for name, own in groupby(_player_slices(batches), key=lambda pair: pair[0]):
            with write_whole(fs, f"{root}/{value_folder(player, name)}/part-0.snappy.parquet") as out:
                first = next(own)[1]
                with pq.ParquetWriter(out, first.schema, compression="snappy") as file:
                    file.write_batch(first)
                    for _, batch in own:
                        file.write_batch(batch)
        yield from ()

    return write


def write_per_player(df: DataFrame, path: str, player: str = "username", order: list[Column] | None = None) -> None:
    """Parquet with one file per player in the folder ``<player>=<name>``, rows sorted by ``order``.

    Meant for per-player report tables, which are small. Replaces the whole
    table. Tasks write and name the files; the driver handles none.
    """
    df.limit(0).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(player).parquet(path)
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = df.repartition(n, player).sortWithinPartitions(player, *(order or []))
    rows = rows.select(player, *[c for c in df.columns if c != player])
    rows.mapInArrow(_player_writer(path, player), "file string").write.format("noop").mode("overwrite").save()


def _player_reader(path: str, columns: list[str], player: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = file_system(path)
        found, rows = [], 0
        for name in (name for batch in batches for name in batch.column("file").to_pylist()):
            with fs.open_input_file(f"{root}/{name}") as file:
                own = pq.ParquetFile(file).read(use_threads=False)
            value = pa.array([folder_value(name.split("/")[0])] * own.num_rows, pa.string())
            found.append(own.append_column(player, value).select(columns).replace_schema_metadata())
            rows += own.num_rows
            if rows > 10_000:
                yield from pa.concat_tables(found).combine_chunks().to_batches()
                found, rows = [], 0
        if found:
            yield from pa.concat_tables(found).combine_chunks().to_batches()

    return read


def read_per_player(spark: SparkSession, path: str, schema: StructType, player: str = "username") -> DataFrame:
    """A table written by ``write_per_player``; tasks list and read its files."""
    return list_files(spark, path).mapInArrow(_player_reader(path, schema.fieldNames(), player), schema)


CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "compression": "none",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


EXPORTED = "username string, dataset string, file_name string, rows long"
EXPORTED_ARROW = pa.schema([("username", pa.string()), ("dataset", pa.string()), ("file_name", pa.string()), ("rows", pa.int64())])


def _csv_writer(export_dir: str, dataset: str, header: str):
    """Task function: writes the lines of each player, which come one after another, to that player's file."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = file_system(export_dir)
        lines = (pair for batch in batches for pair in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
        written = []
        for player, own in groupby(lines, key=lambda pair: pair[0]):
            name = f"{(player or '').replace('%', '%25').replace('/', '%2F')}_{dataset}.csv"
            rows = 0
            with write_whole(fs, f"{root}/{name}") as out:
                out.write(header.encode())
                for _, line in own:
                    out.write(f"{line}\n".encode())
                    rows += 1
            written.append({"username": player, "dataset": dataset, "file_name": name, "rows": rows})
            if len(written) >= BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(written, EXPORTED_ARROW)
                written = []
        yield pa.RecordBatch.from_pylist(written, EXPORTED_ARROW)

    return write


def export_player_csvs(df: DataFrame, export_dir: str, dataset: str, order: list[Column] | None = None) -> DataFrame:
    """Write each player's rows to ``<export_dir>/<player>_<dataset>.csv``, replacing files of that name.

    In file names, '%' and '/' of a player are written as '%25' and '%2F'. Each
    task writes and names the files of its players, row by row, so a player may
    have any number of rows, and a task that runs again writes the same files.
    Returns (username, dataset, file_name, rows) of the files written.
    """
    spark = df.sparkSession
    options = {k: v for k, v in CSV_OPTIONS.items() if k not in ("header", "compression")}
    header = ",".join(df.columns) + "\n"
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = df.repartition(n, "username").sortWithinPartitions("username", *(order or []))
    lines = rows.select("username", F.to_csv(F.struct(*df.columns), options).alias("line"))
    return cut_lineage(lines.mapInArrow(_csv_writer(export_dir, dataset, header), EXPORTED), f"exported-{dataset}")


def write_csv(df: DataFrame, path: str, single_file: bool = False, header: bool = True) -> None:
    """CSV folder, always replaced. ``single_file`` funnels the rows through one task; use it
    only for small outputs. Quotes inside values are doubled; timestamps are written as
    ``yyyy-MM-dd HH:mm:ss``."""
    out = df.repartition(1) if single_file else df
    writer = out.write.mode("overwrite")
    for k, v in CSV_OPTIONS.items():
        if k != "header":
            writer = writer.option(k, v)
    writer.option("header", str(header).lower()).csv(path)
