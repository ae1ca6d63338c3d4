"""Bronze: landed monthly game archives.

Layout on storage: JSON lines under ``username=<u>/archive_year=<y>/archive_month=<m>/``,
one row per game element with its ``file_pos`` and the ``landed_at`` of the
landing that wrote it. A new landing of a month replaces that month's file, so
no other month is touched. Tasks write, list and read these files themselves:
there is one for each month of each player, too many for the driver to handle.

A month landed without games has one row without position, which only says when it
was landed, so that games of an earlier landing do not stay.

The current state of Bronze is, per (player, year, month), the rows of the
latest landing, exact repeats once. ``current_bronze`` computes it from any
table of landed rows, so the reader stays right even if a folder received
rows of several landings.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gambit import schemas
from gambit.sources.files import file_system, folder_value, list_files, value_folder, write_whole
from gambit.sources.tables import empty, path_exists

MONTH_KEY = ["player", "archive_year", "archive_month"]
ROW_KEY = MONTH_KEY + ["file_pos"]
LANDED_KEY = ROW_KEY + ["landed_at"]
GAME_COLUMNS = [name for name, _ in schemas.GAME_FIELDS]
RAW_COLUMNS = schemas.RAW_GAMES.fieldNames()

# Columns stored inside each Bronze file; the month key lives in the path.
BRONZE_FILE = schemas._fields(
    ("landed_at", schemas.TimestampType()),
    ("file_pos", schemas.IntegerType()),
    *schemas.GAME_FIELDS,
)
BRONZE_PARTITIONS = ["username", "archive_year", "archive_month"]

#: How Bronze files write instants: with all digits that a timestamp has.
MICROSECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def current_bronze(raw: DataFrame) -> DataFrame:
    """Rows of the latest landing of each (player, year, month); exact repeats once.

    One shuffle and one sort on the month key, ordered by position: a window
    finds the month's latest landing, and after the filter a repeated position
    (an exact copy) is recognised by ``lag`` over the same ordering.
    """
    w = Window.partitionBy(*MONTH_KEY).orderBy("file_pos")
    latest = F.max("landed_at").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    kept = raw.withColumn("_latest", latest).where(F.col("landed_at") == F.col("_latest"))
    repeat = F.coalesce(F.lag("file_pos").over(w) == F.col("file_pos"), F.lit(False))
    return kept.withColumn("_repeat", repeat).where(~F.col("_repeat") & F.col("file_pos").isNotNull()).drop("_latest", "_repeat")


def derive_current(raw: DataFrame, derive: Callable[..., DataFrame]) -> DataFrame:
    """What ``derive(raw, key)`` gives for the current rows of Bronze.

    Columns are derived from all landed rows first, so that the shuffle that
    finds the current ones carries these columns and not the games' texts.
    """
    return current_bronze(derive(raw, LANDED_KEY)).drop("landed_at")


def _month_writer(bronze_dir: str, file_name: str):
    """Task function: writes the lines of each month, which come one after another, to a file in that month's folder."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = file_system(bronze_dir)
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for month, own in groupby(rows, key=lambda row: row[:3]):
            folder = "/".join(value_folder(name, value) for name, value in zip(BRONZE_PARTITIONS, month))
            with write_whole(fs, f"{root}/{folder}/{file_name}") as out:
                for row in own:
                    out.write(f"{row[3]}\n".encode())
        yield from ()

    return write


def _write_months(games: DataFrame, bronze_dir: str, file_name: str) -> None:
    line = F.to_json(F.struct(*BRONZE_FILE.fieldNames()), {"timestampFormat": MICROSECONDS}).alias("line")
    n = int(games.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = games.repartition(n, *MONTH_KEY).sortWithinPartitions(*MONTH_KEY, "file_pos").select(*MONTH_KEY, line)
    rows.mapInArrow(_month_writer(bronze_dir, file_name), "line string").write.format("noop").mode("overwrite").save()


def write_bronze(games: DataFrame, bronze_dir: str) -> None:
    """Write game rows (``RAW_GAMES`` columns) as Bronze JSON, replacing only the months present."""
    _write_months(games, bronze_dir, "games.json.gz")


def append_bronze(games: DataFrame, bronze_dir: str) -> None:
    """Add rows of landings without replacing anything; readers keep only the latest landing."""
    _write_months(games, bronze_dir, f"games-{uuid.uuid4().hex}.json.gz")


def _read_lines(bronze_dir: str):
    """Task function: the lines of Bronze files, with the month that each file's folders name."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = file_system(bronze_dir)
        found, size = [], 0
        for name in (name for batch in batches for name in batch.column("file").to_pylist()):
            player, year, month = (folder_value(folder) for folder in name.split("/")[:3])
            with fs.open_input_stream(f"{root}/{name}") as file:
                for line in io.BufferedReader(file, 1 << 16):
                    found.append((player, int(year), int(month), line.decode("utf-8", "replace")))
                    size += len(line)
                    if size > 4 << 20:
                        yield _lines_batch(found)
                        found, size = [], 0
        if found:
            yield _lines_batch(found)

    return read


def _lines_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.string(), pa.int32(), pa.int32(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*rows), types)], [*MONTH_KEY, "line"])


def read_bronze_files(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Every landed row in the Bronze folder; player, year and month come from the path."""
    if not path_exists(spark, bronze_dir):
        return empty(spark, schemas.RAW_GAMES)
    lines = list_files(spark, bronze_dir).mapInArrow(_read_lines(bronze_dir), "player string, archive_year int, archive_month int, line string")
    game = F.from_json("line", BRONZE_FILE, {"timestampFormat": MICROSECONDS}).alias("game")
    return lines.select(*MONTH_KEY, game).select(*MONTH_KEY, "game.*").select(*RAW_COLUMNS)


def scan_bronze(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Current Bronze read from storage."""
    return current_bronze(read_bronze_files(spark, bronze_dir))
