"""The opening book, from a table or from its CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gambit import schemas
from gambit.sources.tables import empty, path_exists

CSV_COLUMNS = ["eco", "family", "name", "pgn"]


def read_book_csv(spark: SparkSession, path: str) -> DataFrame:
    """Book rows from a CSV with a header; ``book_ord`` numbers the rows in file order.

    The file is read with ``multiLine`` so that it stays one split and the ids
    assigned at the scan follow file order. Empty cells are NULL; other text
    stays as it is. A missing file gives an empty book.
    """
    if not path_exists(spark, path):
        return empty(spark, schemas.OPENING_BOOK)
    raw = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .schema(schemas._fields(*[(c, schemas.StringType()) for c in CSV_COLUMNS]))
        .csv(path)
    )
    return raw.select(F.monotonically_increasing_id().alias("book_ord"), *[F.nullif(F.col(c), F.lit("")).alias(c) for c in CSV_COLUMNS])
