"""Silver, KPIs and daily opening counts maintained from a stream of Bronze landings.

A landing is the rows of one player-month written at one ``landed_at``; it may
arrive in several files and batches. Within a batch the latest landing of a
month wins; across batches a newer landing replaces the month, more rows of the
same landing join those already merged, and an older one is ignored. The Silver
table itself keeps which landing of each month was merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gambit import schemas
from gambit.plans.medallion import LAST_N
from gambit.plans.silver import MERGE_KEY, build_silver, merge_into_silver, read_silver_keyed, silver_table
from gambit.plans.upkeep import GoldTables
from gambit.session import cut_lineage
from gambit.sources.bronze import LANDED_KEY, current_bronze
from gambit.sources.tables import path_exists, read_parquet
from gambit.streaming import BATCH_BYTES

COUNT_DELTA = schemas._fields(
    ("day", schemas.DateType()),
    ("eco", schemas.StringType()),
    ("opening", schemas.StringType()),
    ("games", schemas.LongType()),
    ("epoch", schemas.LongType()),
)


def landing_stream(spark: SparkSession, source_dir: str, bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """Landed raw rows arriving as Parquet files, oldest file first."""
    return (
        spark.readStream.schema(schemas.RAW_GAMES)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .option("latestFirst", "false")
        .parquet(source_dir)
    )


def newer_landings(batch: DataFrame, merged: DataFrame) -> DataFrame:
    """Rows of the batch's latest landing per month, for months not already ``merged`` at a later landing."""
    key = ["player", "archive_year", "archive_month"]
    later = merged.select(F.col("username").alias("player"), *key[1:], F.col("landed_at").alias("merged_at"))
    # Current rows are sorted by month already; merged months grow with the table, so they are not broadcast for each batch.
    rows = current_bronze(batch).join(later.hint("merge"), key, "left")
    return rows.where("merged_at is null or landed_at >= merged_at").drop("merged_at")


class SilverState:
    """The streamed Silver table."""

    def __init__(self, spark: SparkSession, state_dir: str, book: DataFrame):
        self.spark = spark
        self.silver_dir = f"{state_dir}/silver"
        self.book = cut_lineage(book, "stream-book")

    def merged(self) -> DataFrame:
        return silver_table(self.spark, self.silver_dir).keys()

    def changes(self, batch: DataFrame) -> tuple[DataFrame, DataFrame] | None:
        """The months that a batch replaces, after their new rows (keyed); None if it changes nothing."""
        rows = cut_lineage(newer_landings(build_silver(batch, self.book, LANDED_KEY), self.merged()), "stream-silver-rows")
        if rows.isEmpty():
            return None
        months = cut_lineage(rows.groupBy(*MERGE_KEY).agg(F.max("landed_at").alias("landed_at")), "stream-months")
        return self.with_earlier_parts(rows.drop("landed_at"), months), months

    def merge(self, new_keyed: DataFrame, months: DataFrame) -> None:
        merge_into_silver(self.spark, self.silver_dir, new_keyed, months)
        silver_table(self.spark, self.silver_dir).compact()

    def apply(self, batch: DataFrame) -> tuple[DataFrame, DataFrame] | None:
        """Merge a batch into Silver; return the merged rows (keyed) and months, or None if nothing changed."""
        changes = self.changes(batch)
        if changes:
            self.merge(*changes)
        return changes

    def with_earlier_parts(self, new_keyed: DataFrame, months: DataFrame) -> DataFrame:
        """Add the stored rows of landings that arrive in several files or batches."""
        continued = cut_lineage(self.merged().join(months, [*MERGE_KEY, "landed_at"], "left_semi").select(*MERGE_KEY), "stream-continued")
        if continued.isEmpty():
            return new_keyed
        stored = self.silver().join(continued, MERGE_KEY, "left_semi")
        earlier = stored.join(new_keyed.select(*MERGE_KEY, "file_pos"), [*MERGE_KEY, "file_pos"], "left_anti")
        return cut_lineage(new_keyed.unionByName(earlier.withColumn("player", F.col("username"))), "stream-whole-months")

    def silver(self) -> DataFrame:
        return read_silver_keyed(self.spark, self.silver_dir)


def start(batch_fn, stream: DataFrame, checkpoint_dir: str) -> StreamingQuery:
    return (
        stream.writeStream.foreachBatch(batch_fn)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def stream_silver(spark: SparkSession, source_dir: str, book: DataFrame, state_dir: str) -> StreamingQuery:
    """Keep Silver (partitioned by time_class) current as landings arrive; runs what is available."""
    state = SilverState(spark, state_dir, book)
    return start(lambda batch, epoch: state.apply(batch), landing_stream(spark, source_dir), f"{state_dir}/checkpoint")


def _kpi_tables(spark: SparkSession, state_dir: str, last_n: int = LAST_N) -> GoldTables:
    return GoldTables(spark, f"{state_dir}/gold", last_n, reports=("kpis",))


def stream_player_kpis(spark: SparkSession, source_dir: str, book: DataFrame, state_dir: str, last_n: int = LAST_N) -> StreamingQuery:
    """Keep Gold KPIs current. A batch replaces the totals of its months, and computes its players' KPIs from totals alone."""
    state, gold = SilverState(spark, state_dir, book), _kpi_tables(spark, state_dir, last_n)

    def apply(batch: DataFrame, epoch: int) -> None:
        merged = state.apply(batch)
        if merged:
            gold.refresh(*merged)

    return start(apply, landing_stream(spark, source_dir), f"{state_dir}/checkpoint")


def read_stream_kpis(spark: SparkSession, state_dir: str) -> DataFrame:
    return _kpi_tables(spark, state_dir).read()["kpis"]


def _daily(rows: DataFrame, sign: int) -> DataFrame:
    dated = rows.where(F.col("date").isNotNull())
    return dated.groupBy(F.to_date("date").alias("day"), "eco", "opening").agg((F.count(F.lit(1)) * sign).alias("games"))


def stream_opening_counts(spark: SparkSession, source_dir: str, book: DataFrame, state_dir: str) -> StreamingQuery:
    """Daily games per opening. Each batch stores its delta (new rows minus the rows of
    replaced months) under its batch id before merging, so a replayed batch reuses it."""
    state = SilverState(spark, state_dir, book)
    delta_dir = f"{state_dir}/count_deltas"

    def apply(batch: DataFrame, epoch: int) -> None:
        changes = state.changes(batch)
        if not changes:
            return
        marker = f"{delta_dir}/epoch={epoch}"
        if not path_exists(spark, f"{marker}/_SUCCESS"):
            new_keyed, months = changes
            old = state.silver().join(months, MERGE_KEY, "left_semi")
            delta = _daily(new_keyed, 1).unionByName(_daily(old, -1))
            delta = delta.groupBy("day", "eco", "opening").agg(F.sum("games").alias("games")).where(F.col("games") != 0)
            delta.write.mode("overwrite").parquet(marker)
        state.merge(*changes)

    return start(apply, landing_stream(spark, source_dir), f"{state_dir}/checkpoint")


def read_opening_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    deltas = read_parquet(spark, f"{state_dir}/count_deltas", COUNT_DELTA, missing_ok=True)
    return deltas.groupBy("day", "eco", "opening").agg(F.sum("games").alias("games")).where(F.col("games") != 0)
