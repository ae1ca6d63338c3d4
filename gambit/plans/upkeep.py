"""Keep the Gold tables current: only changed months are read again, and only their players' reports written again."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gambit import schemas
from gambit.operators import totals as T
from gambit.plans.medallion import GOLD_SCHEMAS, LAST_N, TOP_K
from gambit.plans.silver import MONTH_DETAILS
from gambit.sources.versions import VersionedTable


REPORTED = schemas._fields(*[(f.name, f.dataType) for f in MONTH_DETAILS.fields], ("options", schemas.StringType()))


class GoldTables:
    """Monthly totals and the three Gold tables below ``path``, each replaced as a whole or not at all."""

    def __init__(self, spark: SparkSession, path: str, last_n: int = LAST_N, k: int = TOP_K, reports: tuple[str, ...] = tuple(GOLD_SCHEMAS)):
        self.last_n, self.k, self.options = last_n, k, F.lit(f"last_n={last_n}, k={k}")
        self.counts = VersionedTable(spark, f"{path}/month_counts", T.COUNTS, T.MONTH_KEY)
        self.newest = VersionedTable(spark, f"{path}/newest_games", T.NEWEST, T.MONTH_KEY)
        self.tables = {name: VersionedTable(spark, f"{path}/{name}", schema, ["username"]) for name, schema in GOLD_SCHEMAS.items() if name in reports}
        self.reported = VersionedTable(spark, f"{path}/reported_months", T.MONTH, T.MONTH_KEY, details=REPORTED)

    def changed(self, months: DataFrame) -> DataFrame:
        """Those of Silver's ``months`` that the reports do not hold as they are now, or hold with other options."""
        known = self.reported.keys().where(F.col("options") == self.options).select(*[F.col(c).alias(f"old_{c}") for c in [*T.MONTH_KEY, "landed_at"]])
        same = [F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in [*T.MONTH_KEY, "landed_at"]]
        return months.join(known, same, "left_anti")

    def refresh(self, silver_keyed: DataFrame, months: DataFrame, publish: Callable[[dict[str, DataFrame]], object] | None = None) -> None:
        """Take over ``months``, whose current rows are ``silver_keyed``, and write the Gold tables of their players again.

        A refresh that stopped is simply done again. With ``publish``, which gets
        these players' tables as written, the months are then noted as reported.
        """
        self.counts.merge(T.month_counts(silver_keyed), months)
        self.newest.merge(T.newest_games(silver_keyed, self.last_n), months)
        players = months.select("username").distinct()
        of_players = lambda table: table.read().join(players, "username", "left_semi")
        gold = T.gold_from_totals(of_players(self.counts), of_players(self.newest), self.last_n, self.k)
        for name, table in self.tables.items():
            table.merge(gold[name], players)
        if publish:
            publish({name: of_players(table) for name, table in self.tables.items()})
            self.reported.merge(months.select(*T.MONTH_KEY).limit(0), months.withColumn("options", self.options))
        for table in (self.counts, self.newest, self.reported, *self.tables.values()):
            table.compact()

    def read(self) -> dict[str, DataFrame]:
        return {name: table.read() for name, table in self.tables.items()}
