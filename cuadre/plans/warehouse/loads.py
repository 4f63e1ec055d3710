"""Write versioned warehouse loads and publish them to the catalog.

Each load writes to its own directory. A manifest then records the location of the nine warehouse
tables and of each source table's latest-record snapshot, and only then is the database switched
over. Earlier loads stay on disk, so a load can be interrupted and rerun at any point.
"""

from __future__ import annotations

from datetime import datetime, timezone
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.functions.money import FISCAL_TOTAL, total
from cuadre.operators.constraints import Table
from cuadre.operators.joins import union_by_name
from cuadre.plans.warehouse import model, views
from cuadre.sources.catalog import attach_table, create_database, quote_qualified_name
from cuadre.sources.files import RecordLog
from cuadre.sources.lake import Lake
from cuadre.sources.schemas import SOURCE_SCHEMAS

SOURCE_TABLES = (
    "compra",
    "compraestandar",
    "ventaestandar",
    "bancarizacion_detalle",
    "seguimiento",
    "empresa",
    "puntoventa",
    "persona",
    "cuenta",
    "catalogo",
)

# The column summed for the control total of each fact table and view.
_CONTROL_TOTAL_COLUMNS = {
    model.PURCHASES: "total_factura",
    model.BANK_PAYMENTS: "monto_percibido",
    model.FISCAL_CONTROL: "monto_total",
    views.PURCHASES_VIEW: "total_factura",
    views.BANK_PAYMENTS_VIEW: "monto_percibido",
    views.FISCAL_CONTROL_VIEW: "total_impuestos_apagar",
}

Relation = Table | views.View
Relations = dict[Relation, DataFrame]


class WarehouseLoad:
    """A single load into a lake. ``folders`` maps each table to the load that last wrote it."""

    def __init__(self, lake: Lake):
        self._home = lake
        self._log = RecordLog(lake.spark, lake.path("_loads"))
        self._name = (
            f"load-{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
        )
        self.lake = Lake(lake.spark, lake.path(self._name))
        self.folders: dict[str, str] = dict(self._log.latest or {})

    def table(self, table: Table) -> DataFrame:
        return self._home.read(self._place(table.name), model.stored_schema(table))

    def states(self, source: str) -> DataFrame:
        return self._home.read(self._place(f"states/{source}"), SOURCE_SCHEMAS[source])

    def store_table(self, table: Table, rows: DataFrame) -> DataFrame:
        self.folders[table.name] = self._name
        return model.store(self.lake, table, rows)

    def store_states(self, source: str, rows: DataFrame) -> DataFrame:
        self.folders[f"states/{source}"] = self._name
        return self.lake.replace(f"states/{source}", rows)

    def publish(self, database: str) -> None:
        """Commit the manifest, then update table locations in the catalog, dimensions first."""
        self._log.append(self.folders)
        spark = self.lake.spark
        create_database(spark, database, self._home.path("database"))
        for table in model.DIMENSIONS + model.FACTS:
            path = self._home.path(self._place(table.name))
            partition_cols = model.partition_columns(table)
            attach_table(
                spark,
                database,
                table.name,
                model.stored_schema(table),
                path,
                partition_cols,
            )

    def _place(self, name: str) -> str:
        return f"{self.folders[name]}/{name}"


def create_views(spark: SparkSession, database: str) -> None:
    """Create or replace the three permanent views in a warehouse database without loading data."""
    for view in views.VIEWS:
        view.create_in_database(spark, database)


def in_database(spark: SparkSession, database: str, *relations: Relation) -> Relations:
    """Read the given tables or views from a warehouse database by name."""
    return {
        relation: spark.table(quote_qualified_name(database, relation.name))
        for relation in relations
    }


def summarize(relations: Relations, *group_cols: str) -> DataFrame:
    """Return the ``row_count`` and control total ``amount`` of each relation, by ``group_cols``.

    ``amount`` is null for relations without a control total column.
    """

    def compute_totals(relation: Relation) -> DataFrame:
        amount_col = _CONTROL_TOTAL_COLUMNS.get(relation)
        totals_df = (
            relations[relation]
            .groupBy(*group_cols)
            .agg(
                F.count("*").alias("row_count"),
                (total(amount_col, FISCAL_TOTAL) if amount_col else F.lit(None)).alias(
                    "amount"
                ),
            )
        )
        return totals_df.select(F.lit(relation.name).alias("name"), "*")

    return union_by_name(map(compute_totals, relations))


def redefine_views(spark: SparkSession, database: str) -> DataFrame:
    """Create or replace the three views without a reload, and return totals by year and month."""
    create_views(spark, database)
    return summarize(in_database(spark, database, *views.VIEWS), "anio", "nombre_mes")
