"""Storage-independent access to the firm's operational source tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from copy import copy
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.operators.dedup import get_latest_records
from cuadre.operators.joins import lookup
from cuadre.session import run_concurrently
from cuadre.sources.catalog import quote_qualified_name
from cuadre.sources.schemas import SOURCE_SCHEMAS, conform_to_schema, id_column
from cuadre.sources.scratch import materialize

# Maps each table with multiple versions per record to the attribute holding the latest versions.
_LATEST_STATE_ATTRS = {
    "compra": "purchases",
    "bancarizacion_detalle": "payments",
    "seguimiento": "followups",
    "empresa": "companies",
}


class Books:
    """The source tables, exposed as lazy DataFrames with descriptive attribute names.

    ``read_table`` loads a table by name, so the data can come from files, a catalog, a
    relational database or existing DataFrames. Purchases, payments, follow-ups and companies
    arrive in overlapping extracts; their attributes are deduplicated to each record's latest
    version, while ``table`` returns all versions.
    """

    def __init__(self, read_table: Callable[[str], DataFrame]):
        self._read = read_table

    @staticmethod
    def open(spark: SparkSession, source: Source) -> Books:
        """Open a folder of ``<table>.parquet`` tables, or return a ``Books`` instance as is."""
        return (
            source if isinstance(source, Books) else _ParquetBooks(spark, str(source))
        )

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> Books:
        """Like ``open``, but validate each table's stored schema instead of assuming it."""
        return cls(lambda table: spark.read.parquet(table_path(folder, table)))

    @classmethod
    def in_database(cls, spark: SparkSession, database: str) -> Books:
        """Open the source tables in a Spark catalog database."""
        return cls(lambda table: spark.table(quote_qualified_name(database, table)))

    @staticmethod
    def of_latest(tables: Mapping[str, DataFrame]) -> Books:
        """Wrap tables that are already deduplicated to one version per record."""
        return Books(tables.__getitem__).with_latest(tables)

    def raw(self, name: str) -> DataFrame:
        """Return a source table unmodified, including columns that no job uses."""
        return self._read(name)

    def table(self, name: str) -> DataFrame:
        """Return all rows of a table, conformed to its declared schema."""
        return conform_to_schema(self.raw(name), name)

    def latest(self, name: str) -> DataFrame:
        """Return the latest version of each record in a table."""
        return (
            getattr(self, _LATEST_STATE_ATTRS[name])
            if name in _LATEST_STATE_ATTRS
            else self.table(name)
        )

    def code_list(self, name: str) -> DataFrame:
        """Return one of the small lookup tables in ``catalogo``, such as banks or job titles."""
        return self._code_lists.where(F.col("lista") == name)

    @cached_property
    def purchases(self) -> DataFrame:
        return self._current("compra")

    @cached_property
    def payments(self) -> DataFrame:
        return self._current("bancarizacion_detalle")

    @cached_property
    def followups(self) -> DataFrame:
        return self._current("seguimiento")

    @cached_property
    def companies(self) -> DataFrame:
        return self._current("empresa")

    @cached_property
    def standard_purchases(self) -> DataFrame:
        """The secondary purchase ledger, which only some points of sale maintain."""
        return self.table("compraestandar")

    @cached_property
    def sales(self) -> DataFrame:
        return self.table("ventaestandar")

    @cached_property
    def outlets(self) -> DataFrame:
        """Points of sale and the companies that own them."""
        return self.table("puntoventa")

    @cached_property
    def people(self) -> DataFrame:
        return self.table("persona")

    @cached_property
    def accounts(self) -> DataFrame:
        return self.table("cuenta")

    @cached_property
    def assets(self) -> DataFrame:
        return self.table("activos")

    @property
    def filing_times(self) -> DataFrame:
        """The ``created_at`` timestamp of every control record."""
        return self.followups.select("created_at")

    @property
    def supplier_mentions(self) -> DataFrame:
        """``nitprov`` and ``razonsocialprov`` of every invoice in both purchase ledgers."""
        columns = ["nitprov", "razonsocialprov"]
        return self.purchases.select(columns).unionByName(
            self.standard_purchases.select(columns)
        )

    def with_company(self, invoices_df: DataFrame) -> DataFrame:
        """Add ``idempresa``, the owner of each invoice's point of sale, or null if unknown."""
        return lookup(invoices_df, self.outlets, "idpuntoventa")

    def of_known_company(self, invoices_df: DataFrame) -> DataFrame:
        """Filter to invoices whose point of sale has an owner, and add it as ``idempresa``."""
        return lookup(
            invoices_df,
            self.outlets.dropna(subset="idempresa"),
            "idpuntoventa",
            "inner",
        )

    def with_stored_states(self, spark: SparkSession) -> Books:
        """Return a copy with the large tables' latest records materialized for reuse."""
        write_actions = {
            attr: partial(materialize, getattr(self, attr), attr)
            for attr in ("purchases", "payments", "followups")
        }
        return self.replacing(**run_concurrently(spark, write_actions))

    def with_latest(self, tables: Mapping[str, DataFrame]) -> Books:
        """Return a copy that takes its latest records from the given tables."""
        return self.replacing(
            **{attr: tables[name] for name, attr in _LATEST_STATE_ATTRS.items()}
        )

    def replacing(self, **overrides: DataFrame) -> Books:
        """Return a copy with the given attributes, such as ``purchases``, overridden."""
        books_copy = copy(self)
        vars(books_copy).update(overrides)
        return books_copy

    @cached_property
    def _code_lists(self) -> DataFrame:
        return self.table("catalogo")

    def _current(self, name: str) -> DataFrame:
        return get_latest_records(self.table(name), id_column(name))


class _ParquetBooks(Books):
    """Parquet source tables, read with declared schemas to avoid schema inference jobs."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(lambda name: spark.read.parquet(table_path(folder, name)))
        self._spark = spark
        self._folder = folder

    def table(self, name: str) -> DataFrame:
        return self._spark.read.schema(SOURCE_SCHEMAS[name]).parquet(
            table_path(self._folder, name)
        )


def table_path(folder: str, name: str) -> str:
    """Return the path of a source table, which may be a single file or a directory."""
    return f"{folder.rstrip('/')}/{name}.parquet"


Source = Books | str
