"""Adapter for source tables in the operational database's fully normalized schema.

That schema has nineteen tables: each code list has its own lookup table, a bridge table links
companies to activities, and personnel and control records are stored separately. It holds one
version per record, and omits bank statements and some columns that only the audit jobs use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.operators.joins import union_by_name
from cuadre.sources.books import Books
from cuadre.sources.lake import create_empty_df
from cuadre.sources.schemas import SOURCE_SCHEMAS, conform_to_schema

# Maps each code list to its (table, ID column, label column).
_LOOKUP_TABLES = {
    "actividad": ("actividad", "idactividad", "nombre"),
    "entidad": ("bancarizacion_entidades_financieras", "identidad", "nombre"),
    "af_cargo": ("af_cargo", "idcargo", "descripcion"),
    "af_area": ("af_area", "idarea", "descripcion"),
    "af_laboral": ("af_laboral", "idlaboral", "laboral"),
    "af_nacionalidades": ("af_nacionalidades", "idnac", "pais"),
}

# Columns that are filled with nulls when missing from the database.
_OPTIONAL_COLUMNS = {
    "idcompraestandar",
    "numfact",
    "nitcliente",
    "nit_contraparte",
    "salario",
    "created_at",
    "updated_at",
}
_OPTIONAL_SECONDARY_PURCHASE_COLUMNS = {"idpuntoventa", "totalfact"}


class NormalizedBooks(Books):
    """Maps the nineteen normalized tables to the source schemas that the jobs expect."""

    def table(self, name: str) -> DataFrame:
        if name == "extracto_bancario":
            return create_empty_df(
                self.raw("empresa").sparkSession, SOURCE_SCHEMAS[name]
            )
        builders = {
            "empresa": self._companies,
            "persona": self._people,
            "catalogo": self._codes,
        }
        df = builders[name]() if name in builders else self.raw(name)
        optional_columns = _OPTIONAL_COLUMNS.intersection(SOURCE_SCHEMAS[name].names)
        if name == "compraestandar":
            optional_columns |= _OPTIONAL_SECONDARY_PURCHASE_COLUMNS
        missing_columns = optional_columns - set(map(str.lower, df.columns))
        return conform_to_schema(
            df.withColumns(dict.fromkeys(missing_columns, F.lit(None))), name
        )

    @property
    def filing_times(self) -> DataFrame:
        return self.raw("control_registros").select("created_at")

    def _companies(self) -> DataFrame:
        by_company = self.raw("empresaactividad").groupBy("idempresa")
        activities_df = by_company.agg(
            F.sort_array(F.collect_set("idactividad")).alias("idactividades")
        )
        return self.raw("empresa").join(activities_df, "idempresa", "left")

    def _people(self) -> DataFrame:
        staff_df = self.raw("af_personal").withColumnRenamed("idpersonal", "idpersona")
        staff_columns = {
            "idpersona",
            "cargo",
            "area",
            "relacionlab",
            "nacionalidad",
            "salario",
        }
        staff_df = staff_df.select(
            *(name for name in staff_df.columns if name.lower() in staff_columns)
        )
        return self.raw("persona").join(staff_df, "idpersona", "left")

    def _codes(self) -> DataFrame:
        lookup_dfs = []
        for name, (table, key, label) in _LOOKUP_TABLES.items():
            extra_columns = ["sigla", "nit"] if name == "entidad" else []
            columns = [
                f"'{name}' AS lista",
                f"{key} AS idcatalogo",
                f"{label} AS nombre",
                *extra_columns,
            ]
            lookup_dfs.append(self.raw(table).selectExpr(*columns))
        # Depreciation terms have no ID. A hash provides a deterministic tiebreaker when two rows
        # share a code.
        depreciation_df = self.raw("af_cuentas").selectExpr(
            "'af_cuentas' AS lista",
            "xxhash64(codigo, vidautil, pdep) AS idcatalogo",
            "codigo",
            "vidautil",
            "pdep",
        )
        return union_by_name([*lookup_dfs, depreciation_df])
