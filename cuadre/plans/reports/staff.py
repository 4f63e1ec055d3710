"""Headcount, payroll and accountant workload reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.functions.followups import APPROVED, DRAFT, SENT, followup_status
from cuadre.functions.money import FISCAL_TOTAL, total
from cuadre.operators.sequences import with_rank
from cuadre.plans.warehouse.dimensions import with_personnel_names
from cuadre.plans.warehouse.facts import with_assignee_id
from cuadre.sources.books import Books, Source


def compute_yearly_workload(followups: DataFrame) -> DataFrame:
    """Aggregate companies, follow-ups by status and fees per person and year, ranked by fees."""
    status = followup_status()
    workload = followups.groupBy("id_personal", "ano").agg(
        F.count_distinct("idempresa").alias("empresas"),
        F.count_if(status == APPROVED).alias("aprobados"),
        F.count_if(status == SENT).alias("enviados"),
        F.count_if(status == DRAFT).alias("borradores"),
        total("comision", FISCAL_TOTAL).alias("comision"),
    )
    return with_rank(workload, "puesto", ["ano"], -F.col("comision"), "id_personal")


def report_staffing(spark: SparkSession, source: Source) -> DataFrame:
    """Report headcount and monthly payroll by area, contract type and job title."""
    books = Books.open(spark, source)
    people = books.people.select("area", "relacionlab", "cargo", "salario")
    return (
        with_personnel_names(people, books)
        .groupBy("area", "relacion_laboral", "cargo")
        .agg(
            F.count("*").alias("personas"),
            F.count("salario").alias("con_salario"),
            total("salario").alias("masa_salarial"),
        )
    )


def staff_followup_workload(spark: SparkSession, source: Source) -> DataFrame:
    """Report each accountant's yearly workload: companies served, follow-ups by status and fees."""
    books = Books.open(spark, source)
    return compute_yearly_workload(with_assignee_id(books.followups, books))
