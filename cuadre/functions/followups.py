"""Column expressions for the monthly tax follow-up table (``seguimiento``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cuadre.functions.dates import first_day_of_month, written_month

# Follow-up statuses: fully paid, partially paid and unpaid.
APPROVED = "aprobado"
SENT = "enviado"
DRAFT = "borrador"


def followup_status() -> Column:
    """Derive the payment status. A null flag or amount is treated as unpaid."""
    return (
        F.when(F.col("cancelado") == 1, APPROVED)
        .when(F.col("pago") > 0, SENT)
        .otherwise(DRAFT)
    )


def followup_period() -> Column:
    """Return the first day of the declared month, or null if the year or month is invalid."""
    return first_day_of_month(F.col("ano"), written_month(F.col("mes")))
