"""Date keys, month arithmetic, and parsing of month and date strings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month names as they appear in the source data.
SPANISH_MONTHS = (
    "Enero",
    "Febrero",
    "Marzo",
    "Abril",
    "Mayo",
    "Junio",
    "Julio",
    "Agosto",
    "Septiembre",
    "Octubre",
    "Noviembre",
    "Diciembre",
)


def date_key(date_col: Column | str) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return F.year(date_col) * 10000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def month_index(date_col: Column | str) -> Column:
    """Convert a date to a sequential index that increases by one per calendar month."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_index_to_date(index: Column) -> Column:
    """Convert a ``month_index`` to the first day of that month."""
    return F.make_date(F.floor(index / 12).cast("int"), F.pmod(index, 12) + 1, F.lit(1))


def start_of_day(day: date) -> Column:
    """Return midnight of ``day`` as a ``timestamp_ntz``, comparable with source timestamps."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def named_month(text: Column) -> Column:
    """Parse a Spanish month name to 1-12, or null. Ignores case but does not trim spaces."""
    entries = ", ".join(
        f"'{name.lower()}', {n}" for n, name in enumerate(SPANISH_MONTHS, start=1)
    )
    return F.try_element_at(F.expr(f"map({entries})"), F.lower(text))


def written_month(text: Column) -> Column:
    """Parse a Spanish month name or a numeric string to 1-12, or null if invalid."""
    numeric_month = F.when(text.rlike(r"\A0*([1-9]|1[0-2])\z"), text).cast("int")
    return F.coalesce(named_month(text), numeric_month)


def assumed_month(text: Column) -> Column:
    """Parse a month, defaulting to January. Out-of-range numbers such as '13' return null."""
    is_numeric = text.rlike(r"\A[0-9]+\z")
    return F.coalesce(written_month(text), F.when(is_numeric, None).otherwise(1))


def first_day_of_month(year: Column, month: Column) -> Column:
    """Return the first day of the month (1-12), or null unless the year has four digits."""
    return F.make_date(F.when(year.between(1000, 9999), year), month, F.lit(1))


def iso_day(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format, or return null if it is invalid."""
    return F.when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )
