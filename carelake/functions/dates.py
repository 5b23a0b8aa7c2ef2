"""Strict parsing of the text dates that claims carry."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DateType


def iso_date(col: Column) -> Column:
    """The calendar date written exactly as yyyy-MM-dd, else null.

    ``2024-02-30``, ``2024-1-5``, ``13/01/2024``, ``20230704``, empty text and
    padded text all give null; nothing raises under ANSI mode.
    """
    return F.try_to_date(col.cast("string"), "yyyy-MM-dd")


def as_date(col: Column, data_type) -> Column:
    """Dates pass through; text is parsed strictly."""
    if isinstance(data_type, DateType):
        return col
    return iso_date(col)


def month_label(date_col: Column) -> Column:
    """``yyyy-MM`` text of a date."""
    return F.date_format(date_col, "yyyy-MM")


def utc(moment: Column) -> Column:
    """A timestamp that shows UTC clock time when formatted, whatever the session's time zone."""
    return F.to_utc_timestamp(moment, F.current_timezone())
