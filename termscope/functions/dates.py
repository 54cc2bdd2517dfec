"""Dates that don't depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType


def utc_date(df: DataFrame, column: str) -> Column:
    """The UTC date of a timestamp column; timestamps without a time zone are taken as UTC."""
    if isinstance(df.schema[column].dataType, TimestampNTZType):
        return F.to_date(column)
    return F.date_from_unix_date(F.floor(F.unix_seconds(column) / 86400).cast("int"))
