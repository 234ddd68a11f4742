"""UTC date and time expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from boletim.functions import ColumnOrName

_HOUR, _DAY = 3_600, 86_400


def utc_date(timestamp: ColumnOrName) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / _DAY).cast("int"))


def utc_year(timestamp: ColumnOrName) -> Column:
    return F.year(utc_date(timestamp))


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(timestamp) / _HOUR) * _HOUR)
