"""Date handling for order-line text dates and UTC load times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month/day/year text: one or two digits for month and day, four-digit year.
MDY_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
MDY_PATTERN = "M/d/yyyy"


def parse_mdy(c) -> Column:
    """Parse 'M/D/YYYY' (zero padding optional) to a date; NULL for anything else.

    The shape check rejects ISO dates, five-digit years and stray spaces; the
    strict parser rejects impossible days such as 2/30/2015.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(MDY_SHAPE), F.try_to_date(c, MDY_PATTERN))


def month_key(date_col) -> Column:
    """'YYYY-MM' of a date."""
    return F.date_format(date_col, "yyyy-MM")


def year_key(date_col) -> Column:
    return F.year(date_col).cast("bigint")


def utc_date(ts_col) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    ts = F.col(ts_col) if isinstance(ts_col, str) else ts_col
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
