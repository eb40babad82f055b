"""Time-zone-independent conversions between dates and YYYYMMDD or YYYYMM keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key_to_month(date_key: Column) -> Column:
    """Convert a YYYYMMDD date key to a YYYYMM month key."""
    return (date_key / 100).cast("int")


def date_key_to_date(date_key: Column) -> Column:
    """Convert a valid YYYYMMDD date key to a date."""
    return F.make_date(
        (date_key / 10_000).cast("int"),
        date_key_to_month(date_key) % 100,
        date_key % 100,
    )


def try_parse_date(date_str: Column) -> Column:
    """Parse a YYYYMMDD string, returning null if it is not a valid calendar date."""
    return F.regexp_replace(date_str, r"(\d{4})(\d\d)(\d\d)", "$1-$2-$3").try_cast(
        "date"
    )


def date_to_month(date_col: Column) -> Column:
    """Convert a date to a YYYYMM month key."""
    return F.year(date_col) * 100 + F.month(date_col)


def month_index(month: Column) -> Column:
    """Convert a YYYYMM month key to a sequential index for month arithmetic."""
    return (month / 100).cast("int") * 12 + month % 100 - 1


def month_at(index: Column) -> Column:
    """Convert a `month_index` value back to a YYYYMM month key."""
    return (index / 12).cast("int") * 100 + index % 12 + 1


def month_range(start: Column, end: Column) -> Column:
    """Return an array of the YYYYMM month keys from `start` to `end`, inclusive."""
    return F.transform(F.sequence(month_index(start), month_index(end)), month_at)


def subtract_months(date_col: Column, months: int) -> Column:
    """Subtract `months` from a date. Days past the target month's end roll over into the next."""
    return F.date_add(
        F.add_months(F.trunc(date_col, "month"), -months), F.dayofmonth(date_col) - 1
    )


def snapshot_date_key(run_date: Column) -> Column:
    """Return the snapshot date (the day before `run_date`) as a YYYYMMDD string."""
    return F.replace(F.date_sub(run_date, 1).cast("string"), F.lit("-"))
