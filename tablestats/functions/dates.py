"""Parsing of free-form date strings that were never parsed at the source."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablestats.functions.names import col


def _valid_ymd(y: Column, m: Column, d: Column) -> Column:
    leap = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    month_days = (
        F.when(m.isin(1, 3, 5, 7, 8, 10, 12), 31)
        .when(m.isin(4, 6, 9, 11), 30)
        .when(m == 2, F.when(leap, 29).otherwise(28))
    )
    return (y >= 1) & (m >= 1) & (m <= 12) & (d >= 1) & (d <= month_days)


def birth_year(dob) -> Column:
    """Year of a ``dd-mm-yyyy`` or ``yyyy-mm-dd`` string naming a real date, else NULL.

    The shape is checked strictly (two, two and four digits, hyphens, no spaces) and the
    calendar check includes leap years, so ``31-02-2001`` gives NULL.
    """
    s = col(dob)
    dmy = s.rlike("^[0-9]{2}-[0-9]{2}-[0-9]{4}\\z")
    ymd = s.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z")
    y = F.when(dmy, F.substring(s, 7, 4)).when(ymd, F.substring(s, 1, 4)).cast("int")
    m = F.when(dmy, F.substring(s, 4, 2)).when(ymd, F.substring(s, 6, 2)).cast("int")
    d = F.when(dmy, F.substring(s, 1, 2)).when(ymd, F.substring(s, 9, 2)).cast("int")
    return F.when(_valid_ymd(y, m, d), y)
