"""Column-name quoting.

Column names in user tables may hold dots and spaces (``sepal.length``, ``Model Name``), so
every operator refers to a column it is given through :func:`col`, never through a bare
string that Spark would parse as a nested field reference.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """Backtick-quote a column name so dots and spaces are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str | Column) -> Column:
    """A column reference that treats ``name`` as one literal identifier."""
    if isinstance(name, Column):
        return name
    return F.col(quote(name))


def cols(names) -> list[Column]:
    return [col(n) for n in names]
