"""Null filters that support predicate pushdown, unlike `DataFrame.dropna`."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def not_null(*columns: str) -> Column:
    return reduce(and_, [F.col(name).isNotNull() for name in columns])
