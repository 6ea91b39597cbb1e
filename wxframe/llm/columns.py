"""Helpers for column expressions over long texts."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_value(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row. The optimiser may
    otherwise copy its expression to every place of use, also into lambdas that
    run once per word."""
    return F.transform(F.array(value), body)[0]


def free_name(df: DataFrame) -> str:
    """A name that no column of ``df`` has: longer than any of them."""
    return re.sub(r"\W", "_", "_".join(["", *df.columns]))
