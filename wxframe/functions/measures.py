"""Measures of a station report and their missing-value markers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Missing-value markers of the numeric measures, as delivered by the data
# provider: 9999.9 for temperature, dew point and sea-level pressure, 999.9
# for visibility, wind speed, gust and snow depth.
MARKERS: dict[str, float] = {
    "temp": 9999.9,
    "dewp": 9999.9,
    "slp": 9999.9,
    "visib": 999.9,
    "wdsp": 999.9,
    "gust": 999.9,
    "sndp": 999.9,
}

# Every measure a statistic may be requested for; prcp arrives as text.
MEASURES: tuple[str, ...] = ("temp", "dewp", "slp", "visib", "wdsp", "gust", "prcp", "sndp")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column, marker: float | None) -> Column:
    """True when the value is NULL, NaN or equal to the marker."""
    col = _col(c)
    cond = col.isNull() | F.isnan(col)
    if marker is not None:
        cond = cond | (col == F.lit(marker))
    return cond


def is_valid(c: str | Column, marker: float | None) -> Column:
    return ~is_missing(c, marker)


def valid_value(name: str, col: Column | None = None) -> Column:
    """The measure's value, or NULL when it is NULL, NaN or its marker."""
    col = F.col(name) if col is None else col
    return F.when(is_valid(col, MARKERS.get(name)), col)


def measure_value(schema: StructType, name: str) -> Column:
    """A measure as a double, read the way the statistic jobs read it.

    Numeric columns are used as they are (markers included, NaN kept). A text
    column is read as a plain decimal number and is NULL when unreadable, the
    same under ANSI mode or not. Unknown names raise, so a mistyped measure
    fails the job visibly.
    """
    fields = {f.name: f.dataType for f in schema.fields}
    if name not in fields:
        raise ValueError(f"unknown measure column {name!r}; available: {sorted(fields)}")
    if isinstance(fields[name], StringType):
        from wxframe.functions.precip import plain_number

        return plain_number(F.col(name))
    return F.col(name).cast("double")


def exact_mean(c: str | Column, scale: int = 12) -> Column:
    """Mean whose value does not depend on summation order: the values are
    summed as decimals with ``scale`` places (exact for measures delivered
    with at most that many decimals and magnitude below 1e14) and divided
    once. Means that are equal as numbers come out as the same double, so
    ranks and ties are reproducible across partitionings."""
    col = _col(c)
    total = F.sum(col.cast(f"decimal({14 + scale},{scale})"))
    return (total / F.count(col)).cast("double")
