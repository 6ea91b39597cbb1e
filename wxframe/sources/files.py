"""Delivered files: headered CSV observations and plain text notes."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from wxframe.schema import CSV_TIMESTAMP_FORMAT, READINGS_SCHEMA


def _paths(paths: str | Sequence[str]) -> list[str]:
    if isinstance(paths, str):
        paths = [paths]
    paths = [p for p in paths if p]
    if not paths:
        raise ValueError("no input paths given")
    return list(paths)


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: T.StructType,
    **options: str,
) -> DataFrame:
    """Read headered comma-separated files as one table under ``schema``.

    ``enforceSchema=false`` makes Spark check each file's header against the
    declared column names, so a file whose columns are out of order is a read
    error instead of silently swapped values. Every listed path is read; a
    missing path fails the job. A short row is padded with NULL and extra
    fields of a long row are dropped (Spark's permissive mode).
    """
    opts = {
        "header": "true",
        "sep": ",",
        "enforceSchema": "false",
        "timestampFormat": CSV_TIMESTAMP_FORMAT,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    opts.update(options)
    return spark.read.options(**opts).schema(schema).csv(_paths(paths))


def read_columns(spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The named text columns of any headered CSV files, found by header in any
    case. Every listed path may have a header of its own; the files below one
    path must share theirs. Paths with the same header are read by one scan. A
    missing column or path raises."""
    read = lambda some: spark.read.options(header="true", sep=",", enforceSchema="false").csv(some)
    by_header: dict[tuple[str, ...], list[str]] = {}
    listed = _paths(paths)
    with ThreadPoolExecutor(16) as pool:  # each only reads a first line
        for path, header in zip(listed, pool.map(lambda p: tuple(read(p).columns), listed), strict=True):
            by_header.setdefault(header, []).append(path)
    found = None
    for header, some in by_header.items():
        part = read(some)
        names = {c.lower(): c for c in header}
        missing = [c for c in columns if c not in header and c.lower() not in names]
        if missing:
            raise ValueError(f"{some[0]}: no column {', '.join(missing)}; available: {', '.join(header)}")
        part = part.select(*[part[f"`{c if c in part.columns else names[c.lower()]}`"].alias(c) for c in columns])
        found = part if found is None else found.unionByName(part)
    return found


def read_observations(spark: SparkSession, paths: str | Sequence[str], fmt: str = "csv") -> DataFrame:
    """Observation files as one typed table (station code and text fields as
    strings, dates as ints, measures as doubles, timestamps)."""
    if fmt == "csv":
        return read_csv(spark, paths, READINGS_SCHEMA)
    return spark.read.format(fmt).schema(READINGS_SCHEMA).load(_paths(paths))


def read_lines(spark: SparkSession, paths: str | Sequence[str], line_sep: str | None = None) -> DataFrame:
    """One row per line of the listed text files, column ``value``.

    By default a line ends at ``\\n``, ``\\r\\n`` or ``\\r``. Pass ``line_sep``
    to split at one separator only (used to read back reports whose words may
    hold a carriage return).
    """
    reader = spark.read
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    return reader.option("recursiveFileLookup", "true").text(_paths(paths)).select("value")
