"""Readers: parquet tables by name, headered CSV under a declared schema, text lines."""

from wxframe.sources.tables import read_table
from wxframe.sources.files import read_csv, read_lines, read_observations

__all__ = ["read_table", "read_csv", "read_lines", "read_observations"]
