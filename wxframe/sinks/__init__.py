"""Writers: append-only result tables, replaced tables and partitions, tables
keyed by row, and text reports."""

from wxframe.sinks.files import append_table, replace_partitions, replace_table, write_text_report
from wxframe.sinks.keyed import add_batch, read_newest

__all__ = ["append_table", "replace_partitions", "replace_table", "write_text_report", "add_batch", "read_newest"]
