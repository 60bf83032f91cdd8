"""Readers and writers."""

from sieve.sources.files import (
    append_table,
    create_table_as,
    read_csv,
    read_json_array,
    read_json_lines,
    stage_and_load,
    write_csv,
    write_json,
    write_parquet,
)
from sieve.sources.tables import read_table, table_pattern

__all__ = [
    "append_table",
    "create_table_as",
    "read_csv",
    "read_json_array",
    "read_json_lines",
    "read_table",
    "stage_and_load",
    "table_pattern",
    "write_csv",
    "write_json",
    "write_parquet",
]
