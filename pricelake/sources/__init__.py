"""Readers and decoders for the raw feeds of the lake."""

from pricelake.sources.raw import RAW_TABLES, RawTables, read_raw, table_path
from pricelake.sources.landing import (
    bronze_rows,
    landing_inventory,
    list_landing_folder,
    partition_listing,
    read_landing_folder,
)
from pricelake.sources.history import parse_history_lines, read_history_folder
from pricelake.sources.feeds import decode_quotes, decode_ticks

__all__ = [
    "RAW_TABLES",
    "RawTables",
    "bronze_rows",
    "decode_quotes",
    "decode_ticks",
    "landing_inventory",
    "list_landing_folder",
    "parse_history_lines",
    "partition_listing",
    "read_history_folder",
    "read_landing_folder",
    "read_raw",
    "table_path",
]
