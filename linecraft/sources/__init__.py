"""Readers: landed line tables, raw text files, flights and key-value result files."""

from linecraft.sources.flights import (
    FLIGHT_COLUMNS,
    check_flights,
    distinct_flights,
    file_landing_lag,
    flight_data_lines,
    flight_row_rejects,
    parse_delay_causes,
    parse_flights,
    parse_plans,
    read_flights,
    rejects_of,
    scheduled_flights,
)
from linecraft.sources.key_values import read_key_value_files, read_key_values
from linecraft.sources.landed import (
    LINE_SCHEMA,
    landed_before,
    read_landed_lines,
    read_lines_table,
    read_table,
    read_text_files,
    spread,
)

__all__ = [
    "FLIGHT_COLUMNS", "check_flights", "distinct_flights", "parse_plans", "scheduled_flights", "rejects_of", "file_landing_lag", "LINE_SCHEMA", "parse_delay_causes", "read_flights", "read_key_value_files", "landed_before", "flight_data_lines", "flight_row_rejects", "parse_flights",
    "read_key_values", "read_landed_lines", "read_lines_table", "read_table", "read_text_files", "spread",
]
