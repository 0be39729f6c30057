"""Writers for key-value result files, ranked text reports and tables."""

from linecraft.sinks.text import require_new, write_key_values, write_report, write_table

__all__ = ["require_new", "write_key_values", "write_report", "write_table"]
