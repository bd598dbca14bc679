"""Table scans, literal and series sources, and table writers."""

from skyledger.sources.sinks import write_table, write_tables
from skyledger.sources.tables import Database, cast_to, from_frames, read_table, series_source, values_source

__all__ = ["Database", "cast_to", "from_frames", "read_table", "series_source", "values_source", "write_table",
           "write_tables"]
