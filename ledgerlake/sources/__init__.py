"""Reading raw exports and storing warehouse layers."""

from .csv import scan_csv, write_csv
from .raw import RAW_TABLES, read_source, read_sources, source_paths
from .tables import TableStore

__all__ = ["RAW_TABLES", "TableStore", "read_source", "read_sources", "scan_csv", "source_paths", "write_csv"]
