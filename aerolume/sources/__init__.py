"""Reading the statistics and publishing results."""

from aerolume.sources.tables import TableFolder, publish_views
from aerolume.sources.raw_csv import load_raw_snapshot, read_raw_csv, replace_snapshot, write_raw_csv
from aerolume.sources.airports import read_airports_csv
from aerolume.sources.json_sink import write_json_records, write_json_keyed, write_json_document

__all__ = [
    "TableFolder",
    "publish_views",
    "read_raw_csv",
    "replace_snapshot",
    "write_raw_csv",
    "load_raw_snapshot",
    "read_airports_csv",
    "write_json_records",
    "write_json_keyed",
    "write_json_document",
]
