"""Readers and writers: the export, snapshot tables, published views, models."""

from ebbflow.sources.export import read_raw_events, read_table, table_path
from ebbflow.sources.tables import SnapshotTable, publish_view, warehouse_root

__all__ = [
    "SnapshotTable",
    "publish_view",
    "read_raw_events",
    "read_table",
    "table_path",
    "warehouse_root",
]
