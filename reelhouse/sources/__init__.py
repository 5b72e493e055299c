"""Readers and writers for delivered datasets and stored tables."""

from reelhouse.sources.deliveries import (
    delivery_dates,
    read_delivery_files,
    read_raw,
    write_delivery_files,
)
from reelhouse.sources.tables import TableStore, read_path

__all__ = [
    "TableStore",
    "delivery_dates",
    "read_delivery_files",
    "read_path",
    "read_raw",
    "write_delivery_files",
]
