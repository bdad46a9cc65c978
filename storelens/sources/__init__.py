"""Declared schemas, readers, sinks and load-day landing of the raw tables."""

from storelens.sources.schemas import PRODUCTS, PURCHASES, SCENARIOS, SCHEMAS, SHOPPERS, STOCK_LEVELS
from storelens.sources.tables import (
    RetailTables,
    load_tables,
    read_csv,
    read_optional,
    read_table,
    table_path,
    write_table,
)

__all__ = [
    "PRODUCTS",
    "PURCHASES",
    "SCENARIOS",
    "SCHEMAS",
    "SHOPPERS",
    "STOCK_LEVELS",
    "RetailTables",
    "load_tables",
    "read_csv",
    "read_optional",
    "read_table",
    "table_path",
    "write_table",
]
