"""Reading the raw source tables and writing the published star schema."""

from clvforge.sources.schemas import (
    CUSTOMER_SCHEMA,
    ORDER_SCHEMA,
    RATE_SCHEMA,
    MissingColumnError,
    require_columns,
)
from clvforge.sources.tables import (
    RawTables,
    load_raw_tables,
    scan_customers,
    scan_exchange_rates,
    scan_orders,
)

__all__ = [
    "CUSTOMER_SCHEMA",
    "ORDER_SCHEMA",
    "RATE_SCHEMA",
    "MissingColumnError",
    "RawTables",
    "load_raw_tables",
    "require_columns",
    "scan_customers",
    "scan_exchange_rates",
    "scan_orders",
]
