"""Order sources, synthetic order generation and versioned job outputs."""

from orderlens.sources.orders import (
    REQUIRED_COLUMNS,
    RAW_ORDER_SCHEMA,
    FEED_SCHEMA,
    MissingColumnsError,
    load_orders,
    missing_columns,
    read_orders,
    validate_columns,
)
from orderlens.sources.outputs import (
    NoCommittedVersionError,
    latest_version,
    new_version_id,
    read_committed,
    write_versioned,
)

__all__ = [
    "REQUIRED_COLUMNS",
    "RAW_ORDER_SCHEMA",
    "FEED_SCHEMA",
    "MissingColumnsError",
    "load_orders",
    "missing_columns",
    "read_orders",
    "validate_columns",
    "NoCommittedVersionError",
    "latest_version",
    "new_version_id",
    "read_committed",
    "write_versioned",
]
