"""Reading and validating order tables.

An order source must carry eight columns.  Seven arrive as text because the
upstream export is dirty (numbers with currency signs, words, stray letters);
``order_date`` is a zone-less timestamp.  Extra columns are allowed and pass
through untouched.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REQUIRED_COLUMNS: tuple[str, ...] = (
    "order_id",
    "product",
    "category",
    "qty",
    "unit_price",
    "discount",
    "region",
    "order_date",
)

RAW_ORDER_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in REQUIRED_COLUMNS[:-1]]
    + [T.StructField("order_date", T.TimestampNTZType(), True)]
)

# The order feed: a delivery position and arrival time in front of the order.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_offset", T.LongType(), True),
        T.StructField("ingested_at", T.TimestampNTZType(), True),
    ]
    + list(RAW_ORDER_SCHEMA.fields)
)


class MissingColumnsError(ValueError):
    """An order source lacks required columns; ``missing`` lists them in order."""

    def __init__(self, missing: Iterable[str], source: str | None = None) -> None:
        self.missing = list(missing)
        self.source = source
        where = f" in {source}" if source else ""
        super().__init__(f"Missing required columns{where}: {', '.join(self.missing)}")


def missing_columns(columns: Iterable[str] | DataFrame) -> list[str]:
    """Required columns absent from ``columns``, matched by exact name, in order."""
    names = set(columns.columns if isinstance(columns, DataFrame) else columns)
    return [c for c in REQUIRED_COLUMNS if c not in names]


def validate_columns(df: DataFrame, source: str | None = None) -> DataFrame:
    """Return ``df`` unchanged, or raise naming every missing required column."""
    missing = missing_columns(df)
    if missing:
        raise MissingColumnsError(missing, source)
    return df


def load_orders(df: DataFrame, source: str | None = None) -> DataFrame:
    """Bind a caller's table as an order source.

    The eight required columns get their fixed types (seven strings and a
    zone-less timestamp) and come first; extra columns follow unchanged.
    """
    validate_columns(df, source)
    typed = [F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_ORDER_SCHEMA.fields]
    extras = [F.col(c) for c in df.columns if c not in REQUIRED_COLUMNS]
    return df.select(*typed, *extras)


def read_orders(spark: SparkSession, path: str, source: str | None = None) -> DataFrame:
    """Read an order table from Parquet with the fixed order schema.

    Only the file footers are read to check the columns, so a source missing a
    required column fails before any data is scanned.  The scan itself uses an
    explicit schema, so types never depend on inference.
    """
    file_schema = spark.read.parquet(path).schema
    missing = missing_columns(file_schema.fieldNames())
    if missing:
        raise MissingColumnsError(missing, source or path)
    extras = [f for f in file_schema.fields if f.name not in REQUIRED_COLUMNS]
    schema = T.StructType(list(RAW_ORDER_SCHEMA.fields) + extras)
    return spark.read.schema(schema).parquet(path)


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read the order feed as a batch table with the fixed feed schema."""
    return spark.read.schema(FEED_SCHEMA).parquet(path)
