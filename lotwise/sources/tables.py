"""Typed access to a folder of input tables, each stored as ``NAME.parquet`` (a file or a folder)."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from lotwise.settings import Settings
from lotwise.sources.schemas import RETAIL_SCHEMAS, SCHEMAS

# Stored types that the Parquet reader can losslessly convert to each declared type.
_SAFE_UPCAST_SOURCES = {
    LongType(): (IntegerType(), ShortType(), ByteType()),
    IntegerType(): (ShortType(), ByteType()),
    DoubleType(): (FloatType(),),
    TimestampNTZType(): (TimestampType(),),
}


class SourceError(ValueError):
    """Raised when an input table is missing or incompatible with its declared schema."""


class Tables:
    """Exposes a folder's tables as attributes, each loaded lazily with its declared schema."""

    product: DataFrame
    inventory: DataFrame
    customer_account: DataFrame
    entity_address: DataFrame
    address: DataFrame
    state_province: DataFrame
    order_header: DataFrame
    order_detail: DataFrame
    auctions: DataFrame
    bids: DataFrame
    threshold: DataFrame
    commands: DataFrame

    def __init__(
        self, spark: SparkSession, folder: str, **overrides: DataFrame
    ) -> None:
        """``overrides`` replaces the named tables with DataFrames from another source, such as a catalog."""
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._given = overrides
        self._opened = dict(overrides)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._opened:
            self._opened[name] = self.spark.read.schema(SCHEMAS[name]).parquet(
                self.path(name)
            )
        return self._opened[name]

    def refresh(self) -> None:
        """Invalidate cached file listings so that tables are reloaded on next access. Overrides are kept."""
        self._opened = dict(self._given)

    def path(self, name: str) -> str:
        """Return the storage path of a table."""
        return f"{self.folder}/{name}.parquet"

    def settings(self) -> Settings:
        """Read the settings from the single-row ``threshold`` table."""
        return Settings.read(self.threshold)


def load_sources(
    spark: SparkSession, folder: str, table_names: Iterable[str] = tuple(RETAIL_SCHEMAS)
) -> Tables:
    """Validate the named tables (the eight retail tables by default) and return the folder's :class:`Tables`."""
    tables = Tables(spark, folder)
    for name in table_names:
        validate_table(spark, tables.path(name), name)
    return tables


def read_validated_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Validate and read a table from an explicit path, such as a daily partition of the command log."""
    validate_table(spark, path, name)
    return spark.read.schema(SCHEMAS[name]).parquet(path).select(*SCHEMAS[name].names)


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame backed by a local relation, so that reading it does not start a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    ).coalesce(1)


def validate_table(spark: SparkSession, path: str, name: str) -> None:
    """Raise :class:`SourceError` on a missing table, a missing column or a type that cannot be read losslessly."""
    try:
        stored_types = {
            field.name: field.dataType for field in spark.read.parquet(path).schema
        }
    except AnalysisException as error:
        raise SourceError(f"table {name} is missing or unreadable at {path}") from error
    for field in SCHEMAS[name]:
        if field.name not in stored_types:
            raise SourceError(f"table {name} has no column {field.name}")
        if not _is_compatible_type(stored_types[field.name], field.dataType):
            actual = stored_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            raise SourceError(
                f"column {name}.{field.name} is {actual}, which cannot be read as {expected}"
            )


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    if isinstance(actual, DecimalType) and isinstance(expected, DecimalType):
        integer_digits_fit = (
            actual.precision - actual.scale <= expected.precision - expected.scale
        )
        return integer_digits_fit and actual.scale <= expected.scale
    return actual == expected or actual in _SAFE_UPCAST_SOURCES.get(expected, ())
