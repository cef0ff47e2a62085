"""Column naming, type classes and the missing-value rule.

Missing means SQL NULL, and for floating-point columns also NaN. Operators turn
NaN into NULL on entry so that Spark's aggregates skip it the way a statistics
package skips missing measures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    TimestampNTZType,
)


def col(name: str) -> Column:
    """A column reference that survives dots, spaces and backticks in the name."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_floating(dtype: DataType) -> bool:
    return isinstance(dtype, (DoubleType, FloatType))


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the numeric columns, in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def text_columns(df: DataFrame) -> list[str]:
    """Names of the string columns, in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def dtype_of(df: DataFrame, name: str) -> DataType:
    return df.schema[name].dataType


def measure(df: DataFrame, name: str) -> Column:
    """The column as DOUBLE with NaN turned into NULL."""
    c = col(name).cast("double")
    return F.nanvl(c, F.lit(None).cast("double"))


def present(df: DataFrame, name: str) -> Column:
    """True where the value is neither NULL nor, for floating columns, NaN."""
    c = col(name)
    if is_floating(dtype_of(df, name)):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def missing(df: DataFrame, name: str) -> Column:
    return ~present(df, name)


def sql_type_name(dtype: DataType) -> str:
    """Spark SQL type name, with TIMESTAMP_NTZ reported as TIMESTAMP."""
    if isinstance(dtype, TimestampNTZType):
        return "TIMESTAMP"
    return dtype.simpleString().upper()


def require_columns(df: DataFrame, names: list[str], what: str, at_least: int = 1) -> None:
    """Fail before any job when the table lacks enough columns of a needed kind."""
    if len(names) < at_least:
        raise ValueError(f"need at least {at_least} {what} column(s), found {len(names)}")
