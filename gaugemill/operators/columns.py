"""Column helpers: path mappings, single evaluation of expressions and null-safe joins."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType, StructType


class ColumnMapping(NamedTuple):
    """A mapping from a dotted source ``path`` to an output column's ``name`` and ``data_type``."""

    path: str
    name: str
    data_type: DataType


def get_type_at_path(schema: StructType, path: str) -> DataType | None:
    """Return the type at a dotted path through structs and maps, or None if it does not exist."""
    current: DataType = schema
    for part in path.split("."):
        if isinstance(current, MapType):
            current = current.valueType
        elif isinstance(current, StructType) and part in current.names:
            current = current[part].dataType
        else:
            return None
    return current


def map_columns(df: DataFrame, mappings: Sequence[ColumnMapping]) -> DataFrame:
    """Select only the mapped columns. Missing paths and failed casts produce nulls."""

    def to_column(mapping: ColumnMapping) -> Column:
        source_type = get_type_at_path(df.schema, mapping.path)
        value = F.lit(None) if source_type is None else F.col(mapping.path)
        if source_type != mapping.data_type:
            return value.try_cast(mapping.data_type).alias(mapping.name)
        # Aliasing a column to its own name can prevent shuffle reuse between plan branches.
        return value if mapping.path == mapping.name else value.alias(mapping.name)

    return df.select(*map(to_column, mappings))


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, ensuring it is evaluated only once per row.

    With plain ``withColumn``, the optimizer inlines the expression into every downstream filter on
    it, so a payload would be parsed once per predicate. A generator blocks that predicate pushdown.
    """
    return df.withColumn(name, F.explode_outer(F.array(value)))


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns.

    Also use this to join rows back to their group's aggregates. A plain join would reuse the
    aggregate's partitioning, which prevents Spark from splitting a skewed key across tasks.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )
