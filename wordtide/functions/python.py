"""Python UDF wrappers for logic that built-in expressions do not support.

Values are transferred to Python in Arrow batches. Prefer built-in expressions where possible.
"""

from collections.abc import Callable, Iterable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def make_map_udf(
    func: Callable[[Any], Any], return_type: str = "string"
) -> Callable[[Column], Column]:
    """Wrap a scalar function as a null-preserving Arrow UDF for mappings, keys, predicates or rewrites."""

    def apply_udf(column: Column) -> Column:
        spark_type = DataType.fromDDL(return_type)
        arrow_type = to_arrow_type(spark_type)

        def map_batch(values: pa.Array) -> pa.Array:
            results = [
                None if value is None else func(value) for value in values.to_pylist()
            ]
            return pa.array(results, arrow_type)

        return arrow_udf(map_batch, spark_type)(column)

    return apply_udf


def make_flat_map_udf(
    func: Callable[[Any], Iterable[Any]], element_type: str = "string"
) -> Callable[[Column], Column]:
    """Wrap a function that returns or yields zero or more items per value as an array-valued UDF."""
    return make_map_udf(lambda value: list(func(value)), f"array<{element_type}>")
