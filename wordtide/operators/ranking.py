"""Select the top N rows per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based rank in ``place``.

    Spark applies the limit in each task before the shuffle, so large groups do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_rows = df.withColumn("place", row_number).filter(col("place") <= n)
    return top_rows.withColumn("place", col("place").cast("long"))
