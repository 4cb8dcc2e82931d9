"""Pseudorandom strings derived only from a seed and a row number, so retries are deterministic."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import call_function, col, concat, lit, sha2, substring

STRING_LENGTH = 10


@dataclass(frozen=True)
class StringGenerator:
    """Generates rows of ``id``, ``line`` and ``due_second``, the second the row is scheduled for."""

    seed: int = 42
    rows_per_second: int = 10_000

    def table(self, spark: SparkSession, num_rows: int) -> DataFrame:
        """Return the first ``num_rows`` strings as a batch DataFrame."""
        return self._strings(spark.range(num_rows))

    def stream(self, spark: SparkSession) -> DataFrame:
        """Return the same sequence as an unbounded stream at ``rows_per_second``."""
        rate_df = (
            spark.readStream.format("rate")
            .option("rowsPerSecond", self.rows_per_second)
            .load()
        )
        return self._strings(rate_df.select(col("value").alias("id")))

    def _strings(self, ids_df: DataFrame) -> DataFrame:
        digest = sha2(concat(lit(f"{self.seed}:"), col("id").cast("string")), 256)
        return ids_df.select(
            "id",
            substring(digest, 1, STRING_LENGTH).alias("line"),
            call_function("div", col("id"), lit(self.rows_per_second)).alias(
                "due_second"
            ),
        )
