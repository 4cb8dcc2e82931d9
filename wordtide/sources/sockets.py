"""Socket source for lines of text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, uuid


def read_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream ``line`` rows from a TCP connection, each with a random ``line_id``.

    Sockets are not replayable, so in-flight lines are lost if the application crashes.
    Publish them to a topic first if that matters.
    """
    socket_df = spark.readStream.format("socket").options(host=host, port=port).load()
    return socket_df.select(uuid().alias("line_id"), col("value").alias("line"))
