"""Micro-batches stored so that a repeated one replaces its first attempt."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from quarry.runtime import path_exists


class BatchSink:
    """Writes each micro-batch to its own ``batch_id=N`` folder under ``path``, with overwrite."""

    def __init__(self, path: str, schema: str):
        self.path, self.schema = path, schema

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        """The rows of all batches."""
        if not path_exists(spark, self.path):
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(self.path)


def run_available(stream: DataStreamWriter) -> None:
    """Process everything that is in the source now, then stop."""
    query = stream.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
