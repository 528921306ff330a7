"""Base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType


class StreamJob(ABC):
    """A streaming job that maintains its tables and checkpoint under ``path``.

    On restart, Spark replays the unfinished micro-batch. Every ``apply`` implementation is idempotent, even after a
    partially applied batch, which gives exactly-once results.
    """

    input_schema: StructType
    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame) -> None:
        """Update the tables with one micro-batch."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's output committed so far."""

    def landed_files(
        self, input_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream Parquet files recursively from ``input_dir`` using the job's input schema."""
        return (
            self._reader(files_per_batch)
            .schema(self.input_schema)
            .parquet(input_dir, recursiveFileLookup=True)
        )

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as ``"5 minutes"``, or ``availableNow`` if omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.path}/progress/{type(self).__name__}")
            .foreachBatch(lambda batch_df, _: self.apply(batch_df))
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(stream_df).awaitTermination()
        return self.read()

    def _reader(self, files_per_batch: int | None) -> DataStreamReader:
        reader = self.spark.readStream
        return (
            reader.option("maxFilesPerTrigger", files_per_batch)
            if files_per_batch
            else reader
        )
