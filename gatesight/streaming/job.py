"""Base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from gatesight.schema import Schema, to_ddl
from gatesight.sources import files, scratch
from gatesight.sources.feeds import FEEDS, Feed, RawFeeds, stream_csv


class StreamingJob(ABC):
    """Reads files arriving in `inbox`, and writes its tables and checkpoint to `out_dir`.

    A backlog is processed in batches of at most `max_batch_bytes`. Jobs that depend on event
    order set it to None, because files delivered together have no ordering guarantee.
    """

    max_batch_bytes: int | None = 64 * 2**30

    def __init__(self, spark: SparkSession, inbox: str, out_dir: str):
        self.spark = spark
        self.inbox = inbox
        self.out_dir = out_dir

    @abstractmethod
    def stream(self) -> DataFrame:
        """Build the streaming DataFrame. For aggregations, each batch holds the updated rows."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. After a restart, the last batch may be retried with the same ID."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query. Trigger every `interval` (e.g. "1 minute"), or catch up and stop."""
        trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )
        return (
            self.stream()
            .writeStream.outputMode("update")
            .option("checkpointLocation", self.path("checkpoint"))
            .foreachBatch(scratch.scope()(self.write_batch))
            .trigger(**trigger)
            .start()
        )

    def path(self, name: str) -> str:
        """Return the path of one of the job's tables."""
        return files.join(self.out_dir, name)

    def arriving(self, schema: Schema) -> DataFrame:
        """Read the inbox as a stream of Parquet files."""
        return self._reader().schema(to_ddl(schema)).parquet(self.inbox)

    def arriving_feeds(
        self, multiline: bool, feeds: tuple[Feed, ...] = FEEDS
    ) -> RawFeeds:
        """Read the inbox as one CSV stream per feed; see `feeds.read_csv`."""
        return stream_csv(self._reader(), self.inbox, multiline, feeds)

    def _reader(self) -> DataStreamReader:
        options = (
            {"maxBytesPerTrigger": self.max_batch_bytes} if self.max_batch_bytes else {}
        )
        return self.spark.readStream.options(**options)
