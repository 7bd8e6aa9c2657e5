"""Base classes for streaming jobs: a file source, an output directory and three run modes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import datetime
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lotwise.functions.timestamps import at
from lotwise.plans.joins import union_by_name
from lotwise.sources import files
from lotwise.sources.schemas import SCHEMAS
from lotwise.sources.scratch import scratch_scope
from lotwise.sources.snapshots import Snapshot
from lotwise.sources.tables import SourceError, Tables

# Kind and timestamp of the sentinel row that marks the end of the feed.
END_OF_FEED = "end of feed"
MAX_TIMESTAMP = datetime(9999, 12, 31)


def is_end_of_feed() -> Column:
    """Match the end-of-feed sentinel in :meth:`CallStreamJob.read_calls`. Unlike real calls, it has a null ``seq``."""
    return (F.col("kind") == END_OF_FEED) & F.col("seq").isNull()


@dataclass(frozen=True)
class StreamJob(ABC):
    """Streams Parquet files from ``feed`` and incrementally updates the tables under ``output``.

    Each micro-batch commits its tables atomically with its batch ID, and the Spark checkpoint is stored in the
    same directory. This gives exactly-once output, even if the job is interrupted and restarted.
    ``tables`` provides the static side of joins, such as products, and is refreshed for every batch.
    """

    tables: Tables
    feed: str
    output: str
    max_files_per_batch: int | None = None

    result_table: ClassVar[str]
    joined_tables: ClassVar[tuple[str, ...]] = ()
    output_mode: ClassVar[str] = "append"
    snapshot_type: ClassVar[type[Snapshot]] = Snapshot

    @property
    def spark(self) -> SparkSession:
        """The job's Spark session."""
        return self.tables.spark

    @abstractmethod
    def stream(self) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to :meth:`store`."""

    @abstractmethod
    def store(self, batch_df: DataFrame, snapshot: Snapshot) -> Snapshot:
        """Write one micro-batch and return the staged snapshot to commit."""

    def tidy(self, snapshot: Snapshot) -> Snapshot:
        """Compact the directories appended by earlier batches. Runs before each batch and is committed with it."""
        return snapshot.compact(self.result_table)

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start a query that polls for new files every ``interval`` until stopped."""
        return self._writer().trigger(processingTime=interval).start()

    def catch_up(self) -> None:
        """Process all currently available files, then stop."""
        self._writer().trigger(availableNow=True).start().awaitTermination()

    def finish(self) -> DataFrame:
        """Process a completed feed, flush any state still waiting for late data, and return the result."""
        self.catch_up()
        return self.result()

    def result(self) -> DataFrame:
        """Read the job's result table from the latest committed snapshot."""
        return Snapshot.latest(self.spark, self.output).read(self.result_table)

    def read_feed(self, table_name: str) -> DataFrame:
        """Stream the feed, a directory or a single file, using the declared schema of ``table_name``."""
        self._check_feed()
        reader = self.spark.readStream.schema(SCHEMAS[table_name])
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        return reader.parquet(_to_literal_glob(self.feed)).select(
            *SCHEMAS[table_name].names
        )

    def _check_feed(self) -> None:
        if not files.exists(self.spark, self.feed):
            raise SourceError(f"there is no feed at {self.feed}")

    def _writer(self) -> DataStreamWriter:
        writer = (
            self.stream()
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._commit)
        )
        return writer.option("checkpointLocation", f"{self.output}/_checkpoint")

    def _commit(self, batch_df: DataFrame, batch_id: int) -> None:
        snapshot = self.snapshot_type.latest(self.spark, self.output)
        last_committed_id = snapshot.notes.get("stream_batch", -1)
        if batch_id < last_committed_id:
            raise RuntimeError(
                f"the checkpoint in {self.output} is older than its tables"
            )
        if batch_id > last_committed_id:
            self.tables.refresh()
            with scratch_scope():
                self.store(batch_df, self.tidy(snapshot)).note(
                    stream_batch=batch_id
                ).commit()
        else:
            # A replayed batch is not written again, but must still run so that Spark commits its operator state.
            batch_df.write.format("noop").mode("append").save()


class CallStreamJob(StreamJob):
    """Base class for jobs that stream the call log. Input files must arrive in ``received_at`` order.

    Calls that arrive more than the allowed delay after their ``ts`` are dropped. The log is therefore complete
    up to the latest arrival time minus that delay, regardless of micro-batch boundaries.
    """

    def finish(self) -> DataFrame:
        """Emit the end-of-feed sentinel to flush buffered calls. Files that arrive afterwards count as late data."""
        self._check_feed()
        if self.max_files_per_batch:
            # Drain the backlog first, or the sentinel would be read in the first batch, ahead of the remaining files.
            self.catch_up()
        if not files.exists(self.spark, f"{self.output}/signals/end"):
            files.write_text_atomic(
                self.spark, f"{self.output}/signals", "end", END_OF_FEED
            )
        return super().finish()

    def read_calls(self) -> DataFrame:
        """Stream the feed's calls, followed by the end-of-feed sentinel once :meth:`finish` has written it."""
        sentinel = self.spark.readStream.text(
            _to_literal_glob(f"{self.output}/signals/end")
        ).select(
            F.col("value").alias("kind"),
            at(MAX_TIMESTAMP).alias("ts"),
            at(MAX_TIMESTAMP).alias("received_at"),
        )
        return union_by_name([self.read_feed("commands"), sentinel])


def _to_literal_glob(path: str) -> str:
    """Return a glob matching only ``path``. Without a glob, a streaming source must be an existing directory."""
    parent, separator, name = path.rstrip("/").rpartition("/")
    return parent + separator + "{" + name + "}"
