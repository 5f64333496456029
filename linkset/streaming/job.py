"""Base class and shared helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from linkset.scratch import scratch_path, scratch_scope
from linkset.sources.store import Store


@dataclass(frozen=True)
class BatchUpdate:
    """The table appends and replacements produced by one micro-batch."""

    append: Mapping[str, DataFrame] = field(default_factory=dict)
    replace: Mapping[str, DataFrame] = field(default_factory=dict)


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream on ``keys``, however late duplicates arrive.

    Streaming ``dropDuplicates`` has no partial aggregation, so it shuffles every duplicate to the
    task that holds the state for its key. Deduplicating map-side first limits a hot key to one
    row per Arrow batch (10,000 rows by default). Null is treated as a regular key value.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key_cols = {str(i): batch[key] for i, key in enumerate(keys)}
            indexed = pa.table({**key_cols, "row": np.arange(len(batch))})
            first_rows = indexed.group_by([*key_cols], use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_rows["row_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(keys)
    )


class StreamJob(ABC):
    """Base class for jobs that apply each micro-batch exactly once to the tables under ``path``.

    The tables are committed atomically with the batch id. On restart, Spark replays the in-flight
    batch from its checkpoint, and the job skips it if it was already committed.
    No job uses a watermark, so results do not depend on arrival order.
    """

    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.store = Store(spark, path)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply any streaming transformations that run before :meth:`update`."""
        return stream

    @abstractmethod
    def update(self, batch: DataFrame) -> BatchUpdate:
        """Return the table changes for one prepared batch. The main table is named ``result``."""

    def merge(self, appended_df: DataFrame) -> DataFrame:
        """Merge the partial results that the batches have appended to the main table."""
        return appended_df

    def result(self) -> DataFrame:
        """Return the main table as of the last committed batch."""
        return self.merge(self.store.read("result"))

    def compact(self) -> None:
        """Compact every table into one partition. Run periodically, while the job is stopped."""
        tables = {name: self.store.read(name) for name in self.store.tables}
        if tables:
            self.store.commit(replace=tables | {"result": self.result()})

    def start(self, stream: DataFrame, **trigger_options) -> StreamingQuery:
        """Start or resume the job, passing any options to ``DataStreamWriter.trigger``."""
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.store.path}/_checkpoint")
            .foreachBatch(self._apply)
        )
        return (
            writer.trigger(**trigger_options) if trigger_options else writer
        ).start()

    def drain(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream, availableNow=True).awaitTermination()

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            # Materialize the batch so its stateful operators run once, even if it is then skipped.
            batch_dir = scratch_path(self.spark, "batch")
            batch.write.parquet(batch_dir)
            if batch_id > self.store.notes.get("batch_id", -1):
                update = self.update(
                    self.spark.read.schema(batch.schema).parquet(batch_dir)
                )
                metadata = {"batch_id": batch_id}
                self.store.commit(
                    append=update.append, replace=update.replace, notes=metadata
                )
