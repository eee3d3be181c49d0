"""Run streaming queries that write to a store with exactly-once semantics.

Spark replays unfinished batches from the checkpoint, and the store skips named batches that it has
already committed. No job sets a watermark, so late rows are never dropped.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit
from pyspark.sql.streaming import StreamingQuery

from reviewloom.operators.ranking import first_per_key
from reviewloom.session import materialize, get_parallelism, temporary_settings
from reviewloom.sources.store import Store

Clock = Callable[[], datetime]

FOLDERS_BEFORE_COMPACTION = 32

# State grows with the number of keys, so keep it off-heap unless the session overrides this.
_STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SECONDS_BETWEEN_LOOKS = 5


class MicroBatch(NamedTuple):
    """A micro-batch's materialized rows, its batch id, and a name used for idempotent appends.

    `starts_over` marks the first batch after a source rewrite, which invalidates earlier results.
    """

    rows: DataFrame
    number: int
    name: str
    starts_over: bool


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and its batch handler, checkpointed in the store under the job name.

    Queries run in update mode, so aggregations emit new totals only for the keys a batch changed.
    Each `edition` of the source (see `follow`) has its own checkpoint.
    """

    store: Store
    name: str
    stream: DataFrame
    handle: Callable[[MicroBatch], None]
    edition: int = 0

    def start(self, **trigger) -> StreamingQuery:
        """Start the query, or resume it from its checkpoint, with the given trigger options."""
        writer = (
            self.stream.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.store.root}/_streams/{self._label}")
            .foreachBatch(self._on_batch)
        )
        spark = self.stream.sparkSession
        settings = {
            key: spark.conf.get(key, None) or value
            for key, value in _STATE_STORE.items()
        }
        # The number of state partitions is fixed on first start, so size it to the cluster.
        settings["spark.sql.shuffle.partitions"] = get_parallelism(spark)
        with temporary_settings(spark, settings):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def drain(self) -> None:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()

    @property
    def _label(self) -> str:
        return f"{self.name}.{self.edition}" if self.edition else self.name

    def _on_batch(self, rows: DataFrame, batch_id: int) -> None:
        is_reset = self.edition > 0 and batch_id == 0
        # Materialize so stateful operators run exactly once, however the handler reads the rows.
        self.handle(
            MicroBatch(
                materialize(rows), batch_id, f"{self._label}-{batch_id}", is_reset
            )
        )


def follow(
    store: Store,
    table: str,
    job_factory: Callable[[DataFrame], StreamJob],
    every: str | None = None,
) -> None:
    """Run a job on a stored table until it catches up, or indefinitely at the interval `every`.

    Running aggregates cannot retract rows, so whenever rows are updated or deleted, the job
    restarts on the table's new edition and its first batch overwrites the earlier results.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    edition = None
    while edition != store.edition(table):
        edition = store.edition(table)
        query = replace(job_factory(store.stream(table)), edition=edition).start(
            **trigger
        )
        while not query.awaitTermination(_SECONDS_BETWEEN_LOOKS):
            if edition != store.edition(table):
                query.stop()


class LiveTable(NamedTuple):
    """A merge-on-read table: batches append changes, so write cost scales with batch size only.

    `fold` reduces the appended changes to the current rows, on read and during periodic compaction.
    """

    name: str
    fold: Callable[[DataFrame], DataFrame]

    @classmethod
    def keyed(cls, name: str, *key: str) -> "LiveTable":
        """Create a table that keeps the latest row for each key."""
        return cls(name, lambda df: first_per_key(df, key, [desc("revision")]))

    def read(self, store: Store) -> DataFrame:
        """Return the table's current rows."""
        return self.fold(store.read(self.name)).drop("revision")

    def merge(self, store: Store, changes_df: DataFrame, batch: MicroBatch) -> None:
        """Apply a batch's changes idempotently."""
        versioned_df = changes_df.withColumn("revision", lit(batch.number))
        if batch.starts_over:
            store.replace(self.name, versioned_df)
            return
        if len(store.live_paths(self.name)) >= FOLDERS_BEFORE_COMPACTION:
            store.replace(self.name, self.fold(store.read(self.name)))
        store.append(self.name, versioned_df, batch.name)
