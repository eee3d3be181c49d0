"""Tag clouds and sentiment counts, updated incrementally from the stream of stored comments.

The state store holds running counts for every tag. Counts never decrease, so a tag can only enter
a cloud in a batch that updates it. Each batch therefore writes only the top k of its updated tags,
and the top k across all stored rows is the exact cloud.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from reviewloom.functions.formatting import to_utc_date
from reviewloom.jobs.cloud_cache import write_snapshots
from reviewloom.operators import clouds, snapshots
from reviewloom.operators.catalogue import book_ids
from reviewloom.operators.clouds import (
    BOOK_CLOUD_CONFIG,
    GLOBAL_CLOUD_CONFIG,
    SENTIMENT_CLOUD_CONFIG,
    CloudConfig,
)
from reviewloom.operators.comments import SENTIMENT_COUNT_COLUMNS, sentiment_count_exprs
from reviewloom.operators.joins import broadcast_if_small, filter_by_ids
from reviewloom.operators.ranking import top_k
from reviewloom.schemas import BOOK_CLOUD, GLOBAL_CLOUD, POSITIVE
from reviewloom.sources.store import Store
from reviewloom.streaming.runner import MicroBatch, Clock, LiveTable, StreamJob


class LiveTagCloud:
    """The incrementally maintained top-k tags for one type of cloud."""

    def __init__(self, table: str, style: CloudConfig, by: Sequence[str] = ()):
        self._style, self._by = style, by
        self._table = LiveTable(table, self._fold)

    def read(self, store: Store, scopes_df: DataFrame | None = None) -> DataFrame:
        """Return the current clouds, optionally filtered to the given scopes."""
        df = store.read(self._table.name)
        return self._fold(
            df if scopes_df is None else filter_by_ids(df, self._by[0], scopes_df)
        )

    def merge(self, store: Store, batch: MicroBatch) -> None:
        """Merge the new totals of the batch's top-k updated tags into the table."""
        top_tags_df = top_k(batch.rows, self._style.order(), self._style.size, self._by)
        self._table.merge(store, top_tags_df, batch)

    def _fold(self, df: DataFrame) -> DataFrame:
        max_exprs = [
            F.max(count_col).alias(count_col) for count_col in self._style.weights
        ]
        if self._by:
            df = df.repartition(
                *self._by
            )  # each scope has few rows, so one shuffle is enough
        counts_df = df.groupBy(*self._by, "name").agg(*max_exprs)
        return clouds.rank_cloud_tags(counts_df, self._style, self._by)


GLOBAL = LiveTagCloud("leading_tags", GLOBAL_CLOUD_CONFIG)
PER_BOOK = LiveTagCloud("leading_book_tags", BOOK_CLOUD_CONFIG, ["book_id"])
DAILY_CLOUD = LiveTagCloud("leading_daily_tags", SENTIMENT_CLOUD_CONFIG, ["cloud_date"])
BOOK_SENTIMENT = LiveTable.keyed("book_sentiment", "book_id")


def global_cloud_job(store: Store, comments: DataFrame, clock: Clock) -> StreamJob:
    """Build a job that updates `GLOBAL` and publishes it to the cloud cache after every batch."""

    def publish_batch(batch: MicroBatch) -> None:
        GLOBAL.merge(store, batch)
        snapshot_df = snapshots.pack(GLOBAL.read(store), GLOBAL_CLOUD, clock())
        write_snapshots(store, snapshot_df, batch.name)

    return StreamJob(store, "global_cloud", _running_tag_stats(comments), publish_batch)


def book_clouds_job(store: Store, comments: DataFrame, clock: Clock) -> StreamJob:
    """Build a job that updates `PER_BOOK` and publishes the clouds of the books in each batch."""

    def publish_batch(batch: MicroBatch) -> None:
        PER_BOOK.merge(store, batch)
        updated_df = PER_BOOK.read(store, broadcast_if_small(book_ids(batch.rows)))
        write_snapshots(
            store, snapshots.pack(updated_df, BOOK_CLOUD, clock()), batch.name
        )

    return StreamJob(
        store, "book_clouds", clouds.count_tags_by_book(comments), publish_batch
    )


def daily_clouds_job(store: Store, comments: DataFrame) -> StreamJob:
    """Build a job that updates `DAILY_CLOUD`. Late comments count toward their own UTC date."""
    dated_df = comments.withColumn("cloud_date", to_utc_date("ingested_at"))
    counts_df = clouds.tag_counts(dated_df, ["cloud_date"])
    return StreamJob(
        store, "daily_clouds", counts_df, lambda batch: DAILY_CLOUD.merge(store, batch)
    )


def book_sentiment_job(store: Store, comments: DataFrame) -> StreamJob:
    """Build a job that updates sentiment counts for all books, even those not yet catalogued."""
    counts_df = comments.groupBy("book_id").agg(
        *sentiment_count_exprs(), F.max("ingested_at").alias("last_ingested_at")
    )

    def merge_batch(batch: MicroBatch) -> None:
        BOOK_SENTIMENT.merge(store, batch.rows, batch)

    return StreamJob(store, "book_sentiment", counts_df, merge_batch)


def read_book_sentiment(store: Store) -> DataFrame:
    """Return the current sentiment counts for every catalogued book, defaulting to zero."""
    counts_df = book_ids(store.read("books")).join(
        BOOK_SENTIMENT.read(store), "book_id", "left"
    )
    return counts_df.fillna(0, SENTIMENT_COUNT_COLUMNS)


def _running_tag_stats(comments: DataFrame) -> DataFrame:
    """Compute the streaming equivalent of `compute_tag_stats`.

    Streams do not support distinct counts, so books are counted by deduplicating (tag, book) pairs.
    """
    mentions_df = clouds.mentions(comments)
    distinct_pairs_df = mentions_df.select("name", "book_id").dropDuplicates()
    new_books_df = distinct_pairs_df.select("name", lit(True).alias("new_book"))
    events_df = mentions_df.select("name", "sentiment").unionByName(
        new_books_df, allowMissingColumns=True
    )
    return events_df.groupBy("name").agg(
        count_if(col("new_book").isNull()).alias("total_count"),
        count_if(col("sentiment") == POSITIVE).alias("positive_count"),
        count("new_book").alias("book_count"),
    )
