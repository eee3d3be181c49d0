"""Queries that build tag clouds and manage the cloud cache."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from reviewloom.functions.arrays import size_or_zero
from reviewloom.jobs import cloud_cache
from reviewloom.operators import catalogue, clouds, snapshots
from reviewloom.operators.joins import broadcast_if_small, without
from reviewloom.operators.requests import get_target_ids
from reviewloom.operators.uploads import get_books_to_delete
from reviewloom.plans.settings import AS_OF, RECOMMENDATION_SEED, SHOWCASE_SEED
from reviewloom.sources.store import Store
from reviewloom.sources.tables import read_table, read_tables

RANKED = ("name", "tag_rank", "value")
COUNTS = ("total_count", "book_count")


def _select_ranked_tags(snapshots_df: DataFrame, scope: str = "scope_id") -> DataFrame:
    tags = snapshots.explode_stored_tags(snapshots_df, col("scope_id").alias(scope))
    return tags.withColumnRenamed("position", "tag_rank")


def _select_served_tags(clouds_df: DataFrame, scope: str) -> DataFrame:
    tags = snapshots.explode_served_tags(
        clouds_df, col("scope_id").alias(scope), "cached"
    )
    return tags.select(scope, "position", "name", "value", "cached")


def global_tag_cloud(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Cache and return the top 200 labels, weighted by total, positive and book counts."""
    snapshots_df = cloud_cache.cache_global_cloud(Store.scratch(spark, data_dir), now)
    return _select_ranked_tags(snapshots_df).select(*RANKED, *COUNTS)


def sentiment_tag_cloud(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Cache and return the top 200 labels, weighted by total and positive counts."""
    snapshots_df = cloud_cache.cache_sentiment_cloud(
        Store.scratch(spark, data_dir), now
    )
    return _select_ranked_tags(snapshots_df).select(*RANKED)


def book_tag_clouds(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Cache and return the 50 most frequent labels per book, with their counts."""
    snapshots_df = cloud_cache.cache_book_clouds(Store.scratch(spark, data_dir), now)
    return _select_ranked_tags(snapshots_df, "book_id").select("book_id", *RANKED)


def upload_tag_clouds(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Cache and return the top 100 labels across the books of each completed upload."""
    snapshots_df = cloud_cache.cache_upload_clouds(Store.scratch(spark, data_dir), now)
    return _select_ranked_tags(snapshots_df, "upload_id").select("upload_id", *RANKED)


def tag_cloud_after_deletes(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Cache and return the global cloud, excluding comments the requested deletes cascade to."""
    store = Store.scratch(spark, data_dir)
    upload_ids = get_target_ids(
        store.read("site_requests"), "delete_upload", "upload_id"
    )
    books_to_delete = broadcast_if_small(
        get_books_to_delete(store.read("uploads"), upload_ids).select("book_id")
    )
    remaining_comments = without(
        store.read("book_comments"), "book_id", books_to_delete
    )
    snapshots_df = cloud_cache.cache_global_cloud(store, now, remaining_comments)
    return _select_ranked_tags(snapshots_df).select(*RANKED, *COUNTS)


def keyword_cloud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent keywords, scaled to font sizes from 12 to 60."""
    return clouds.keyword_cloud(read_table(spark, data_dir, "book_comments")).select(
        *RANKED
    )


def book_tag_clouds_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most frequent labels per book, scaled to font sizes from 12 to 60."""
    comments = read_table(spark, data_dir, "book_comments")
    cloud = clouds.build_book_tag_clouds(comments, clouds.SCALED_BOOK_CLOUD_STYLE)
    return cloud.select("book_id", "name", "value")


def author_tag_clouds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 labels by weight across each author's books."""
    cloud = clouds.author_tag_clouds(
        *read_tables(spark, data_dir, "books", "book_comments")
    )
    return cloud.select("author", *RANKED, *COUNTS)


def tag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total, positive and distinct book counts for each label."""
    stats = clouds.compute_tag_stats(read_table(spark, data_dir, "book_comments"))
    return stats.withColumnRenamed("name", "tag")


def recommended_tags(
    spark: SparkSession, data_dir: str, seed: int = RECOMMENDATION_SEED
) -> DataFrame:
    """Recommend ten tags to write about, from the comments on five randomly sampled books."""
    tags = clouds.recommended_tags(
        *read_tables(spark, data_dir, "books", "book_comments"), seed
    )
    return tags.select("name", "tag_rank", col("total_count").alias("occurrences"))


def refresh_cloud_cache(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Recompute missing and expired clouds, and report each scope as reused or recomputed."""
    return cloud_cache.refresh_cloud_cache(Store.scratch(spark, data_dir), now).select(
        "kind",
        "scope_id",
        when(col("cached"), "reused").otherwise("recomputed").alias("action"),
        size_or_zero("tags").alias("tag_count"),
        "created_at",
        "expired_at",
    )


def serve_book_clouds(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return each requested book's cloud from the read-through cache."""
    store = Store.scratch(spark, data_dir)
    book_ids = get_target_ids(store.read("site_requests"), "book_detail", "book_id")
    return _select_served_tags(
        cloud_cache.get_or_create_book_clouds(store, book_ids, now), "book_id"
    )


def serve_upload_clouds(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return each requested upload's cloud from the read-through cache."""
    store = Store.scratch(spark, data_dir)
    upload_ids = get_target_ids(
        store.read("site_requests"), "upload_details", "upload_id"
    )
    return _select_served_tags(
        cloud_cache.serve_upload_clouds(store, upload_ids, now), "upload_id"
    )


def home_page(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF, seed: int = SHOWCASE_SEED
) -> DataFrame:
    """Return eight sampled books and the global cloud (via the cache) for the home page."""
    store = Store.scratch(spark, data_dir)
    books = catalogue.sample_books(store.read("books"), seed).select(
        lit("book").alias("section"), "position", col("book_id").alias("name")
    )
    tags = snapshots.explode_served_tags(
        cloud_cache.get_or_create_global_cloud(store, now)
    ).select(lit("tag").alias("section"), "position", "name", "value")
    return books.unionByName(tags, allowMissingColumns=True)


def fresh_snapshots(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the tags of the latest unexpired snapshot for each scope."""
    fresh_df = snapshots.fresh(read_table(spark, data_dir, "cloud_snapshots"), now)
    tags = snapshots.explode_stored_tags(fresh_df, "kind", "scope_id", "snapshot_id")
    return tags.select("kind", "scope_id", "position", "snapshot_id", "name", "value")


def compact_cloud_cache(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Evict expired, orphaned and superseded snapshots, and report each snapshot's outcome."""
    return cloud_cache.compact_cloud_cache(Store.scratch(spark, data_dir), now)


def book_cloud_drift(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Count the tags each cached book cloud shares with the book's current cloud."""
    tables = read_tables(spark, data_dir, "cloud_snapshots", "book_comments")
    return snapshots.book_cloud_drift(*tables, now)
