"""Cached tag clouds. A snapshot holds one scope's ranked tags and is valid until it expires."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    col,
    collect_list,
    desc,
    greatest,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from reviewloom.functions.arrays import collect_in_order, or_empty
from reviewloom.functions.formatting import timestamp_literal
from reviewloom.operators.catalogue import book_ids
from reviewloom.operators.clouds import build_book_tag_clouds
from reviewloom.operators.joins import (
    broadcast_if_small,
    filter_by_ids,
    with_exists_flag,
)
from reviewloom.operators.ranking import first_per_key
from reviewloom.schemas import BOOK_CLOUD, GLOBAL_CLOUD, UPLOAD_CLOUD

SCOPE_COLUMNS = ["kind", "scope_id"]
SCOPE_KEY_BY_KIND = {BOOK_CLOUD: "book_id", UPLOAD_CLOUD: "upload_id"}

# How long each kind of tag cloud stays valid.
TTL_BY_KIND = {
    GLOBAL_CLOUD: timedelta(hours=24),
    BOOK_CLOUD: timedelta(days=7),
    UPLOAD_CLOUD: timedelta(hours=24),
}


def get_scopes(df: DataFrame, kind: str) -> DataFrame:
    """Return the `(kind, scope_id)` of each book or upload in `df`."""
    return df.select(
        lit(kind).alias("kind"), col(SCOPE_KEY_BY_KIND[kind]).alias("scope_id")
    )


def filter_by_kind(snapshots: DataFrame, kind: str) -> DataFrame:
    """Keep the snapshots of the given kind."""
    return snapshots.filter(col("kind") == kind)


def pack(
    cloud: DataFrame, kind: str, now: datetime, scopes: DataFrame | None = None
) -> DataFrame:
    """Aggregate ranked tags into one snapshot per scope.

    The global scope and each book or upload in `scopes` get a snapshot even if they have no tags,
    so that empty tag clouds are cached instead of recomputed.
    """
    count_cols = [
        (
            col(count_col)
            if kind == GLOBAL_CLOUD and count_col in cloud.columns
            else lit(None).cast("long").alias(count_col)
        )
        for count_col in ("total_count", "book_count")
    ]
    keys = [] if kind == GLOBAL_CLOUD else [SCOPE_KEY_BY_KIND[kind]]
    tags = collect_in_order(struct("name", "value", *count_cols), "tag_rank")
    tags_by_scope = cloud.groupBy(*keys).agg(tags.alias("tags"))
    if scopes is not None:
        tags_by_scope = scopes.select(*keys).join(tags_by_scope, keys, "left")
    return tags_by_scope.select(
        lit(kind).alias("kind"),
        (col(keys[0]) if keys else lit("")).alias("scope_id"),
        or_empty("tags").alias("tags"),
        size(or_empty("tags")).alias("tag_count"),
        timestamp_literal(now).alias("created_at"),
        timestamp_literal(now + TTL_BY_KIND[kind]).alias("expired_at"),
        timestamp_literal(now).alias("last_updated"),
    )


def newest(snapshots: DataFrame) -> DataFrame:
    """Return the latest snapshot for each scope."""
    return first_per_key(
        snapshots, SCOPE_COLUMNS, [desc("created_at"), desc("snapshot_id")]
    )


def fresh(snapshots: DataFrame, now: datetime) -> DataFrame:
    """Return the latest snapshot for each scope among those expiring strictly after `now`."""
    return newest(snapshots.filter(col("expired_at") > timestamp_literal(now)))


def get_fresh_snapshots(snapshots: DataFrame, kind: str, now: datetime) -> DataFrame:
    """Return the latest snapshot for each scope of `kind`, if created within that kind's TTL."""
    is_within_ttl = col("created_at") > timestamp_literal(now - TTL_BY_KIND[kind])
    return newest(filter_by_kind(snapshots, kind).filter(is_within_ttl))


def _is_valid_tag(tag: Column) -> Column:
    return tag["name"].isNotNull() & tag["value"].isNotNull()


def _explode_tags(
    snapshots: DataFrame, tags: Column, fields: tuple[Column | str, ...]
) -> DataFrame:
    exploded = snapshots.select(*fields, posexplode(tags).alias("index", "tag"))
    return exploded.filter(_is_valid_tag(col("tag"))).select(
        *exploded.columns[:-2], (col("index") + 1).alias("position"), "tag.*"
    )


def explode_stored_tags(snapshots: DataFrame, *fields: Column | str) -> DataFrame:
    """Explode the tags that have a name and a value, with their `position` in the stored array."""
    return _explode_tags(snapshots, col("tags"), fields)


def explode_served_tags(snapshots: DataFrame, *fields: Column | str) -> DataFrame:
    """Explode the tags that have a name and a value, renumbering `position` without gaps."""
    return _explode_tags(snapshots, F.filter("tags", _is_valid_tag), fields)


def get_served_tag_lists(snapshots: DataFrame, key: str) -> DataFrame:
    """Return `(key, tags, tag_values)` per scope, skipping tags with a null name or value."""
    valid_tags = F.filter(or_empty("tags"), _is_valid_tag)
    tag_lists = snapshots.select("scope_id", valid_tags["name"], valid_tags["value"])
    return tag_lists.toDF(key, "tags", "tag_values")


def with_retention_action(
    snapshots: DataFrame, books: DataFrame, uploads: DataFrame, now: datetime
) -> DataFrame:
    """Assign each snapshot the first matching `action`: expired, orphaned, superseded or kept."""
    known_scopes = get_scopes(book_ids(books), BOOK_CLOUD).union(
        get_scopes(uploads, UPLOAD_CLOUD)
    )
    flagged = with_exists_flag(
        snapshots, fresh(snapshots, now).select("snapshot_id"), "is_newest"
    )
    action = (
        when(col("expired_at") <= timestamp_literal(now), "expired")
        .when(col("kind").isin(*SCOPE_KEY_BY_KIND) & ~col("is_known"), "orphaned")
        .when(~col("is_newest"), "superseded")
        .otherwise("kept")
    )
    return with_exists_flag(flagged, known_scopes, "is_known").select(
        "snapshot_id", *SCOPE_COLUMNS, action.alias("action")
    )


def book_cloud_drift(
    snapshots: DataFrame, comments: DataFrame, now: datetime
) -> DataFrame:
    """Compare the tag names in each book's latest unexpired snapshot with recomputed ones."""
    cached = fresh(filter_by_kind(snapshots, BOOK_CLOUD), now).select(
        col("scope_id").alias("book_id"),
        array_distinct(F.filter("tags", _is_valid_tag)["name"]).alias("cached"),
    )
    current = (
        build_book_tag_clouds(
            filter_by_ids(
                comments, "book_id", broadcast_if_small(cached.select("book_id"))
            )
        )
        .groupBy("book_id")
        .agg(collect_list("name").alias("current"))
    )
    cached_names = or_empty("cached")
    current_names = or_empty("current")
    tag_counts = cached.join(current, "book_id", "left").select(
        "book_id",
        size(cached_names).alias("cached_tags"),
        size(current_names).alias("current_tags"),
        size(array_intersect(cached_names, current_names)).alias("shared_tags"),
    )
    return tag_counts.withColumn(
        "drifted", col("shared_tags") < greatest("cached_tags", "current_tags")
    )
