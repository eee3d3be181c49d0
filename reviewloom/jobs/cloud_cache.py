"""Build tag clouds and manage their snapshot cache in the store."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from reviewloom.operators import clouds, snapshots
from reviewloom.operators.catalogue import book_ids
from reviewloom.operators.joins import make_id_filter, filter_by_ids, without
from reviewloom.operators.upload_clouds import build_upload_tag_clouds
from reviewloom.operators.uploads import completed, explode_book_ids
from reviewloom.schemas import BOOK_CLOUD, GLOBAL_CLOUD, UPLOAD_CLOUD
from reviewloom.session import materialize
from reviewloom.sources.store import Store

CACHE_TABLE = "cloud_snapshots"


def write_snapshots(
    store: Store, new_snapshots: DataFrame, batch: str | None = None
) -> DataFrame:
    """Assign ids to the snapshots, append them to the cache and return the appended rows."""
    with_ids = new_snapshots.withColumn(
        "snapshot_id", store.new_id(CACHE_TABLE, "snapshot_id")
    )
    return store.append(CACHE_TABLE, with_ids, batch)


def cache_global_cloud(
    store: Store, now: datetime, comments: DataFrame | None = None
) -> DataFrame:
    """Build and cache the global cloud from `comments` (default: all stored). Runs daily."""
    cloud = clouds.build_global_tag_cloud(
        store.read("book_comments") if comments is None else comments
    )
    return write_snapshots(store, snapshots.pack(cloud, GLOBAL_CLOUD, now))


def cache_sentiment_cloud(store: Store, now: datetime) -> DataFrame:
    """Build and cache a global cloud whose weights ignore how tags are distributed across books."""
    cloud = clouds.build_sentiment_tag_cloud(store.read("book_comments"))
    return write_snapshots(store, snapshots.pack(cloud, GLOBAL_CLOUD, now))


def cache_book_clouds(store: Store, now: datetime) -> DataFrame:
    """Cache the cloud of every book that has labels."""
    cloud = clouds.build_book_tag_clouds(store.read("book_comments"))
    return write_snapshots(store, snapshots.pack(cloud, BOOK_CLOUD, now))


def cache_upload_clouds(
    store: Store, now: datetime, uploads: DataFrame | None = None
) -> DataFrame:
    """Cache the cloud of every completed upload, or of the given upload records."""
    uploads = completed(store.read("uploads")) if uploads is None else uploads
    tag_counts = _count_tags(store, book_ids(explode_book_ids(uploads)))
    return write_snapshots(store, _build_upload_snapshots(uploads, tag_counts, now))


def get_or_create_global_cloud(store: Store, now: datetime) -> DataFrame:
    """Return the fresh global snapshot, building and caching it on a cache miss."""
    global_snapshots = snapshots.filter_by_kind(
        store.read(CACHE_TABLE), GLOBAL_CLOUD
    ).withColumn("scope_id", lit(""))
    cached = snapshots.fresh(global_snapshots, now)
    return cache_global_cloud(store, now) if cached.isEmpty() else cached


def get_or_create_book_clouds(
    store: Store, requested_ids: DataFrame, now: datetime
) -> DataFrame:
    """Return a snapshot for each requested book in the catalogue; `cached` is false on a miss."""
    books = book_ids(filter_by_ids(store.read("books"), "book_id", requested_ids))
    fresh_snapshots = snapshots.get_fresh_snapshots(
        store.read(CACHE_TABLE), BOOK_CLOUD, now
    )
    misses = materialize(_find_cache_misses(books, fresh_snapshots, BOOK_CLOUD))
    cloud = clouds.build_book_tag_clouds(
        make_id_filter(misses, "book_id")(store.read("book_comments"))
    )
    new_snapshots = write_snapshots(
        store, snapshots.pack(cloud, BOOK_CLOUD, now, misses)
    )
    return _union_hits_and_misses(
        fresh_snapshots, snapshots.get_scopes(books, BOOK_CLOUD), new_snapshots
    )


def serve_upload_clouds(
    store: Store, requested_ids: DataFrame, now: datetime
) -> DataFrame:
    """Return a snapshot for each requested upload that is completed; `cached` is false on a miss."""
    uploads = filter_by_ids(
        completed(store.read("uploads")), "upload_id", requested_ids
    )
    fresh_snapshots = snapshots.fresh(
        snapshots.filter_by_kind(store.read(CACHE_TABLE), UPLOAD_CLOUD), now
    )
    misses = materialize(
        _find_cache_misses(uploads, fresh_snapshots, UPLOAD_CLOUD).select(
            "upload_id", "book_ids"
        )
    )
    new_snapshots = cache_upload_clouds(store, now, misses)
    return _union_hits_and_misses(
        fresh_snapshots, snapshots.get_scopes(uploads, UPLOAD_CLOUD), new_snapshots
    )


def refresh_cloud_cache(store: Store, now: datetime) -> DataFrame:
    """Recompute missing or expired clouds in a single scan of the comments.

    Returns the fresh global snapshot and one for every book and every completed upload;
    `cached` is false for snapshots created by this run.
    """
    fresh_snapshots = snapshots.fresh(store.read(CACHE_TABLE), now)
    books = book_ids(store.read("books"))
    uploads = completed(store.read("uploads"))
    fresh_scopes = materialize(fresh_snapshots.select(*snapshots.SCOPE_COLUMNS))
    stale_books = _find_cache_misses(books, fresh_scopes, BOOK_CLOUD)
    stale_uploads = _find_cache_misses(uploads, fresh_scopes, UPLOAD_CLOUD)
    global_scope = snapshots.filter_by_kind(fresh_scopes, GLOBAL_CLOUD).filter(
        col("scope_id") == ""
    )
    is_global_stale = global_scope.isEmpty()

    required_book_ids = book_ids(
        stale_books.union(explode_book_ids(stale_uploads).select("book_id"))
    )
    tag_counts = _count_tags(store, None if is_global_stale else required_book_ids)
    book_clouds = clouds.rank_cloud_tags(
        filter_by_ids(tag_counts, "book_id", stale_books),
        clouds.BOOK_CLOUD_CONFIG,
        ["book_id"],
    )
    new_snapshots = snapshots.pack(book_clouds, BOOK_CLOUD, now, stale_books)
    new_snapshots = new_snapshots.union(
        _build_upload_snapshots(stale_uploads, tag_counts, now)
    )
    if is_global_stale:
        global_cloud = clouds.rank_cloud_tags(
            clouds.aggregate_book_tag_counts(tag_counts), clouds.GLOBAL_CLOUD_CONFIG
        )
        new_snapshots = new_snapshots.union(
            snapshots.pack(global_cloud, GLOBAL_CLOUD, now)
        )

    scopes = global_scope.union(snapshots.get_scopes(books, BOOK_CLOUD)).union(
        snapshots.get_scopes(uploads, UPLOAD_CLOUD)
    )
    return _union_hits_and_misses(
        fresh_snapshots, scopes, write_snapshots(store, new_snapshots)
    )


def compact_cloud_cache(store: Store, now: datetime) -> DataFrame:
    """Drop expired, orphaned and superseded snapshots; return each snapshot's retention action."""
    cache = store.read(CACHE_TABLE)
    actions = materialize(
        snapshots.with_retention_action(
            cache, store.read("books"), store.read("uploads"), now
        )
    )
    store.replace(
        CACHE_TABLE,
        filter_by_ids(cache, "snapshot_id", actions.filter(col("action") == "kept")),
    )
    return actions


def _count_tags(store: Store, books: DataFrame | None) -> DataFrame:
    comments = store.read("book_comments")
    if books is not None:
        comments = make_id_filter(books, "book_id")(comments)
    return materialize(clouds.count_tags_by_book(comments))


def _build_upload_snapshots(
    uploads: DataFrame, book_tag_counts: DataFrame, now: datetime
) -> DataFrame:
    return snapshots.pack(
        build_upload_tag_clouds(uploads, book_tag_counts), UPLOAD_CLOUD, now, uploads
    )


def _find_cache_misses(
    entities: DataFrame, fresh_snapshots: DataFrame, kind: str
) -> DataFrame:
    """Return the books or uploads that have no match in `fresh_snapshots`."""
    key = snapshots.SCOPE_KEY_BY_KIND[kind]
    return without(
        entities,
        key,
        snapshots.filter_by_kind(fresh_snapshots, kind).select(
            col("scope_id").alias(key)
        ),
    )


def _union_hits_and_misses(
    fresh_snapshots: DataFrame, scopes: DataFrame, new_snapshots: DataFrame
) -> DataFrame:
    hits = fresh_snapshots.join(
        scopes, snapshots.SCOPE_COLUMNS, "left_semi"
    ).withColumn("cached", lit(True))
    return hits.unionByName(new_snapshots.withColumn("cached", lit(False)))
