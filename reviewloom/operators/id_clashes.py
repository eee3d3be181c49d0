"""Resolve id conflicts between incoming books and the catalogue.

If an id already belongs to a different title, a `9` is appended. Resolution runs on *claims* (one
row per upload and book id) rather than on individual reviews. An id can only collide with ids that
share its base id (`stem`, the id without trailing nines), so each such group (`family`) is resolved
independently in a single row. A group has at most one id per length, so its number of ids is
bounded by the length of its longest id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_except,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    inline,
    least,
    length,
    lit,
    min_by,
    repeat,
    rtrim,
    sequence,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from reviewloom.functions.arrays import bind_once, or_empty
from reviewloom.operators.catalogue import deduplicate_books
from reviewloom.operators.joins import broadcast_if_small, filter_by_ids, skew_join
from reviewloom.operators.ranking import first_per_key, top_k
from reviewloom.operators.reviews import is_valid
from reviewloom.schemas import BOOK_FIELDS

COLLISION_SUFFIX = "9"

_CLAIM_SCHEMA = "struct<upload_id:string, seq:bigint, book_title:string>"
_RESOLUTION_SCHEMA = (
    f"struct<book_id:string, holder:{_CLAIM_SCHEMA}, next_holder:{_CLAIM_SCHEMA}>"
)


def build_book_id_claims(reviews: DataFrame) -> DataFrame:
    """Aggregate reviews into one claim per upload and book id.

    Each claim has its first row's `seq` and book fields, plus `raw_rows` and `valid_rows` counts.
    Rows with a null id also form a claim, so an upload's claims sum to its total row count.
    """
    first_row = min_by(struct("seq", *BOOK_FIELDS[1:]), "seq")
    return (
        reviews.groupBy("upload_id", "book_id")
        .agg(
            first_row.alias("first_row"),
            count("*").alias("raw_rows"),
            count_if(is_valid()).alias("valid_rows"),
        )
        .select("upload_id", "book_id", "first_row.*", "raw_rows", "valid_rows")
    )


def remap_conflicting_ids(claims: DataFrame, books: DataFrame) -> DataFrame:
    """Check each claim against the catalogue only, adding `remapped` and `final_id`."""
    flagged = _with_conflict_flag(claims, books, "book_id", "remapped")
    return flagged.withColumn("final_id", _final_id_expr())


def flag_remaining_conflicts(remapped: DataFrame, books: DataFrame) -> DataFrame:
    """Add `still_conflicts`: whether a claim's final id is held under another title too."""
    return _with_conflict_flag(remapped, books, "final_id", "still_conflicts")


def resolve_ids_in_upload_order(claims: DataFrame, books: DataFrame) -> DataFrame:
    """Resolve claims as if their uploads were loaded sequentially in `upload_id` order.

    Adds `remapped`, `final_id` and `new_book`, which is true if the claim's upload is the one that
    adds that id to the catalogue. Books record which upload added them, so resolution is idempotent
    even if an interrupted run has already written them.
    """
    related_books = filter_by_ids(
        books.select("*", _base_id_expr()),
        "stem",
        claims.select(_base_id_expr()).distinct(),
    )
    holders = _resolve_id_owners(_select_candidate_claims(claims), related_books)

    def is_same_upload(holder: str) -> Column:
        return col(holder)["upload_id"].eqNullSafe(col("upload_id"))

    remapped = _has_title_conflict(col("holder")) & ~is_same_upload("holder")
    new_book = when(col("remapped"), is_same_upload("next_holder")).otherwise(
        is_same_upload("holder")
    )
    return (
        skew_join(claims, holders, "book_id", "left")
        .withColumn("remapped", remapped)
        .withColumns({"final_id": _final_id_expr(), "new_book": new_book})
        .drop("holder", "next_holder")
    )


def resolve_suffix_chains(claims: DataFrame, books: DataFrame) -> DataFrame:
    """Append suffixes to each claimed id until it is unused or catalogued under the claim's title.

    Adds `final_id`, the number of `suffixes` appended and whether that id is `catalogued`.
    """
    id_length = length("book_id")
    id_groups = (
        deduplicate_books(books)
        .groupBy(_base_id_expr())
        .agg(
            collect_list(struct(id_length.alias("length"), "book_title")).alias(
                "family"
            )
        )
    )

    def min_available_length(taken_lengths: Column) -> Column:
        return array_min(
            array_except(
                sequence(id_length, id_length + size(taken_lengths)), taken_lengths
            )
        )

    id_group = or_empty("family")
    suffix_count = (
        bind_once(
            F.filter(id_group, _has_title_conflict)["length"], min_available_length
        )
        - id_length
    )
    claims_with_id = claims.filter(col("book_id").isNotNull()).select(
        "*", _base_id_expr()
    )
    resolved = skew_join(claims_with_id, id_groups, "stem", "left").withColumn(
        "suffixes", suffix_count
    )
    return resolved.select(
        *claims.columns,
        concat("book_id", repeat(lit(COLLISION_SUFFIX), col("suffixes"))).alias(
            "final_id"
        ),
        "suffixes",
        array_contains(id_group["length"], id_length + col("suffixes")).alias(
            "catalogued"
        ),
    )


def with_final_ids(
    reviews: DataFrame, resolved_claims: DataFrame, *flags: str
) -> DataFrame:
    """Replace each review's `book_id` with its resolved id and add `flags` from remapped claims."""
    id_mapping = resolved_claims.filter("remapped").select(
        "upload_id", "book_id", "final_id", *flags
    )
    joined = skew_join(
        reviews, broadcast_if_small(id_mapping), ["upload_id", "book_id"], "left"
    )
    columns = {"book_id": coalesce("final_id", "book_id")}
    columns |= {flag: coalesce(flag, lit(False)) for flag in flags}
    return joined.withColumns(columns).drop("final_id")


def new_books(resolved_claims: DataFrame) -> DataFrame:
    """Return the catalogue rows to insert, by final id, for claims resolved in upload order."""
    first_claims = first_per_key(
        resolved_claims.filter("new_book"), ["final_id"], ["seq"]
    )
    return first_claims.withColumn("book_id", col("final_id")).select(
        *BOOK_FIELDS, "upload_id"
    )


def compute_upload_totals(resolved_claims: DataFrame) -> DataFrame:
    """Return each upload's total and valid row counts, sorted final ids, and remapped and new id counts."""
    is_new = col("new_book") if "new_book" in resolved_claims.columns else lit(False)
    return resolved_claims.groupBy("upload_id").agg(
        F.sum("raw_rows").alias("total_records"),
        F.sum("valid_rows").alias("processed_records"),
        sort_array(collect_set("final_id")).alias("book_ids"),
        count_if("remapped").alias("remapped_ids"),
        count_distinct(when(is_new, col("final_id"))).alias("new_books"),
    )


def _base_id_expr() -> Column:
    return rtrim("book_id", lit(COLLISION_SUFFIX)).alias("stem")


def _final_id_expr() -> Column:
    return concat("book_id", when(col("remapped"), COLLISION_SUFFIX).otherwise(""))


def _has_title_conflict(holder: Column) -> Column:
    return holder.isNotNull() & ~holder["book_title"].eqNullSafe(col("book_title"))


def _with_conflict_flag(
    claims: DataFrame, books: DataFrame, id_column: str, flag: str
) -> DataFrame:
    holders = deduplicate_books(books).select(
        col("book_id").alias(id_column), struct("book_title").alias("holder")
    )
    joined = skew_join(claims, holders, id_column, "left")
    return joined.withColumn(flag, _has_title_conflict(col("holder"))).drop("holder")


def _select_candidate_claims(claims: DataFrame) -> DataFrame:
    """Prune to at most four claims per id, keeping every claim that can affect id ownership.

    Only an id's first claim can own it, and only its first conflicting claim can own the suffixed
    id. Whatever the owner's title, the first conflicting claim is the first claim, the second, or
    the next one whose title differs from the second's. All three are among the first four claims
    left after keeping the first two per title.
    """
    claims_with_id = claims.select("book_id", "upload_id", "seq", "book_title").dropna(
        subset="book_id"
    )
    top_per_title = top_k(claims_with_id, ["upload_id"], 2, ["book_id", "book_title"])
    return top_k(top_per_title, ["upload_id"], 4, ["book_id"])


def _resolve_id_owners(candidate_claims: DataFrame, books: DataFrame) -> DataFrame:
    """Return the final owner of each id (`holder`) and of that id plus one suffix (`next_holder`)."""
    incoming = candidate_claims.select(
        "book_id", struct("upload_id", "seq", "book_title").alias("claim"), lit(False)
    )
    source_upload_id = "upload_id" if "upload_id" in books.columns else lit(None)
    existing = deduplicate_books(books).select(
        "book_id",
        struct(source_upload_id, lit(None), "book_title").cast(_CLAIM_SCHEMA),
        lit(True),
    )
    id_groups = (
        incoming.union(existing)
        .toDF("book_id", "claim", "stored")
        .groupBy(_base_id_expr())
        .agg(collect_list(struct("book_id", "claim", "stored")).alias("family"))
    )

    def get_claims(book_id: Column, is_stored: bool) -> Column:
        matches = F.filter(
            "family",
            lambda entry: (entry["book_id"] == book_id)
            & (entry["stored"] == is_stored),
        )
        return matches["claim"]

    def get_holder(book_id: Column, remapped_claim: Column) -> Column:
        earliest_claim = least(array_min(get_claims(book_id, False)), remapped_claim)
        return coalesce(array_min(get_claims(book_id, True)), earliest_claim)

    def resolve_next_id(acc: Column, book_id: Column) -> Column:
        previous = try_element_at(acc, lit(-1))
        extends_previous = concat(previous["book_id"], lit(COLLISION_SUFFIX)) == book_id

        def build_resolution(holder: Column) -> Column:
            conflicting_claims = F.filter(
                get_claims(book_id, False),
                lambda claim: ~claim["upload_id"].eqNullSafe(holder["upload_id"])
                & ~claim["book_title"].eqNullSafe(holder["book_title"]),
            )
            next_holder = get_holder(
                concat(book_id, lit(COLLISION_SUFFIX)), array_min(conflicting_claims)
            )
            return struct(book_id, holder, next_holder).cast(_RESOLUTION_SCHEMA)

        holder = get_holder(book_id, when(extends_previous, previous["next_holder"]))
        return concat(acc, array(bind_once(holder, build_resolution)))

    ids_by_length = sort_array(array_distinct(col("family.book_id")))
    initial_acc = array().cast(f"array<{_RESOLUTION_SCHEMA}>")
    return id_groups.select(
        inline(aggregate(ids_by_length, initial_acc, resolve_next_id))
    )
