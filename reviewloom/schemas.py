"""Table schemas and the allowed values of categorical columns."""

from functools import cache

from pyspark.sql.types import StructType

# Sentiment classes. Empty or unreadable text is unclassified.
POSITIVE = "正面"
NEGATIVE = "负面"
UNCLASSIFIED = ""

# Upload and writing task statuses.
QUEUED = "queued"
PROCESSING = "processing"
COMPLETED = "completed"
FAILED = "failed"
REJECTED = "rejected"
TERMINAL_STATUSES = (COMPLETED, FAILED)

# Cached word cloud types.
GLOBAL_CLOUD = "word_cloud"
BOOK_CLOUD = "book_word_cloud"
UPLOAD_CLOUD = "upload_word_cloud"

# Review columns. `user_name` is named `user` in CSV headers.
BOOK_FIELDS = (
    "book_id",
    "book_title",
    "author",
    "cover_url",
    "publisher",
    "pub_year",
    "book_url",
)
REVIEW_FIELDS = (*BOOK_FIELDS, "comment_id", "user_name", "content", "rating")
HEADER_NAMES = (*BOOK_FIELDS, "comment_id", "user", "content", "rating")
REQUIRED_FIELDS = ("book_id", "book_title", "comment_id", "content")

_BOOK_DDL = ", ".join(f"{name} string" for name in BOOK_FIELDS)
_REVIEW_DDL = ", ".join(f"{name} string" for name in REVIEW_FIELDS)
_TAG_CLOUD_TYPE = (
    "array<struct<name:string, value:double, total_count:bigint, book_count:bigint>>"
)
_RULE_COLUMNS = "feature bigint, label string, confidence double"

# Columns after a blank line hold lineage metadata. They are null in rows written by
# other tools.
TABLE_SCHEMAS = {
    # Inputs
    "upload_files": "file_id bigint, filename string, upload_time timestamp, body binary",
    "review_rows": f"review_id bigint, upload_id string, upload_time timestamp, {_REVIEW_DDL}",
    "site_requests": """
        request_id bigint, requested_at timestamp, user_id string, route string, target string,
        keyword string, sentiment string, page string, per_page string, upload_ids array<string>,
        writing_type string, entries array<string>""",
    "comment_parses": """
        row_id bigint, words array<string>, pos array<string>,
        arcs array<struct<idx:int, head:int, rel:string>>""",
    "lexicon": "word string, pos string, weight bigint",
    "stop_lines": "raw_line string",
    "prompt_templates": "writing_type string, variant string, template string",
    # Store tables
    "books": f"""
        entry_id bigint, {_BOOK_DDL},

        upload_id string, first_review_id bigint""",
    "book_comments": """
        row_id bigint, book_id string, comment_id string, content string, summary string,
        keywords array<string>, labels array<string>, sentiment string, ingested_at timestamp,

        upload_id string, seq bigint""",
    "uploads": """
        upload_id string, filename string, size_bytes bigint, upload_time timestamp,
        last_updated timestamp, status string, queue_position int, total_records bigint,
        processed_records bigint, book_ids array<string>, error_message string,

        file_id bigint, failure string, missing_columns array<string>, remapped_ids bigint,
        new_books bigint""",
    "staged_reviews": f"upload_id string, seq bigint, {_REVIEW_DDL}",
    "cloud_snapshots": f"""
        snapshot_id bigint, kind string, scope_id string, tags {_TAG_CLOUD_TYPE}, tag_count int,
        created_at timestamp, expired_at timestamp, last_updated timestamp""",
    "generation_log": """
        log_id bigint, task_id string, user_id string, writing_type string, tags array<string>,
        tag_infos array<struct<tag:string, info:string>>, status string, content string,
        error string, created_at timestamp, updated_at timestamp""",
    # Reports
    "refused_files": "file_id bigint, filename string, failure string, error_message string",
    "invalid_searches": "keyword string",
    "request_decisions": """
        request_id bigint, user_id string, status string, reject_reason string, task_id string,
        created_at timestamp""",
    "sentiment_accuracy": "fold int, actual string, texts bigint, correct bigint, accuracy double",
    # Models. The `sentiment_weights` row without a word holds the class bias.
    "sentiment_weights": "word string, positive_count bigint, negative_count bigint, weight double",
    "segmenter_rules": _RULE_COLUMNS,
    "tagger_rules": _RULE_COLUMNS,
    "arc_rules": _RULE_COLUMNS,
    # Tables maintained by streaming queries. `revision` is the micro-batch that wrote the row.
    "upload_progress": """
        upload_id string, total_records bigint, processed_records bigint, positive bigint,
        negative bigint""",
    "book_sentiment": """
        book_id string, total bigint, positive bigint, negative bigint, last_ingested_at timestamp,
        revision bigint""",
    "task_states": """
        task_id string, user_id string, status string, updated_at timestamp, content string,
        error string, log_id bigint, revision bigint""",
    "leading_tags": "name string, total_count bigint, positive_count bigint, book_count bigint",
    "leading_book_tags": "book_id string, name string, total_count bigint",
    "leading_daily_tags": "cloud_date date, name string, total_count bigint, positive_count bigint",
}


@cache
def schema_of(table: str) -> StructType:
    """Return a table's declared schema. Schemas are never inferred, so IDs keep leading zeros."""
    return StructType.fromDDL(TABLE_SCHEMAS[table])
