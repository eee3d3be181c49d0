"""DuckDB reference SQL for the streaming query results after all input is processed."""

from reviewloom.plans.clouds_sql import GLOBAL_TAG_CLOUD
from reviewloom.plans.shared_sql import (
    BOOK_TAGS_CTE,
    CATALOGUE_CTE,
    SELECTED_TAGS_CTE,
    CURRENT_TASKS_CTE,
    TAG_MENTIONS_CTE,
    NEW_TASK_ID_EXPR,
    SCORED_REVIEWS_CTE,
    VALID_REVIEW_PREDICATE,
    scaled_cloud_sql,
)

_BOOK_COLUMNS = "book_id, book_title, author, cover_url, publisher, pub_year, book_url"
_UTC_DATE_EXPR = "make_timestamp(epoch_us(ingested_at))::DATE"

STREAM_ENRICH_REVIEWS = f"""
WITH RECURSIVE {SCORED_REVIEWS_CTE}
SELECT upload_id, count(*) AS total_records, count(*) FILTER {VALID_REVIEW_PREDICATE} AS processed_records,
    count(*) FILTER ({VALID_REVIEW_PREDICATE} AND sentiment = '正面') AS positive,
    count(*) FILTER ({VALID_REVIEW_PREDICATE} AND sentiment = '负面') AS negative
FROM scored GROUP BY upload_id
"""

STREAM_CATALOGUE_UPSERT = f"""
WITH {CATALOGUE_CTE}
SELECT {_BOOK_COLUMNS}, NULL::BIGINT AS first_review_id FROM catalogue
UNION ALL
SELECT {_BOOK_COLUMNS}, review_id FROM review_rows ANTI JOIN books USING (book_id)
WHERE book_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY review_id) = 1
"""

STREAM_GLOBAL_TAG_CLOUD = GLOBAL_TAG_CLOUD

STREAM_BOOK_TAG_CLOUDS = f"""
WITH {BOOK_TAGS_CTE}
SELECT book_id, name, tag_rank, n AS occurrences FROM book_tags WHERE tag_rank <= 50
"""

STREAM_DAILY_TAG_CLOUDS = f"""
WITH {TAG_MENTIONS_CTE}
SELECT scope AS cloud_date, name, tag_rank, value, total_count
FROM {scaled_cloud_sql("mentions", "6 * n + 4 * p", 200, _UTC_DATE_EXPR)}
"""

STREAM_BOOK_SENTIMENT = f"""
WITH {CATALOGUE_CTE}
SELECT book_id, count(row_id) AS total, count(*) FILTER (sentiment = '正面') AS positive,
    count(*) FILTER (sentiment = '负面') AS negative, max(ingested_at) AS last_ingested_at
FROM catalogue LEFT JOIN book_comments USING (book_id) GROUP BY book_id
"""

STREAM_ADMIT_REQUESTS = f"""
WITH {SELECTED_TAGS_CTE}, judged AS (
    SELECT *, CASE WHEN coalesce(writing_type, '') = '' THEN 'no_writing_type'
        WHEN request_id NOT IN (SELECT request_id FROM chosen) THEN 'no_tags' END AS reject_reason
    FROM selections)
SELECT request_id, user_id, if(reject_reason IS NULL, 'processing', 'rejected') AS status,
    reject_reason, if(reject_reason IS NULL, {NEW_TASK_ID_EXPR}, NULL) AS task_id,
    requested_at AS created_at
FROM judged
"""

STREAM_GENERATION_STATUS = f"""
WITH {CURRENT_TASKS_CTE}
SELECT task_id, user_id, status, updated_at, if(status = 'completed', content, NULL) AS content,
    if(status = 'failed', coalesce(error, '未知错误'), NULL) AS error
FROM current_tasks
"""
