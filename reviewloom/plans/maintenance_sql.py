"""DuckDB reference SQL for the maintenance queries."""

from reviewloom.plans.shared_sql import CATALOGUE_CTE, target_ids_sql

_LISTED_BOOKS_CTE = f"""listed AS (
    SELECT *, (SELECT count(*) FROM books WHERE book_id = id) AS book_rows,
        (SELECT count(*) FROM book_comments WHERE book_id = id) AS comment_rows
    FROM (SELECT upload_id, unnest(list_distinct(book_ids)) AS id FROM uploads)),
doomed AS (
    SELECT * FROM listed WHERE upload_id IN {target_ids_sql("delete_upload")}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY upload_id) = 1)"""

DELETE_UPLOADS = f"""
WITH {_LISTED_BOOKS_CTE}
SELECT target AS upload_id, uploads.upload_id IS NOT NULL AS found,
    coalesce(len(book_ids), 0) AS deleted_books, coalesce(sum(book_rows), 0)::BIGINT AS book_rows,
    coalesce(sum(comment_rows), 0)::BIGINT AS comment_rows
FROM (SELECT DISTINCT target FROM {target_ids_sql("delete_upload")})
LEFT JOIN uploads ON uploads.upload_id = target LEFT JOIN doomed ON doomed.upload_id = target
GROUP BY ALL
"""

DELETE_SIDE_EFFECTS = f"""
WITH {_LISTED_BOOKS_CTE}
SELECT upload_id, count(*) FILTER (lost) AS lost_books, count(*) FILTER (NOT lost) AS kept_books,
    sum(if(lost, comment_rows, 0))::BIGINT AS lost_comments,
    sum(if(lost, 0, comment_rows))::BIGINT AS kept_comments
FROM (SELECT *, id IN (SELECT id FROM doomed) AS lost FROM listed)
WHERE upload_id NOT IN {target_ids_sql("delete_upload")} GROUP BY upload_id HAVING lost_books > 0
"""

COMPACT_CATALOGUE = f"""
WITH {CATALOGUE_CTE}
SELECT kept.book_id, kept.* EXCLUDE (book_id), count(*) - 1 AS dropped_rows,
    count(DISTINCT books.book_title) FILTER (books.book_title IS DISTINCT FROM kept.book_title)
        AS other_titles
FROM catalogue kept JOIN books ON books.book_id = kept.book_id GROUP BY ALL
"""

STORE_AUDIT = """
WITH facts AS (
    SELECT book_id, 'book' AS fact, NULL AS comment_id FROM books
    UNION ALL SELECT book_id, 'comment', comment_id FROM book_comments
    UNION ALL SELECT unnest(list_distinct(book_ids)), 'upload', NULL FROM uploads)
SELECT book_id, count(*) FILTER (fact = 'book') AS catalogue_rows,
    count(*) FILTER (fact = 'comment') AS comment_rows,
    comment_rows - count(DISTINCT comment_id) AS repeated_comments,
    count(*) FILTER (fact = 'upload') AS upload_count, CASE
    WHEN catalogue_rows = 0 THEN if(comment_rows > 0, 'orphan_comments', 'listed_only')
    WHEN upload_count = 0 THEN 'unlisted'
    WHEN comment_rows = 0 THEN 'no_comments' ELSE 'ok' END AS state
FROM facts WHERE book_id IS NOT NULL GROUP BY book_id
"""

COMMENTS_JSON_ROUND_TRIP = "SELECT * FROM book_comments"

PURGE_DELETED_ROWS = f"""
WITH gone AS (SELECT * FROM uploads WHERE upload_id IN {target_ids_sql("delete_upload")}),
gone_books AS (SELECT unnest(book_ids) AS book_id FROM gone),
gone_scopes AS (
    SELECT 'upload_word_cloud' AS kind, upload_id AS scope_id FROM gone
    UNION ALL SELECT 'book_word_cloud', book_id FROM gone_books)
SELECT table_name, row_key, count(*) AS copies FROM (
    SELECT 'uploads' AS table_name, upload_id AS row_key
    FROM uploads ANTI JOIN gone USING (upload_id)
    UNION ALL SELECT 'books', entry_id::VARCHAR FROM books ANTI JOIN gone_books USING (book_id)
    UNION ALL SELECT 'book_comments', row_id::VARCHAR
    FROM book_comments ANTI JOIN gone_books USING (book_id)
    UNION ALL SELECT 'cloud_snapshots', snapshot_id::VARCHAR
    FROM cloud_snapshots ANTI JOIN gone_scopes USING (kind, scope_id)
    UNION ALL SELECT 'generation_log', log_id::VARCHAR FROM generation_log
    WHERE (task_id IN {target_ids_sql("delete_generation")}) IS NOT TRUE)
GROUP BY ALL
"""
