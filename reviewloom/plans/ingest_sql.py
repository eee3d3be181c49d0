"""DuckDB reference SQL for the ingest queries that can be expressed in SQL."""

from reviewloom.plans.shared_sql import CATALOGUE_CTE, VALID_REVIEW_PREDICATE

_BOOK_COLUMNS = "book_id, book_title, author, cover_url, publisher, pub_year, book_url"

VALIDATE_REVIEWS = f"""
SELECT review_id, upload_id, {VALID_REVIEW_PREDICATE} AS is_valid, concat_ws(',',
    if(book_id IS NULL, 'book_id', NULL), if(book_title IS NULL, 'book_title', NULL),
    if(comment_id IS NULL, 'comment_id', NULL), if(content IS NULL, 'content', NULL))
    AS missing_fields
FROM review_rows
"""

DISTINCT_BOOKS = f"""
SELECT upload_id, {_BOOK_COLUMNS} FROM review_rows WHERE book_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY upload_id, book_id ORDER BY review_id) = 1
"""

LOAD_BOOK_CATALOGUE = f"""
SELECT {_BOOK_COLUMNS}, upload_id FROM review_rows ANTI JOIN books USING (book_id)
WHERE book_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY review_id) = 1
"""

_REMAPPED_IDS_CTE = f"""{CATALOGUE_CTE}, moves AS (
    SELECT upload_id, book_id, book_id || '9' AS new_id, incoming.book_title AS title
    FROM ({DISTINCT_BOOKS}) incoming JOIN catalogue USING (book_id)
    WHERE incoming.book_title IS DISTINCT FROM catalogue.book_title),
moved AS (SELECT * FROM review_rows LEFT JOIN moves USING (upload_id, book_id))"""

REMAP_BOOK_IDS = f"""
WITH {_REMAPPED_IDS_CTE}
SELECT review_id, coalesce(new_id, book_id) AS book_id, new_id IS NOT NULL AS remapped,
    EXISTS (FROM catalogue c WHERE c.book_id = new_id AND c.book_title IS DISTINCT FROM title)
        AS still_conflicts
FROM moved
"""

UPSERT_UPLOAD_RECORDS = f"""
WITH {_REMAPPED_IDS_CTE}
SELECT upload_id, 'completed' AS status, count(*) AS total_records,
    count(*) FILTER {VALID_REVIEW_PREDICATE} AS processed_records,
    list_sort(list_distinct(list(coalesce(new_id, book_id)))) AS book_ids
FROM moved GROUP BY upload_id
UNION ALL
SELECT upload_id, status, total_records, processed_records, book_ids
FROM uploads ANTI JOIN review_rows USING (upload_id)
"""

RESOLVE_BOOK_ID_CHAINS = f"""
WITH RECURSIVE {CATALOGUE_CTE}, chain AS (
    SELECT upload_id, book_id, book_title, book_id AS reached, 0 AS step FROM ({DISTINCT_BOOKS})
    UNION ALL
    SELECT upload_id, chain.book_id, chain.book_title, reached || '9', step + 1
    FROM chain JOIN catalogue ON catalogue.book_id = reached
    WHERE catalogue.book_title IS DISTINCT FROM chain.book_title)
SELECT upload_id, book_id, reached AS final_id, step AS suffixes,
    reached IN (SELECT book_id FROM catalogue) AS catalogued
FROM chain QUALIFY step = max(step) OVER (PARTITION BY upload_id, book_id)
"""

RESUME_OPEN_UPLOADS = f"""
WITH {CATALOGUE_CTE}, turns AS (
    SELECT upload_id,
        row_number() OVER (ORDER BY status = 'queued', upload_time NULLS FIRST, upload_id) AS turn
    FROM uploads WHERE status IN ('queued', 'processing')),
inputs AS (SELECT upload_id, count(*) FILTER ({VALID_REVIEW_PREDICATE}) AS valid
    FROM review_rows GROUP BY upload_id),
claims AS (
    SELECT * FROM review_rows JOIN turns USING (upload_id) WHERE book_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY upload_id, book_id ORDER BY review_id) = 1),
founded AS (
    SELECT claims.book_id || if(held.book_id IS NOT NULL
        AND held.book_title IS DISTINCT FROM claims.book_title, '9', '') AS book_id,
        min(turn) AS turn
    FROM claims LEFT JOIN catalogue AS held ON held.book_id = claims.book_id GROUP BY 1),
added AS (SELECT turn, count(*) AS n FROM founded ANTI JOIN books USING (book_id) GROUP BY turn)
SELECT upload_id, turn, if(valid IS NULL, 'failed', 'completed') AS status,
    if(valid IS NULL, 'the input is gone', NULL) AS error_message,
    coalesce(valid, 0) AS processed_records, coalesce(n, 0) AS new_books
FROM turns LEFT JOIN inputs USING (upload_id) LEFT JOIN added USING (turn)
"""
