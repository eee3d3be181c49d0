"""DuckDB reference SQL for the browse queries."""

from reviewloom.plans.clouds_sql import SERVE_BOOK_CLOUDS, SERVE_UPLOAD_CLOUDS
from reviewloom.plans.shared_sql import (
    BOOK_TAGS_CTE,
    CATALOGUE_CTE,
    CURRENT_TASKS_CTE,
    format_utc_sql,
)

_SENTIMENT_COUNTS_CTE = """counts AS (
    SELECT book_id, count(row_id) AS total, count(*) FILTER (sentiment = '正面') AS positive,
        count(*) FILTER (sentiment = '负面') AS negative
    FROM (SELECT DISTINCT book_id FROM books WHERE book_id IS NOT NULL)
    LEFT JOIN book_comments USING (book_id) GROUP BY book_id)"""

_COMMENT_LISTS_CTE = """asked AS (
    SELECT DISTINCT request_id, target AS book_id, page, per_page,
        if(sentiment IN ('positive', 'negative'), sentiment, 'all') AS sentiment_filter
    FROM site_requests WHERE route = 'book_comments'),
lists AS (
    SELECT * FROM (SELECT DISTINCT book_id, sentiment_filter FROM asked)
    JOIN book_comments USING (book_id)
    WHERE CASE sentiment_filter WHEN 'positive' THEN sentiment = '正面'
        WHEN 'negative' THEN sentiment = '负面' ELSE true END)"""

_DISPLAY_UPLOADS_CTE = f"""shown AS (
    SELECT * REPLACE (coalesce(filename, '') AS filename, coalesce(status, 'pending') AS status),
        len(list_filter([1, 2, 3, 4], lambda k: size_bytes >= 1024 ** k)) AS unit,
        printf('%.2f %s', coalesce(size_bytes, 0) / 1024 ** unit,
            ['B', 'KB', 'MB', 'GB', 'TB'][unit + 1]) AS size_text,
        coalesce({format_utc_sql("upload_time")}, '-') AS time_text
    FROM uploads)"""

_ORDER_BY_NEWEST = "ORDER BY upload_time DESC NULLS LAST, upload_id DESC"

SEARCH_BOOKS = f"""
WITH {CATALOGUE_CTE}, {_SENTIMENT_COUNTS_CTE}, patterns AS MATERIALIZED (
    SELECT DISTINCT keyword FROM site_requests
    WHERE route = 'search' AND keyword <> '' AND try(regexp_matches('', keyword)) IS NOT NULL)
SELECT keyword, book_id, book_title, author, total AS comment_count
FROM catalogue JOIN counts USING (book_id)
JOIN patterns ON regexp_matches(book_title, keyword, 'i') OR regexp_matches(author, keyword, 'i')
"""

SAMPLE_BOOKS = f"""
WITH {CATALOGUE_CTE}, {_SENTIMENT_COUNTS_CTE}
SELECT book_id, book_title, author, cover_url, pub_year, total AS comment_count
FROM catalogue JOIN counts USING (book_id) ORDER BY md5('42:' || book_id) LIMIT 8
"""

BOOK_COMMENT_COUNTS = f"""
WITH {_SENTIMENT_COUNTS_CTE}
SELECT entry_id, book_id, book_title, coalesce(total, 0) AS comment_count
FROM books LEFT JOIN counts USING (book_id)
"""

BOOK_PROFILES = f"""
WITH {CATALOGUE_CTE}, {_SENTIMENT_COUNTS_CTE}, {BOOK_TAGS_CTE}
SELECT book_id, book_title, author, cover_url, publisher, pub_year, book_url, total, positive,
    negative, coalesce(names, []) AS top_tags, coalesce(sizes, []) AS tag_counts,
    coalesce(texts, []) AS preview
FROM catalogue JOIN counts USING (book_id)
LEFT JOIN (
    SELECT book_id, list(name ORDER BY tag_rank) AS names, list(n ORDER BY tag_rank) AS sizes
    FROM book_tags WHERE tag_rank <= 50 GROUP BY book_id) USING (book_id)
LEFT JOIN (
    SELECT book_id, list(content ORDER BY row_id)[:5] AS texts
    FROM book_comments GROUP BY book_id) USING (book_id)
"""

BOOK_SENTIMENT_SHARES = f"""
WITH {_SENTIMENT_COUNTS_CTE}
SELECT book_id, name, value, 100 * value / nullif(positive + negative, 0) AS percent, total
FROM (SELECT *, unnest(['正面评论', '负面评论']) AS name, unnest([positive, negative]) AS value
    FROM counts)
"""

FILTER_COMMENTS = f"""
WITH {_COMMENT_LISTS_CTE} SELECT sentiment_filter, row_id, book_id, comment_id, sentiment FROM lists
"""

PAGE_COMMENTS = f"""
WITH {_COMMENT_LISTS_CTE}, pages AS (
    SELECT request_id, book_id, sentiment_filter,
        regexp_full_match(coalesce(page, '1'), '[+-]?[0-9]+')
            AND regexp_full_match(coalesce(per_page, '1'), '[+-]?[0-9]+') AS numeric,
        coalesce(if(numeric, page, NULL)::DOUBLE, 1) AS number,
        coalesce(if(numeric, per_page, NULL)::DOUBLE, 20) AS size
    FROM asked SEMI JOIN books USING (book_id)),
numbered AS (
    SELECT *, row_number() OVER (one_list ORDER BY row_id DESC) AS position,
        count(*) OVER one_list AS total
    FROM lists WINDOW one_list AS (PARTITION BY book_id, sentiment_filter))
SELECT request_id, position, row_id, total, content, sentiment AS sentiment_text,
    coalesce(labels, []) AS tags
FROM pages JOIN numbered USING (book_id, sentiment_filter)
WHERE number >= 1 AND size >= 1 AND position > (number - 1) * size AND position <= number * size
"""

UPLOAD_DETAILS = f"""
WITH {CATALOGUE_CTE}
SELECT upload_id, book_id, filename, len(book_ids)::INT AS listed_ids, book_title, author, publisher
FROM (SELECT *, unnest(list_distinct(book_ids)) AS book_id FROM uploads)
JOIN catalogue USING (book_id)
"""

UPLOAD_HISTORY = f"""
WITH {_DISPLAY_UPLOADS_CTE}, numbered AS (
    SELECT *, row_number() OVER ({_ORDER_BY_NEWEST}) AS position,
        row_number() OVER (PARTITION BY status ORDER BY upload_time NULLS FIRST, upload_id) AS turn
    FROM shown)
SELECT upload_id, position, filename, size_text, status,
    if(status = 'queued', turn + 1, queue_position) AS queue_position, time_text AS upload_time,
    coalesce({format_utc_sql("last_updated")}, '-') AS last_updated,
    coalesce(total_records::VARCHAR, '-') AS total_records,
    coalesce(processed_records::VARCHAR, '-') AS processed_records,
    coalesce(error_message, '-') AS error_message
FROM numbered
"""

SESSION_UPLOAD_HISTORY = f"""
WITH {_DISPLAY_UPLOADS_CTE}, numbered AS (
    SELECT *, row_number() OVER (PARTITION BY request_id {_ORDER_BY_NEWEST})::INT AS position
    FROM (SELECT DISTINCT request_id, unnest(upload_ids) AS upload_id FROM site_requests
        WHERE route = 'session_history')
    JOIN shown USING (upload_id))
SELECT request_id, upload_id, position, filename, size_text, status, time_text AS upload_time,
    queue_position
FROM numbered
"""

LOOKUP_BY_ID = f"""
WITH {CATALOGUE_CTE}, {CURRENT_TASKS_CTE}, subjects (route, target, title, detail) AS (
    SELECT 'book_detail', book_id, book_title, author FROM catalogue
    UNION ALL SELECT 'upload_details', upload_id, filename, status FROM uploads
    UNION ALL SELECT 'generation_result', task_id, writing_type, content FROM current_tasks)
SELECT DISTINCT request_id, route, target, title, detail
FROM site_requests JOIN subjects USING (route, target)
"""

_CLOUD_LIST_AGGS = (
    "list(name ORDER BY position) AS names, list(value ORDER BY position) AS sizes"
)

SERVE_BOOK_PAGES = f"""
WITH {CATALOGUE_CTE}, {_SENTIMENT_COUNTS_CTE},
clouds AS (SELECT book_id, {_CLOUD_LIST_AGGS} FROM ({SERVE_BOOK_CLOUDS}) GROUP BY book_id),
texts AS (SELECT book_id, list(content ORDER BY row_id) AS texts FROM book_comments GROUP BY 1),
pages AS (
    SELECT book_id, book_title, author, cover_url, publisher, pub_year, book_url, total, positive,
        negative, coalesce(texts[:5], []) AS preview, coalesce(names, []) AS tags,
        coalesce(sizes, []) AS tag_values
    FROM catalogue JOIN counts USING (book_id) LEFT JOIN texts USING (book_id)
    LEFT JOIN clouds USING (book_id) WHERE book_id <> '')
SELECT request_id, CASE WHEN coalesce(target, '') = '' THEN 'no_id'
    WHEN book_id IS NULL THEN 'not_found' ELSE 'ok' END AS outcome, pages.*
FROM (SELECT DISTINCT request_id, target FROM site_requests WHERE route = 'book_detail')
LEFT JOIN pages ON book_id = target
"""

SERVE_UPLOAD_PAGES = f"""
WITH {CATALOGUE_CTE},
clouds AS (SELECT upload_id, {_CLOUD_LIST_AGGS} FROM ({SERVE_UPLOAD_CLOUDS}) GROUP BY upload_id),
shelves AS (
    SELECT upload_id, list(book_id ORDER BY book_id) AS ids,
        list(book_title ORDER BY book_id) AS book_titles
    FROM (SELECT upload_id, unnest(list_distinct(book_ids)) AS book_id FROM uploads
        WHERE status = 'completed')
    JOIN catalogue USING (book_id) GROUP BY upload_id),
pages AS (
    SELECT upload_id, filename, status, total_records, error_message,
        coalesce(len(book_ids), 0)::INTEGER AS listed_ids, coalesce(ids, []) AS catalogued_ids,
        coalesce(book_titles, []) AS titles, coalesce(names, []) AS tags,
        coalesce(sizes, []) AS tag_values
    FROM uploads LEFT JOIN shelves USING (upload_id) LEFT JOIN clouds USING (upload_id))
SELECT request_id, upload_id IS NOT NULL AS found, pages.* EXCLUDE (upload_id)
FROM (SELECT DISTINCT request_id, target FROM site_requests WHERE route = 'upload_details')
LEFT JOIN pages ON upload_id = target
"""
