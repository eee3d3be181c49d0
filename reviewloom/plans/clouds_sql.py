"""DuckDB reference SQL for the tag cloud queries."""

from reviewloom.plans.shared_sql import (
    BOOK_TAGS_CTE,
    CATALOGUE_CTE,
    TAG_MENTIONS_CTE,
    NOW,
    scaled_cloud_sql,
    target_ids_sql,
)

_GLOBAL_WEIGHT_EXPR = "4 * n + 3 * p + 3 * b"
_FONT_SIZES = (12, 60, 36)
_QUALIFY_LATEST = """QUALIFY row_number() OVER (
    PARTITION BY kind, scope_id ORDER BY created_at DESC, snapshot_id DESC) = 1"""
_FRESH_SNAPSHOTS_CTE = f"fresh AS (SELECT * FROM cloud_snapshots WHERE expired_at > {NOW} {_QUALIFY_LATEST})"
_VALID_TAGS_EXPR = (
    "list_filter(tags, lambda t: t.name IS NOT NULL AND t.value IS NOT NULL)"
)
_SERVED_TAGS_CTE = f"""served AS (
    SELECT kind, scope_id, unnest(kept) AS tag, generate_subscripts(kept, 1)::INT AS position
    FROM (SELECT *, {_VALID_TAGS_EXPR} AS kept FROM fresh))"""

_UPLOAD_TAGS_CTE = f"""{TAG_MENTIONS_CTE}, upload_counts AS (
    SELECT upload_id, listed, name, count(*) AS n, count(*) FILTER (sentiment = '正面') AS p,
        count(DISTINCT book_id) AS b
    FROM (SELECT upload_id, len(book_ids) AS listed, unnest(list_distinct(book_ids)) AS book_id
        FROM uploads WHERE status = 'completed')
    JOIN mentions USING (book_id) GROUP BY ALL),
upload_tags AS (
    SELECT upload_id, name,
        row_number() OVER (PARTITION BY upload_id ORDER BY
            ((4 * n * n + 3 * p) * listed + 3 * b * n)::HUGEINT * 1000000000000000000 // n DESC,
            name)::INT AS tag_rank,
        (4 * n + 3 * p / n + 3 * b / listed) / 10 AS value
    FROM upload_counts QUALIFY tag_rank <= 100)"""

GLOBAL_TAG_CLOUD = f"""
WITH {TAG_MENTIONS_CTE}
SELECT name, tag_rank, value, total_count, book_count FROM {scaled_cloud_sql("mentions", _GLOBAL_WEIGHT_EXPR, 200)}
"""

SENTIMENT_TAG_CLOUD = f"""
WITH {TAG_MENTIONS_CTE} SELECT name, tag_rank, value FROM {scaled_cloud_sql("mentions", "6 * n + 4 * p", 200)}
"""

BOOK_TAG_CLOUDS = f"""
WITH {BOOK_TAGS_CTE}
SELECT book_id, name, tag_rank, n::DOUBLE AS value FROM book_tags WHERE tag_rank <= 50
"""

UPLOAD_TAG_CLOUDS = f"WITH {_UPLOAD_TAGS_CTE} SELECT * FROM upload_tags"

TAG_CLOUD_AFTER_DELETES = f"""
WITH {TAG_MENTIONS_CTE}, remaining AS (
    SELECT * FROM mentions ANTI JOIN (
        SELECT unnest(book_ids) AS book_id FROM uploads
        WHERE upload_id IN {target_ids_sql("delete_upload")}) USING (book_id))
SELECT name, tag_rank, value, total_count, book_count FROM {scaled_cloud_sql("remaining", _GLOBAL_WEIGHT_EXPR, 200)}
"""

KEYWORD_CLOUD = f"""
WITH named AS (
    SELECT * FROM (SELECT book_id, sentiment, unnest(keywords) AS name FROM book_comments)
    WHERE name IS NOT NULL)
SELECT name, tag_rank, value FROM {scaled_cloud_sql("named", "n", 100, scale=_FONT_SIZES)}
"""

BOOK_TAG_CLOUDS_SCALED = f"""
WITH {TAG_MENTIONS_CTE}
SELECT scope AS book_id, name, value
FROM {scaled_cloud_sql("mentions", "n", 50, "book_id", _FONT_SIZES)}
"""

AUTHOR_TAG_CLOUDS = f"""
WITH {TAG_MENTIONS_CTE}, {CATALOGUE_CTE}, credited AS (
    SELECT * FROM mentions JOIN catalogue USING (book_id) WHERE author IS NOT NULL)
SELECT scope AS author, name, tag_rank, value, total_count, book_count
FROM {scaled_cloud_sql("credited", _GLOBAL_WEIGHT_EXPR, 50, "author")}
"""

TAG_STATS = f"""
WITH {TAG_MENTIONS_CTE}
SELECT name AS tag, count(*) AS total_count, count(*) FILTER (sentiment = '正面') AS positive_count,
    count(DISTINCT book_id) AS book_count
FROM mentions GROUP BY name
"""

RECOMMENDED_TAGS = f"""
WITH {TAG_MENTIONS_CTE}, {CATALOGUE_CTE}
SELECT name, row_number() OVER (ORDER BY count(*) DESC, name)::INT AS tag_rank,
    count(*) AS occurrences
FROM mentions WHERE book_id IN (SELECT book_id FROM catalogue ORDER BY md5('7:' || book_id) LIMIT 5)
GROUP BY name QUALIFY tag_rank <= 10
"""

REFRESH_CLOUD_CACHE = f"""
WITH {_UPLOAD_TAGS_CTE}, {CATALOGUE_CTE}, {_FRESH_SNAPSHOTS_CTE}, scopes AS (
    SELECT 'word_cloud' AS kind, '' AS scope_id, 24 AS hours,
        least(count(DISTINCT name), 200) AS labels
    FROM mentions
    UNION ALL
    SELECT 'book_word_cloud', book_id, 7 * 24, least(count(DISTINCT name), 50)
    FROM catalogue LEFT JOIN mentions USING (book_id) GROUP BY book_id
    UNION ALL
    SELECT 'upload_word_cloud', upload_id, 24, count(name)
    FROM uploads LEFT JOIN upload_tags USING (upload_id)
    WHERE status = 'completed' GROUP BY upload_id)
SELECT kind, scope_id, if(snapshot_id IS NULL, 'recomputed', 'reused') AS action,
    if(snapshot_id IS NULL, labels, coalesce(len(tags), 0))::INT AS tag_count,
    coalesce(created_at, {NOW}) AS created_at,
    coalesce(expired_at, {NOW} + to_hours(hours)) AS expired_at
FROM scopes LEFT JOIN fresh USING (kind, scope_id)
"""

SERVE_BOOK_CLOUDS = f"""
WITH {BOOK_TAGS_CTE}, fresh AS (
    SELECT * FROM cloud_snapshots
    WHERE kind = 'book_word_cloud' AND created_at > {NOW} - to_hours(7 * 24) {_QUALIFY_LATEST}),
{_SERVED_TAGS_CTE}, answers AS (
    SELECT scope_id AS book_id, position, tag.name, tag.value, true AS cached FROM served
    UNION ALL
    SELECT book_id, tag_rank, name, n, false FROM book_tags
    WHERE tag_rank <= 50 AND book_id NOT IN (SELECT scope_id FROM fresh))
SELECT * FROM answers
WHERE book_id IN {target_ids_sql("book_detail")} AND book_id IN (SELECT book_id FROM books)
"""

SERVE_UPLOAD_CLOUDS = f"""
WITH {_UPLOAD_TAGS_CTE}, {_FRESH_SNAPSHOTS_CTE}, {_SERVED_TAGS_CTE}, answers AS (
    SELECT scope_id AS upload_id, position, tag.name, tag.value, true AS cached
    FROM served WHERE kind = 'upload_word_cloud'
    UNION ALL
    SELECT upload_id, tag_rank, name, value, false FROM upload_tags
    WHERE upload_id NOT IN (SELECT scope_id FROM fresh WHERE kind = 'upload_word_cloud'))
SELECT * FROM answers
WHERE upload_id IN {target_ids_sql("upload_details")}
    AND upload_id IN (SELECT upload_id FROM uploads WHERE status = 'completed')
"""

HOME_PAGE = f"""
WITH {TAG_MENTIONS_CTE}, {CATALOGUE_CTE}, {_FRESH_SNAPSHOTS_CTE}, {_SERVED_TAGS_CTE}
SELECT 'book' AS section, row_number() OVER (ORDER BY md5('42:' || book_id))::INT AS position,
    book_id AS name, NULL::DOUBLE AS value
FROM catalogue QUALIFY position <= 8
UNION ALL
SELECT 'tag', position, tag.name, tag.value FROM served WHERE kind = 'word_cloud'
UNION ALL
SELECT 'tag', tag_rank, name, value FROM {scaled_cloud_sql("mentions", _GLOBAL_WEIGHT_EXPR, 200)}
WHERE NOT EXISTS (SELECT 1 FROM fresh WHERE kind = 'word_cloud')
"""

FRESH_SNAPSHOTS = f"""
WITH {_FRESH_SNAPSHOTS_CTE}
SELECT kind, scope_id, position, snapshot_id, tag.name, tag.value
FROM (SELECT *, unnest(tags) AS tag, generate_subscripts(tags, 1)::INT AS position FROM fresh)
WHERE tag.name IS NOT NULL AND tag.value IS NOT NULL
"""

COMPACT_CLOUD_CACHE = f"""
WITH {_FRESH_SNAPSHOTS_CTE}, {CATALOGUE_CTE}
SELECT snapshot_id, kind, scope_id, CASE
    WHEN expired_at <= {NOW} THEN 'expired'
    WHEN kind = 'book_word_cloud' AND scope_id NOT IN (SELECT book_id FROM catalogue)
        OR kind = 'upload_word_cloud' AND scope_id NOT IN (SELECT upload_id FROM uploads)
        THEN 'orphaned'
    WHEN snapshot_id NOT IN (SELECT snapshot_id FROM fresh) THEN 'superseded'
    ELSE 'kept' END AS action
FROM cloud_snapshots
"""

BOOK_CLOUD_DRIFT = f"""
WITH {BOOK_TAGS_CTE}, {_FRESH_SNAPSHOTS_CTE}, sets AS (
    SELECT scope_id AS book_id,
        coalesce(list_distinct(list_transform({_VALID_TAGS_EXPR}, lambda t: t.name)), []) AS cached,
        coalesce((SELECT list(name) FROM book_tags
            WHERE book_tags.book_id = scope_id AND tag_rank <= 50), []) AS present
    FROM fresh WHERE kind = 'book_word_cloud')
SELECT book_id, len(cached)::INT AS cached_tags, len(present)::INT AS current_tags,
    len(list_intersect(cached, present))::INT AS shared_tags,
    list_sort(cached) <> list_sort(present) AS drifted
FROM sets
"""
