"""DuckDB SQL fragments shared by the reference queries."""

NOW = "TIMESTAMPTZ '2024-07-01 00:00:00+00'"

VALID_REVIEW_PREDICATE = """(book_id IS NOT NULL AND book_title IS NOT NULL
    AND comment_id IS NOT NULL AND content IS NOT NULL)"""

CATALOGUE_CTE = """catalogue AS (
    SELECT * FROM books WHERE book_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY entry_id) = 1)"""

TAG_MENTIONS_CTE = """mentions AS (
    SELECT * FROM (
        SELECT book_id, sentiment, ingested_at, unnest(labels) AS name FROM book_comments)
    WHERE name IS NOT NULL)"""

BOOK_TAGS_CTE = f"""{TAG_MENTIONS_CTE}, book_tags AS (
    SELECT book_id, name, count(*) AS n,
        row_number() OVER (PARTITION BY book_id ORDER BY count(*) DESC, name)::INT AS tag_rank
    FROM mentions GROUP BY book_id, name)"""

CURRENT_TASKS_CTE = """current_tasks AS (
    SELECT * FROM generation_log
    QUALIFY row_number() OVER (PARTITION BY task_id
        ORDER BY updated_at DESC, status IN ('completed', 'failed') DESC, log_id DESC) = 1)"""

WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def strip_whitespace_sql(expr: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace from `expr`."""
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def format_utc_sql(timestamp: str) -> str:
    """Return SQL that formats `timestamp` as a UTC string without fractional seconds."""
    return f"strftime(make_timestamp(epoch_us({timestamp})), '%Y-%m-%d %H:%M:%S')"


def target_ids_sql(route: str) -> str:
    """Return a subquery that selects the non-null target IDs of requests to `route`."""
    return f"(SELECT target FROM site_requests WHERE route = '{route}' AND target IS NOT NULL)"


def scaled_cloud_sql(
    source: str, weight: str, top_n: int, scope: str = "''", scale: tuple = (1, 100, 50)
) -> str:
    """Return a subquery that ranks the tags in `source` and min-max scales their weights.

    `weight` may reference n (mentions), p (positive mentions) and b (distinct books).
    """
    min_value, max_value, default_value = scale
    return f"""(
    SELECT scope, name, tag_rank, n AS total_count, b AS book_count,
        coalesce({min_value} + {max_value - min_value} * (w - min(w) OVER kept)
            / nullif(max(w) OVER kept - min(w) OVER kept, 0), {default_value})::DOUBLE AS value
    FROM (
        SELECT *, {weight} AS w,
            row_number() OVER (PARTITION BY scope ORDER BY {weight} DESC, name)::INT AS tag_rank
        FROM (
            SELECT {scope} AS scope, name, count(*) AS n, count(DISTINCT book_id) AS b,
                count(*) FILTER (sentiment = '正面') AS p
            FROM {source} GROUP BY ALL))
    WHERE tag_rank <= {top_n} WINDOW kept AS (PARTITION BY scope))"""


def tokenize_sql(source: str) -> str:
    """Return recursive CTEs that tokenize `source` into the `tokens` and `words` relations.

    `source` must have `id` and `content` columns. Words are matched within runs of Han
    characters, so any lexicon word that starts with a Han character must be entirely Han.
    """
    return rf"""runs AS (
    SELECT id, unnest(found) AS run, generate_subscripts(found, 1) AS run_no FROM (
        SELECT id, regexp_extract_all(content,
            '\p{{Han}}+|(?:[^\PL\p{{Han}}]|[^\PN\p{{Han}}])+|[^\t-\r\x{{85}}\pZ]') AS found
        FROM {source})),
han_runs AS (SELECT DISTINCT run FROM runs WHERE regexp_matches(run, '^\p{{Han}}')),
longest AS (
    SELECT run, start, max(size) AS size FROM (
        SELECT run, start, unnest(generate_series(1, least(length(run) - start + 1,
            (SELECT max(length(word)) FROM lexicon)))) AS size
        FROM (SELECT run, unnest(generate_series(1, length(run))) AS start FROM han_runs))
    WHERE size = 1 OR substr(run, start, size) IN (SELECT word FROM lexicon) GROUP BY ALL),
walk AS (
    SELECT * FROM longest WHERE start = 1
    UNION ALL
    SELECT longest.* FROM walk
    JOIN longest ON longest.run = walk.run AND longest.start = walk.start + walk.size),
spelled AS (
    SELECT id, run_no, start, regexp_matches(run, '^[\pL\pN\p{{Han}}]') AS is_word,
        coalesce(substr(run, start, size), if(is_word, lower(run), run)) AS word
    FROM runs LEFT JOIN walk USING (run)),
tokens AS (
    SELECT id, row_number() OVER reading::INT AS idx,
        (1 + count(*) FILTER (word = '。') OVER reading - (word = '。')::INT)::INT AS sent_no,
        word, if(is_word, coalesce(pos, 'X'), 'PU') AS pos, is_word, weight
    FROM spelled LEFT JOIN lexicon USING (word)
    WINDOW reading AS (PARTITION BY id ORDER BY run_no, start)),
words AS (SELECT * FROM tokens WHERE is_word)"""


REVIEW_TOKENS_CTE = tokenize_sql("(SELECT review_id AS id, content FROM review_rows)")

SCORED_REVIEWS_CTE = f"""{REVIEW_TOKENS_CTE}, scored AS (
    SELECT review_rows.*, coalesce(total, 0)::BIGINT AS score,
        CASE WHEN coalesce(content, '') = '' THEN '' WHEN total > 0 THEN '正面' ELSE '负面' END
            AS sentiment
    FROM review_rows
    LEFT JOIN (SELECT id, sum(weight) AS total FROM words GROUP BY id) ON id = review_id)"""

SELECTED_TAGS_CTE = f"""selections AS (
    SELECT DISTINCT request_id, requested_at, coalesce(user_id, 'anonymous') AS user_id,
        writing_type, entries
    FROM site_requests WHERE route = 'generate'),
chosen AS (
    SELECT request_id, place,
        if(noted, {strip_whitespace_sql("split_part(entry, '（', 1)")}, entry) AS tag,
        if(noted, nullif({strip_whitespace_sql("entry[instr(entry, '（') + 1 : -2]")}, ''), NULL) AS info
    FROM (
        SELECT request_id, place, {strip_whitespace_sql("raw")} AS entry, entry LIKE '%（%）' AS noted
        FROM (SELECT request_id, unnest(entries) AS raw, generate_subscripts(entries, 1) AS place
            FROM selections))
    WHERE entry <> ''
    QUALIFY row_number() OVER (PARTITION BY request_id, tag ORDER BY place) = 1)"""

NEW_TASK_ID_EXPR = "md5('writing task for request ' || request_id)::UUID::VARCHAR"
