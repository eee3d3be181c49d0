"""DuckDB SQL reference implementations of the writing queries."""

from reviewloom.plans.shared_sql import (
    BOOK_TAGS_CTE,
    SELECTED_TAGS_CTE,
    CURRENT_TASKS_CTE,
    NEW_TASK_ID_EXPR,
    target_ids_sql,
    format_utc_sql,
)

_INITIAL_TASKS_CTE = """originals AS (
    SELECT * FROM generation_log
    QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY log_id) = 1)"""

_PROMPTS_CTE = """worded AS (
    SELECT *, coalesce(list_filter(tags, lambda t: t IS NOT NULL), []) AS plain,
        coalesce(list_filter(tag_infos, lambda t: t IS NOT NULL), []) AS notes,
        coalesce(plain[1], '') AS first_tag,
        array_to_string(list_transform(plain, lambda t: '`' || t || '`'), ', ') AS tag_list,
        if(writing_type = 'argumentative' AND len(list_filter(notes, lambda t: t.info <> '')) > 0,
            'topic', 'plain') AS variant, CASE
        WHEN len(notes) > 0 THEN
            array_to_string(list_transform(notes, lambda t: concat(t.tag, '：', t.info)), '、')
        WHEN writing_type = 'descriptive' THEN first_tag
        ELSE '关于' || first_tag || '的' || CASE writing_type WHEN 'expository' THEN '说明'
            WHEN 'argumentative' THEN '思考' WHEN 'commentary' THEN '评论'
            WHEN 'creative_poetry' THEN '诗歌' ELSE '故事' END END AS subject
    FROM tasks),
prompts AS (
    SELECT *, list_reduce(
        list_transform(string_split(template, '{subject}'),
            lambda p: replace(p, '{tags}', tag_list)),
        lambda filled, piece: filled || subject || piece) AS prompt
    FROM worded LEFT JOIN prompt_templates USING (writing_type, variant))"""

BUILD_WRITING_REQUESTS = f"""
WITH {SELECTED_TAGS_CTE}
SELECT request_id, tag, if(info IS NULL, 'tags', 'tag_infos') AS list_name,
    row_number() OVER (PARTITION BY request_id, list_name ORDER BY place)::INT AS position, info
FROM chosen
"""

GENERATE_WRITING_GUIDES = f"""
WITH {SELECTED_TAGS_CTE}, tasks AS (
    SELECT request_id, user_id, writing_type, count(tag)::INT AS tag_count,
        list(tag ORDER BY place) FILTER (info IS NULL) AS tags,
        list(struct_pack(tag, info) ORDER BY place) FILTER (info IS NOT NULL) AS tag_infos
    FROM selections LEFT JOIN chosen USING (request_id) GROUP BY ALL),
{_PROMPTS_CTE}
SELECT request_id, user_id, CASE WHEN coalesce(writing_type, '') = '' OR tag_count = 0
    THEN 'rejected' WHEN prompt IS NULL THEN 'failed' ELSE 'completed' END AS status, tag_count,
    if(status = 'rejected', NULL, {NEW_TASK_ID_EXPR}) AS task_id,
    if(status = 'completed', prompt, NULL) AS content
FROM prompts
"""

RESUME_OPEN_TASKS = f"""
WITH {CURRENT_TASKS_CTE}, judged AS (
    SELECT *, status = 'processing' AS resumed, CASE
        WHEN NOT EXISTS (
            FROM prompt_templates AS offered
            WHERE offered.writing_type = task.writing_type AND offered.variant = task.variant)
        THEN 'unsupported_type'
        WHEN task_id LIKE '%0' THEN 'client_error' END AS failure
    FROM (
        SELECT *, if(writing_type = 'argumentative'
            AND len(list_filter(tag_infos, lambda noted: noted.info <> '')) > 0,
            'topic', 'plain') AS variant
        FROM current_tasks) AS task)
SELECT task_id, resumed, status, content, error FROM judged WHERE NOT resumed
UNION ALL
SELECT task_id, resumed, if(failure IS NULL, 'completed', 'failed'),
    if(failure IS NULL, 'guide:' || task_id, NULL), failure
FROM judged WHERE resumed
"""

REGENERATE_TASKS = f"""
WITH {_INITIAL_TASKS_CTE}
SELECT DISTINCT request_id, target AS source_task_id, {NEW_TASK_ID_EXPR} AS task_id,
    coalesce(site_requests.user_id, 'anonymous') AS user_id, originals.writing_type,
    coalesce(tags, []) AS tags, coalesce(len(tag_infos), 0)::INT AS note_count,
    'processing' AS status, requested_at AS created_at
FROM site_requests JOIN originals ON originals.task_id = target
WHERE route = 'regenerate' AND originals.writing_type <> ''
    AND (len(originals.tags) > 0 OR len(tag_infos) > 0)
"""

DELETE_GENERATIONS = f"""
SELECT target AS task_id, count(log_id) > 0 AS found, count(DISTINCT log_id) AS deleted_entries
FROM {target_ids_sql("delete_generation")} LEFT JOIN generation_log ON task_id = target GROUP BY target
"""

RENDER_PROMPTS = f"""
WITH {_INITIAL_TASKS_CTE}, tasks AS (FROM originals), {_PROMPTS_CTE}
SELECT task_id, prompt IS NOT NULL AS supported, if(supported, variant, NULL) AS variant,
    if(supported, subject, NULL) AS subject, prompt
FROM prompts
"""

BOOK_TAG_PROMPTS = f"""
WITH {BOOK_TAGS_CTE}, tasks AS (
    SELECT book_id, 'commentary' AS writing_type, list(name ORDER BY tag_rank) AS tags,
        []::STRUCT(tag VARCHAR, info VARCHAR)[] AS tag_infos
    FROM book_tags SEMI JOIN books USING (book_id) WHERE tag_rank <= 10 GROUP BY book_id),
{_PROMPTS_CTE}
SELECT book_id, subject, tag_list, prompt FROM prompts
"""

GENERATION_STATUS = f"""
WITH {CURRENT_TASKS_CTE}
SELECT task_id, status, {format_utc_sql("updated_at")} AS updated_at,
    if(status = 'completed', content, NULL) AS content,
    if(status = 'failed', coalesce(error, '未知错误'), NULL) AS error
FROM current_tasks
"""

RECENT_GENERATIONS = f"""
WITH {CURRENT_TASKS_CTE}, numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, task_id) AS place
    FROM current_tasks)
SELECT task_id, user_id, place::INT AS position, writing_type, status,
    (coalesce(len(tags), 0) + coalesce(len(tag_infos), 0))::INT AS tag_count,
    {format_utc_sql("created_at")} AS created_at, {format_utc_sql("updated_at")} AS updated_at
FROM numbered WHERE place <= 20
"""
