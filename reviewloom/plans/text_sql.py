"""DuckDB reference SQL for the text queries."""

from reviewloom.plans.shared_sql import (
    REVIEW_TOKENS_CTE,
    SCORED_REVIEWS_CTE,
    VALID_REVIEW_PREDICATE,
    scaled_cloud_sql,
    strip_whitespace_sql,
    tokenize_sql,
)

LOAD_STOPWORDS = f"SELECT DISTINCT {strip_whitespace_sql('raw_line')} AS word FROM stop_lines WHERE word <> ''"

_CONTENT_WORDS_CTE = (
    f"kept AS (SELECT * FROM words WHERE word NOT IN ({LOAD_STOPWORDS}))"
)

_TEXTRANK_ITERATIONS_CTE = ", ".join(f"""scores_{step + 1} AS (
    SELECT nodes.id, nodes.word, first_at,
        150000 + coalesce(sum(85 * score * w // (100 * total)), 0) AS score
    FROM nodes LEFT JOIN edges ON edges.id = nodes.id AND v = nodes.word
    LEFT JOIN (SELECT id, word, score FROM scores_{step}) s ON s.id = edges.id AND s.word = u
    GROUP BY ALL)""" for step in range(5))

_KEYWORDS_CTE = f"""links AS (
    SELECT id, word AS u, lead(word) OVER (PARTITION BY id, sent_no ORDER BY idx) AS v
    FROM kept QUALIFY u <> v),
edges AS (
    SELECT id, u, v, count(*) AS w, sum(count(*)) OVER (PARTITION BY id, u) AS total
    FROM (FROM links UNION ALL SELECT id, v, u FROM links) GROUP BY id, u, v),
nodes AS (SELECT id, word, min(idx) AS first_at FROM kept GROUP BY ALL),
scores_0 AS (SELECT *, 1000000::HUGEINT AS score FROM nodes), {_TEXTRANK_ITERATIONS_CTE},
ranked AS (
    SELECT id AS review_id,
        row_number() OVER (PARTITION BY id ORDER BY score DESC, first_at)::INT AS keyword_rank,
        word AS keyword, score::BIGINT AS score
    FROM scores_5 QUALIFY keyword_rank <= 5)"""

_SUMMARIES_CTE = f"""sentences AS (
    SELECT id, sent_no, {strip_whitespace_sql("piece")} AS sentence FROM (
        SELECT review_id AS id, unnest(string_split(content, '。')) AS piece,
            generate_subscripts(string_split(content, '。'), 1) AS sent_no
        FROM review_rows WHERE length({strip_whitespace_sql("content")}) >= 10 AND content LIKE '%。%。%')
    WHERE sentence <> ''),
centrality AS (
    SELECT id, sent_no, sum(others) / count(*) AS score FROM (
        SELECT *, count(*) OVER (PARTITION BY id, word) - 1 AS others
        FROM (SELECT DISTINCT id, sent_no, word FROM kept)) GROUP BY ALL),
central AS (
    SELECT * FROM sentences LEFT JOIN centrality USING (id, sent_no)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY coalesce(score, 0) DESC, sent_no) <= 2),
summaries AS (
    SELECT review_id, coalesce(abridged, {strip_whitespace_sql("content")}, '') AS summary
    FROM review_rows LEFT JOIN (
        SELECT id, string_agg(sentence || '。', '' ORDER BY sent_no) AS abridged
        FROM central GROUP BY id) ON id = review_id)"""

_TEXT_NOUN_PAIRS_CTE = """text_pairs AS (
    SELECT id, idx, sent_no, word || lead(word) OVER reading AS name FROM tokens
    WINDOW reading AS (PARTITION BY id ORDER BY idx)
    QUALIFY pos LIKE 'N%' AND lead(pos) OVER reading LIKE 'N%' AND length(name) BETWEEN 2 AND 8)"""

_FINAL_LABELS_CTE = """final AS (
    SELECT id, list(label ORDER BY place)[:10] AS labels FROM (
        SELECT id, label, min([source, place]) AS place FROM candidates
        WHERE length(label) BETWEEN 2 AND 8 AND NOT regexp_matches(label, '[，。：；、]')
        GROUP BY id, label)
    GROUP BY id)"""

TOKENIZE_REVIEWS = f"""
WITH RECURSIVE {REVIEW_TOKENS_CTE} SELECT id AS review_id, idx, sent_no, word, pos FROM tokens
"""

RANK_REVIEW_KEYWORDS = f"WITH RECURSIVE {REVIEW_TOKENS_CTE}, {_CONTENT_WORDS_CTE}, {_KEYWORDS_CTE} FROM ranked"

SUMMARIZE_REVIEWS = f"WITH RECURSIVE {REVIEW_TOKENS_CTE}, {_CONTENT_WORDS_CTE}, {_SUMMARIES_CTE} FROM summaries"

LEXICON_SENTIMENT = f"""
WITH RECURSIVE {SCORED_REVIEWS_CTE} SELECT review_id, score, sentiment FROM scored
"""

SENTIMENT_BY_RATING = f"""
WITH RECURSIVE {SCORED_REVIEWS_CTE}
SELECT if(rating IN ('1', '2', '3', '4', '5'), rating, 'other') AS stars, count(*) AS reviews,
    count(*) FILTER (score > 0) AS positive, count(*) FILTER (score <= 0) AS negative,
    positive / reviews AS positive_share
FROM scored WHERE {VALID_REVIEW_PREDICATE} AND content <> '' GROUP BY stars
"""

REVIEWS_TO_TAG_CLOUD = f"""
WITH RECURSIVE {SCORED_REVIEWS_CTE}, {_TEXT_NOUN_PAIRS_CTE}, labelled AS (
    SELECT DISTINCT id, book_id, sentiment, name FROM text_pairs JOIN scored ON id = review_id
    WHERE {VALID_REVIEW_PREDICATE})
SELECT name, value, total_count, book_count
FROM {scaled_cloud_sql("labelled", "4 * n + 3 * p + 3 * b", 200)}
"""

ENRICH_REVIEWS = f"""
WITH RECURSIVE {SCORED_REVIEWS_CTE}, {_CONTENT_WORDS_CTE}, {_KEYWORDS_CTE}, {_SUMMARIES_CTE}, {_TEXT_NOUN_PAIRS_CTE},
candidates AS (
    SELECT review_id AS id, keyword AS label, 1 AS source, keyword_rank AS place FROM ranked
    UNION ALL
    SELECT id, name, 2, idx FROM text_pairs LEFT JOIN central USING (id, sent_no)
    WHERE sentence IS NOT NULL OR id NOT IN (SELECT id FROM central)),
{_FINAL_LABELS_CTE}
SELECT review_id, book_id, comment_id, summary, coalesce(keywords, []) AS keywords,
    coalesce(labels, []) AS labels, sentiment
FROM scored JOIN summaries USING (review_id)
LEFT JOIN (SELECT review_id, list(keyword ORDER BY keyword_rank) AS keywords FROM ranked GROUP BY 1)
    USING (review_id)
LEFT JOIN final ON id = review_id
WHERE {VALID_REVIEW_PREDICATE}
"""

NOUN_PAIR_LABELS = """
SELECT row_id, idx::INT AS idx, words[idx] || words[idx + 1] AS label
FROM (SELECT *, generate_subscripts(words, 1) AS idx FROM comment_parses)
WHERE pos[idx] LIKE 'N%' AND pos[idx + 1] LIKE 'N%' AND length(label) BETWEEN 2 AND 8
"""

_ARC_LABELS_CTE = """arc_labels AS (
    SELECT row_id, place, words[arc.idx] AS dependent, words[arc.head] AS head_word, CASE
        WHEN arc.rel IN ('Exp', 'Cont', 'Datv', 'eResu', 'ePurp', 'eCau')
            THEN head_word || dependent
        WHEN arc.rel IN ('Desc', 'mNeg', 'mDegr', 'mMod', 'mFreq', 'mTime', 'mScope', 'mPoss')
            THEN dependent || head_word END AS label,
        list_has_any(keywords, list_append(string_split(label, ''), label)) AS by_char,
        list_has_any(keywords, [label, dependent, head_word]) AS by_word
    FROM (SELECT *, unnest(arcs) AS arc, generate_subscripts(arcs, 1) AS place FROM comment_parses)
    JOIN book_comments USING (row_id)
    WHERE arc.idx > 0 AND arc.head > 0 AND length(label) BETWEEN 2 AND 8
        AND (regexp_matches(pos[arc.idx], '^(N|V|JJ)')
            OR regexp_matches(pos[arc.head], '^(N|V|JJ)')))"""

DEPENDENCY_LABELS = f"""
WITH {_ARC_LABELS_CTE}
SELECT row_id, label, bool_or(by_char) AS by_char, bool_or(by_word) AS by_word
FROM arc_labels WHERE by_char OR by_word GROUP BY row_id, label
"""

MERGE_LABELS = f"""
WITH {_ARC_LABELS_CTE}, candidates AS (
    SELECT row_id AS id, unnest(keywords) AS label, 1 AS source,
        generate_subscripts(keywords, 1) AS place
    FROM book_comments
    UNION ALL SELECT row_id, label, 2, place FROM arc_labels WHERE by_char
    UNION ALL SELECT row_id, label, 3, idx FROM ({NOUN_PAIR_LABELS})),
{_FINAL_LABELS_CTE}
SELECT row_id, coalesce(labels, []) AS labels FROM comment_parses LEFT JOIN final ON id = row_id
WHERE row_id IN (SELECT row_id FROM book_comments)
"""

RELABEL_COMMENTS = f"""
SELECT row_id, merged.labels IS NOT NULL AS relabelled,
    coalesce(merged.labels, book_comments.labels) AS labels
FROM book_comments LEFT JOIN ({MERGE_LABELS}) merged USING (row_id)
"""

REPAIR_FAILED_COMMENTS = f"""
WITH RECURSIVE failed AS (
    SELECT row_id AS id, content FROM book_comments WHERE sentiment = '' AND content <> ''),
{tokenize_sql("failed")}
SELECT row_id, book_id, sentiment = '' AND content <> '' AS repaired,
    CASE WHEN NOT repaired THEN sentiment WHEN score > 0 THEN '正面' ELSE '负面' END AS sentiment
FROM book_comments LEFT JOIN (SELECT id, sum(weight) AS score FROM words GROUP BY id) ON id = row_id
"""
