"""DuckDB reference SQL for the model queries that have exact results."""

from reviewloom.plans.shared_sql import tokenize_sql

TRAIN_SENTIMENT_WEIGHTS = f"""
WITH RECURSIVE classed AS (
    SELECT row_id AS id, content, sentiment FROM book_comments WHERE sentiment IN ('正面', '负面')),
{tokenize_sql("classed")}, counts AS (
    SELECT word, count(*) FILTER (sentiment = '正面') AS positive_count,
        count(*) FILTER (sentiment = '负面') AS negative_count
    FROM words JOIN classed USING (id) GROUP BY word)
SELECT *, ln((positive_count + 1) / sum(positive_count + 1) OVER ())
    - ln((negative_count + 1) / sum(negative_count + 1) OVER ()) AS weight
FROM counts
"""

_PAGERANK_ITERATIONS_CTE = ", ".join(f"""scores_{step + 1} AS (
    SELECT v AS keyword, 0.15 + 0.85 * sum(score * w / total) AS score, count(*) AS neighbours
    FROM edges JOIN scores_{step} ON keyword = u GROUP BY v)""" for step in range(20))

RANK_CORPUS_KEYWORDS = f"""
WITH uses AS (SELECT row_id, unnest(list_distinct(keywords)) AS keyword FROM book_comments),
edges AS (
    SELECT a.keyword AS u, b.keyword AS v, count(*) AS w,
        sum(count(*)) OVER (PARTITION BY a.keyword) AS total
    FROM uses a JOIN uses b ON a.row_id = b.row_id AND a.keyword <> b.keyword GROUP BY u, v),
scores_0 AS (SELECT DISTINCT keyword, 1::DOUBLE AS score FROM uses), {_PAGERANK_ITERATIONS_CTE}
SELECT keyword, coalesce(scores_20.score, 0.15) AS score, coalesce(neighbours, 0) AS neighbours
FROM scores_0 LEFT JOIN scores_20 USING (keyword)
"""
