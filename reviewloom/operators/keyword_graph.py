"""Corpus-wide keyword ranking using TextRank over the keyword co-occurrence graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    count_if,
    explode_outer,
    lit,
    monotonically_increasing_id,
)

from reviewloom.operators.clouds import mentions
from reviewloom.operators.joins import choose_join_hint, skew_join
from reviewloom.session import materialize, scratch_table, get_parallelism

DAMPING_FACTOR = 0.85
BASE_SCORE = 0.15
NUM_ITERATIONS = 20


def build_cooccurrence_edges(comments: DataFrame) -> DataFrame:
    """Return `(keyword, neighbour, weight)` edges in both directions, weighted by shared comments.

    Every keyword also gets a zero-weight self-loop so that isolated nodes are kept. Edges are
    generated from each comment's short keyword list and partially aggregated before the shuffle.
    """
    keyword_lists = comments.select(
        array_distinct(array_compact("keywords")).alias("keywords")
    )
    return (
        mentions(keyword_lists, "keywords")
        .select(
            col("name").alias("keyword"), explode_outer("keywords").alias("neighbour")
        )
        .groupBy("keyword", "neighbour")
        .agg(count_if(col("keyword") != col("neighbour")).alias("weight"))
    )


def rank_corpus_keywords(
    comments: DataFrame, iterations: int = NUM_ITERATIONS
) -> DataFrame:
    """Return each `keyword` with its centrality `score` and its number of `neighbours`.

    Iterations run on numeric node ids. Edges are range-partitioned and sorted by destination node,
    so most nodes are aggregated within one task while high-degree nodes are split across tasks.
    If the nodes are small enough to broadcast, the edges are not reshuffled between iterations.
    """
    keyword_edges = materialize(build_cooccurrence_edges(comments))
    nodes = materialize(
        keyword_edges.groupBy("keyword")
        .agg(
            F.sum("weight").alias("total"),
            count_if(col("weight") > 0).alias("neighbours"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    join_hint = choose_join_hint(nodes)
    source_nodes = nodes.select("keyword", "node", "total").toDF(
        "neighbour", "source", "total"
    )
    edges_with_source = skew_join(
        keyword_edges.filter(col("weight") > 0), join_hint(source_nodes), "neighbour"
    )
    partitioned_edges = (
        skew_join(
            edges_with_source, join_hint(nodes.select("keyword", "node")), "keyword"
        )
        .select("source", "node", (col("weight") / col("total")).alias("share"))
        .repartitionByRange(get_parallelism(comments.sparkSession), "node", "source")
        .sortWithinPartitions("node")
    )

    scores = nodes.select("node", lit(1.0).alias("score"))
    score_expr = (
        BASE_SCORE + DAMPING_FACTOR * F.sum(col("score") * col("share"))
    ).alias("score")
    with scratch_table(partitioned_edges) as edges:
        for _ in range(iterations):
            contributions = edges.join(
                join_hint(scores.toDF("source", "score")), "source"
            )
            scores = materialize(contributions.groupBy("node").agg(score_expr))
    ranked = nodes.join(scores, "node", "left").fillna({"score": BASE_SCORE})
    return ranked.select("keyword", "score", "neighbours")
