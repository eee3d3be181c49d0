"""Tests that physical plans retain the optimizations needed for large and skewed data."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, spark_partition_id

from reviewloom.jobs import pages
from reviewloom.operators import joins
from reviewloom.operators.comments import paginate_comments
from reviewloom.operators.enrichment import enrich
from reviewloom.operators.joins import filter_by_ids, skew_join
from reviewloom.operators.ranking import with_row_number
from reviewloom.plans import browse, clouds, ingest, maintenance, text, writing
from reviewloom.sources.tables import read_table
from tests.builders import NOW, book, make_comment, values


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        browse.book_profiles,
        browse.lookup_by_id,
        browse.page_comments,
        browse.search_books,
        clouds.author_tag_clouds,
        ingest.remap_book_ids,
        ingest.resolve_book_id_chains,
        maintenance.delete_side_effects,
        text.merge_labels,
        writing.book_tag_prompts,
        writing.build_writing_requests,
        writing.render_prompts,
    ],
)
def test_relational_queries_use_equi_joins_and_no_python_udfs(
    spark, data_dir, plan_of, query
):
    assert not re.search("Python|Cartesian|NestedLoop", plan_of(query(spark, data_dir)))


def test_clouds_prune_columns_and_limit_before_shuffle(spark, data_dir, plan_of):
    per_book_plan = plan_of(clouds.book_tag_clouds_scaled(spark, data_dir))
    assert "ReadSchema: struct<book_id:string,labels:array<string>>" in per_book_plan
    assert re.search(r"WindowGroupLimit .* 50, Partial", per_book_plan)
    global_plan = plan_of(clouds.keyword_cloud(spark, data_dir))
    assert (
        "TakeOrderedAndProject" in global_plan
        and "rangepartitioning" not in global_plan
    )


def test_enrichment_runs_in_single_pass_without_shuffle(
    spark, data_dir, plan_of, dictionary
):
    enriched_df = enrich(read_table(spark, data_dir, "review_rows"), dictionary)
    plan = plan_of(
        enriched_df.filter("sentiment <> ''").select(explode("labels"), "summary")
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_id_filter_is_pushed_down_to_scan(spark, data_dir, plan_of):
    filtered_df = filter_by_ids(
        read_table(spark, data_dir, "book_comments"), "book_id", ["a", "b"]
    )
    assert "PushedFilters: [In(book_id, [a,b])]" in plan_of(filtered_df)


def test_pages_push_book_id_filter_down_to_comment_scans(
    store, table, settings, plan_of
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 999,
        }
    )
    store.append("books", table("books", book(1, "a"), book(2, "b"), book(3, "c")))
    store.append(
        "book_comments",
        table("book_comments", make_comment(1, "a", ["x"]), make_comment(2, "c")),
    )
    requests_sql = "SELECT *, 'all' AS sentiment_filter, '1' AS page, '9' AS per_page FROM VALUES {}"
    requests_df = store.spark.sql(
        requests_sql.format("(1, 'a'), (2, 'b') AS asked(request_id, book_id)")
    )
    paginated_df = paginate_comments(
        requests_df, store.read("books"), store.read("book_comments")
    )
    book_pages_df = pages.get_book_pages(store, ["a", "b"], NOW)
    assert values(book_pages_df, "book_id", "preview", "tags") == [
        ("a", ["text 1"], ["x"]),
        ("b", [], []),
    ]
    for result_df in (paginated_df, book_pages_df):
        scans = [
            line for line in plan_of(result_df).splitlines() if "content:string" in line
        ]
        assert scans and all("In(book_id, [a,b])" in scan for scan in scans)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skewed_join_key_is_split_even_between_aggregations(
    spark, settings, plan_of, how
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    skewed_df = spark.range(60_000).selectExpr("if(id % 10 > 0, 0, id) AS key", "id")
    counts_df = spark.range(100).groupBy((col("id") % 50).alias("key")).count()
    joined_df = skew_join(skewed_df, counts_df, "key", how)
    result_df = joined_df.groupBy("key").agg(
        *(F.sum(column) for column in joined_df.columns[1:])
    )
    result_df.collect()
    assert "skew=true" in plan_of(result_df)


@pytest.mark.parametrize(("limit", "broadcast"), [(200_000, True), (100_000, False)])
def test_broadcasts_only_when_measured_size_is_within_limit(
    spark, settings, plan_of, monkeypatch, limit, broadcast
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "1"})
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    right_df = joins.broadcast_if_small(
        spark.range(100).withColumn("text", lit("x" * 1000))
    )
    joined_df = skew_join(spark.range(1000), right_df, "id")
    assert ("BroadcastHashJoin" in plan_of(joined_df)) == broadcast
    assert joined_df.count() == 100


def test_row_number_spreads_skewed_group_across_partitions(spark):
    skewed_df = spark.range(30_000).selectExpr(
        "if(id < 29000, 'hot', string(id % 7)) AS key", "id"
    )
    numbered_df = with_row_number(skewed_df, [desc("id")], ["key"], size_into="size")
    hot_key_df = numbered_df.withColumn("task", spark_partition_id()).filter(
        "key = 'hot'"
    )
    assert values(hot_key_df, "id", "position", "size") == [
        (n, 29_000 - n, 29_000) for n in range(29_000)
    ]
    assert len(set(values(hot_key_df, "task"))) > 1
