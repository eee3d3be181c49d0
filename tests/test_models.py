"""Tests for trained models on held-out text and for sketch estimates against exact counts."""

from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod

from reviewloom.jobs import ingest, training
from reviewloom.operators import decision_lists, keyword_graph, sketches
from reviewloom.operators.reviews import from_review_rows
from reviewloom.plans import models
from reviewloom.plans.text import (
    enrich_reviews,
    enrich_reviews_with_arcs,
    summarize_reviews,
)
from tests.builders import NOW, make_comment, collect_dicts, load, make_review, values

CLASSES = ("正面", "负面")


def _assert_accurate(pairs: list[tuple[str, str]]) -> None:
    confusion_matrix = Counter(pairs)
    assert sum(confusion_matrix[label, label] for label in CLASSES) >= 0.75 * len(pairs)
    for label in CLASSES:
        assert confusion_matrix[label, label] >= 0.55 * sum(
            actual == label for actual, _ in pairs
        )


def _word_spans(words: list[str]) -> set:
    return set(pairwise(accumulate(map(len, words), initial=0)))


def test_predicted_sentiment_matches_star_ratings(spark, data_dir):
    rows = load(data_dir, "review_rows")
    predictions = dict(
        values(
            models.predict_review_sentiment(spark, data_dir), "review_id", "sentiment"
        )
    )
    assert len(predictions) == len(rows)
    assert all(
        (predictions[row["review_id"]] == "") == (not row["content"]) for row in rows
    )
    label_by_rating = {"1": "负面", "2": "负面", "4": "正面", "5": "正面"}
    rated_rows = [
        row for row in rows if row["rating"] in label_by_rating and row["content"]
    ]
    _assert_accurate(
        [
            (label_by_rating[row["rating"]], predictions[row["review_id"]])
            for row in rated_rows
        ]
    )


def test_sentiment_cross_validation_accuracy(spark, data_dir):
    predictions_df = models.cross_validate_sentiment(spark, data_dir)
    assert values(predictions_df, "row_id", "fold", "actual") == sorted(
        (row["row_id"], len(row["content"]) % 5, row["sentiment"])
        for row in load(data_dir, "book_comments")
        if row["sentiment"] in CLASSES
    )
    _assert_accurate(values(predictions_df, "actual", "predicted"))


def test_cross_validation_excludes_held_out_fold_from_training(
    store, table, dictionary
):
    held_out_rows = [make_comment(n, "b", [], "负面", content="好") for n in range(20)]
    train_rows = [
        make_comment(20, "b", content="好!"),
        make_comment(21, "b", [], "负面", content="慢!!"),
    ]
    store.append("book_comments", table("book_comments", *held_out_rows, *train_rows))
    predictions_df = training.cross_validate_sentiment(store, dictionary)
    assert set(values(predictions_df.filter("fold = 1"), "predicted")) == {"正面"}
    report_df = store.read("sentiment_accuracy").filter("fold = 1")
    assert values(report_df, "actual", "texts", "accuracy") == [("负面", 20, 0.0)]


def test_out_of_vocabulary_text_gets_majority_class(store, table, dictionary):
    contents = enumerate(["!", "慢", ""])
    reviews_df = table(
        "review_rows", *(make_review(n, "u", "b", content=text) for n, text in contents)
    )
    with pytest.raises(LookupError):
        training.predict_sentiment(store, reviews_df, "review_id", dictionary)
    train_rows = [make_comment(n, "b", content="好 好") for n in (1, 2)]
    train_rows.append(make_comment(3, "b", [], "负面", content="慢"))
    store.append("book_comments", table("book_comments", *train_rows))
    training.train_sentiment(store, dictionary)
    predictions_df = training.predict_sentiment(
        store, reviews_df, "review_id", dictionary
    )
    assert values(predictions_df, "review_id", "sentiment") == [
        (0, "正面"),
        (1, "负面"),
        (2, ""),
    ]


def test_per_fold_rules_match_fit_excluding_that_fold(spark):
    examples_df = spark.range(300).select(
        (col("id") % 5).alias("fold"),
        pmod(F.hash("id"), 3).cast("string").alias("label"),
        decision_lists.features([col("id") % 7], [col("id") % 10]),
    )
    rules_df = decision_lists.fit_rules_by_fold(examples_df)
    columns = ("feature", "label", "confidence")
    for fold in (decision_lists.NO_FOLD, 0, 4):
        expected_df = decision_lists.fit(examples_df.filter(col("fold") != fold))
        assert values(rules_df.filter(col("fold") == fold), *columns) == values(
            expected_df, *columns
        )


def test_segmenter_f1_on_held_out_text(spark, data_dir):
    parses = load(data_dir, "comment_parses")
    expected_words = {
        row["row_id"]: row["words"]
        for row in parses
        if row["words"] and all(row["words"])
    }
    predictions = collect_dicts(models.learn_word_segmenter(spark, data_dir))
    assert sorted(row["row_id"] for row in predictions) == sorted(expected_words)
    correct = total = 0
    for row in predictions:
        words = expected_words[row["row_id"]]
        assert "".join(row["predicted"]) == row["text"] == "".join(words) and all(
            row["predicted"]
        )
        assert row["fold"] == len(row["text"]) % 5
        correct += len(_word_spans(words) & _word_spans(row["predicted"]))
        total += len(words) + len(row["predicted"])
    assert 2 * correct / total >= 0.9


def test_pos_tagger_accuracy_on_held_out_text(spark, data_dir):
    predictions_df = models.learn_pos_tagger(spark, data_dir)
    assert values(predictions_df, "row_id", "idx", "fold", "word", "actual") == sorted(
        (row["row_id"], idx, len("".join(row["words"])) % 5, word, pos)
        for row in load(data_dir, "comment_parses")
        if row["words"]
        and all(row["words"])
        and len(row["pos"] or []) == len(row["words"])
        if None not in row["pos"]
        for idx, (word, pos) in enumerate(zip(row["words"], row["pos"]), 1)
    )
    pairs = values(predictions_df, "actual", "predicted")
    assert sum(actual == predicted for actual, predicted in pairs) >= 0.88 * len(pairs)


def test_arc_parser_f1_on_held_out_text(spark, data_dir):
    scores_df = models.learn_arc_parser(spark, data_dir)
    parsed, predicted, correct = (
        scores_df.groupBy().sum("parsed", "predicted", "correct").first()
    )
    assert 2 * correct / (parsed + predicted) >= 0.85


def test_segmenter_and_tagger_handle_single_edge_case_parse(store, table):
    words = ["a b", "\n", "𠮷庐"]
    parse = {"row_id": 1, "words": words, "pos": ["NN"] * 3}
    parses_df = table("comment_parses", parse, {"row_id": 2})
    assert values(training.train_segmenter(store, parses_df), "words") == [
        list("".join(words))
    ]
    assert values(training.train_tagger(store, parses_df), "predicted") == ["X"] * 3


def test_every_summary_gets_a_well_formed_parse(spark, data_dir):
    summaries = dict(values(summarize_reviews(spark, data_dir), "review_id", "summary"))
    parses = collect_dicts(models.parse_semantic_arcs(spark, data_dir))
    assert sorted(parse["review_id"] for parse in parses) == sorted(summaries)
    for parse in parses:
        word_count = len(parse["words"])
        assert "".join(parse["words"]) == "".join(
            summaries[parse["review_id"]].lower().split()
        )
        assert len(parse["pos"]) == word_count
        assert all(
            1 <= arc["idx"] <= word_count and 0 <= arc["head"] <= word_count
            for arc in parse["arcs"]
        )
    attached_word_count = sum(
        len({arc["idx"] for arc in parse["arcs"]}) for parse in parses
    )
    assert attached_word_count >= 0.9 * sum(len(parse["words"]) for parse in parses)


def test_enrichment_adds_arc_labels_when_parser_is_trained(store, table, dictionary):
    arcs = [(1, 3, "Exp"), (2, 3, "mDegr"), (3, 0, "Root")]
    parse = {
        "row_id": 1,
        "words": ["故事", "很", "好"],
        "pos": ["NN", "AD", "VA"],
        "arcs": [dict(zip(("idx", "head", "rel"), arc)) for arc in arcs],
    }
    training.train_parser(store, table("comment_parses", parse))
    reviews_df = table(
        "review_rows", make_review(1, "u", "b"), make_review(2, "u", "b", content=" ")
    )
    stored_df = ingest.append_comments(
        store, from_review_rows(reviews_df), dictionary, NOW
    )
    assert values(stored_df, "seq", "labels") == [
        (1, ["故事", "好故事", "很好"]),
        (2, []),
    ]


def test_enrichment_prefers_trained_weights_over_lexicon(store, table, dictionary):
    flipped_label_rows = [
        make_comment(1, "b", content="慢"),
        make_comment(2, "b", [], "负面", content="好"),
    ]
    store.append("book_comments", table("book_comments", *flipped_label_rows))
    training.train_sentiment(store, dictionary)
    rows = [
        make_review(n, "u", "b", content=text)
        for n, text in enumerate(["很慢", "很好", ""])
    ]
    reviews_df = from_review_rows(table("review_rows", *rows))
    stored_df = ingest.append_comments(store, reviews_df, dictionary, NOW)
    assert values(stored_df, "seq", "sentiment") == [(0, "正面"), (1, "负面"), (2, "")]


def test_arc_labels_extend_baseline_enrichment(spark, data_dir):
    baseline = {
        row["review_id"]: row for row in collect_dicts(enrich_reviews(spark, data_dir))
    }
    arc_rows = collect_dicts(enrich_reviews_with_arcs(spark, data_dir))
    extended_count = 0
    assert len(arc_rows) == len(baseline)
    for row in arc_rows:
        labels = row.pop("labels")
        baseline_labels = baseline[row["review_id"]].pop("labels")
        assert row == baseline[row["review_id"]]
        keywords = [word for word in row["keywords"] if 2 <= len(word) <= 8]
        assert (
            labels[: len(keywords)] == keywords
            and len(set(labels)) == len(labels) <= 10
        )
        assert set("".join(labels[len(keywords) :])) <= set(row["summary"].lower())
        extended_count += len(labels) > len(baseline_labels)
    assert extended_count >= 0.1 * len(arc_rows)


def test_keyword_scores_average_one_and_isolated_node_keeps_base_score(table):
    keyword_lists = [
        ["a", "b", "b", None],
        ["a", "c"],
        ["a", ""],
        ["alone", "alone"],
        None,
    ]
    comments_df = table(
        "book_comments",
        *(make_comment(n, "b", keywords) for n, keywords in enumerate(keyword_lists)),
    )
    ranked = {
        row["keyword"]: row
        for row in collect_dicts(keyword_graph.rank_corpus_keywords(comments_df, 3))
    }
    assert ranked.pop("alone") == {"keyword": "alone", "score": 0.15, "neighbours": 0}
    assert sum(row["score"] for row in ranked.values()) == pytest.approx(4)
    assert ranked["a"]["neighbours"] == 3


def test_estimated_books_per_tag_is_close_to_exact_count(spark, data_dir):
    books_by_tag, counts = defaultdict(set), Counter()
    for row in load(data_dir, "book_comments"):
        for label in (label for label in row["labels"] or [] if label is not None):
            books_by_tag[label].add(row["book_id"])
            counts[label] += 1
    estimates = collect_dicts(models.approx_tag_reach(spark, data_dir))
    assert {row["tag"]: row["total_count"] for row in estimates} == counts
    for row in estimates:
        assert row["approx_books"] == pytest.approx(
            len(books_by_tag[row["tag"]]), rel=0.05, abs=1
        )


def test_estimated_books_per_tag_is_accurate_at_high_cardinality(spark):
    df = spark.range(400_000).selectExpr(
        "string(id div 2) AS book_id", "array('x') AS labels"
    )
    assert values(sketches.estimate_books_per_tag(df), "approx_books") == [
        pytest.approx(2e5, rel=0.05)
    ]


def _assert_top_keywords(estimates: list[tuple[str, int]], counts: Counter) -> None:
    error_bound = counts.total() / 5000
    estimate_by_name = dict(estimates)
    assert len(estimates) == len(estimate_by_name) == min(100, len(counts))
    assert all(
        name in counts and abs(counts[name] - count) <= error_bound
        for name, count in estimates
    )
    max_excluded_count = max(
        (count for name, count in counts.items() if name not in estimate_by_name),
        default=0,
    )
    assert (
        max_excluded_count
        <= min(counts[name] for name in estimate_by_name) + 2 * error_bound
    )


def test_estimated_top_keywords_are_within_error_bound(spark, data_dir):
    keyword_lists = (row["keywords"] or [] for row in load(data_dir, "book_comments"))
    counts = Counter(
        word for keywords in keyword_lists for word in keywords if word is not None
    )
    estimates_df = models.approx_top_keywords(spark, data_dir)
    _assert_top_keywords(values(estimates_df, "name", "approx_count"), counts)


def test_top_keywords_handle_long_tail_distribution(spark):
    keywords_expr = "array(string(id), if(id % 3 = 0, 'hot', NULL)) AS keywords"
    df = spark.range(300_000).selectExpr(keywords_expr)
    counts = Counter(map(str, range(300_000))) + Counter(hot=100_000)
    _assert_top_keywords(
        values(sketches.estimate_top_keywords(df), "name", "approx_count"), counts
    )


def test_top_keyword_counts_are_exact_far_below_error_bound(spark):
    keywords_expr = (
        "array(if(id % 100 = 0, 'word' || id div 100 % 200, string(id))) AS keywords"
    )
    estimates_df = sketches.estimate_top_keywords(
        spark.range(300_000).selectExpr(keywords_expr)
    )
    assert values(estimates_df, "approx_count") == [15] * 100
