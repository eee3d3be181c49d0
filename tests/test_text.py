"""Tests for tokenization, keyword extraction, summarization, labelling and sentiment."""

import random

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from reviewloom.functions import measures
from reviewloom.functions.labels import LabelRules
from reviewloom.functions.segmentation import build_index, segment
from reviewloom.functions.segmentation import segment
from reviewloom.operators import enrichment, labelling
from reviewloom.operators.dictionary import Dictionary, parse_stop_words
from reviewloom.plans.text import lexicon_sentiment
from reviewloom.sources.documents import read_lines
from tests import brute_force
from tests.builders import (
    LEXICON,
    make_comment,
    collect_dicts,
    load,
    make_dictionary,
    values,
)

LEXICON_BY_WORD = {entry["word"]: entry for entry in LEXICON}
STOP_WORDS = {"很", "的", "The"}
TEXT_FRAGMENTS = [
    *LEXICON_BY_WORD,
    *"故事情节好的。。，!\n 1３〇々😀",
    "CAFÉ",
    "The",
    "卡拉",
    chr(0x3000),
    chr(0x1F),
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "。。。。。。。。。。。。",
    "……",
    " 很好。真好。 ",
    "好" * 5001,
]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    sizes = [rng.randrange(60) for _ in range(150)] + [30_000]
    return EDGE_CASE_TEXTS + [
        "".join(rng.choices(TEXT_FRAGMENTS, k=size)) for size in sizes
    ]


@pytest.fixture(scope="module")
def rows(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "id long, content string")


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2)).map("".join),
        min_size=1,
    )
)
def test_batch_measures_match_per_text_brute_force(batch):
    lexicon_rows = [
        (e["word"], e["pos"] or "X", 0, True, e["word"] in STOP_WORDS) for e in LEXICON
    ]
    stop_word_rows = [
        (word, "X", 0, False, True) for word in STOP_WORDS - set(LEXICON_BY_WORD)
    ]
    columns = ["word", "pos", "weight", "in_lexicon", "is_stop"]
    tokens = segment(
        batch, build_index(pd.DataFrame(lexicon_rows + stop_word_rows, columns=columns))
    )

    token_measures = (
        measures.TOKEN_SENTENCE_INDICES,
        measures.TOKENS,
        measures.POS_TAGS,
    )
    batch_token_fields = zip(
        *(measure.compute(tokens).to_pylist() for measure in token_measures)
    )
    batch_keywords = measures.top_keywords(5).compute(tokens).to_pylist()
    for text, token_fields, keywords in zip(
        batch, batch_token_fields, batch_keywords, strict=True
    ):
        assert list(zip(*token_fields)) == brute_force.tokenize(text, LEXICON_BY_WORD)
        assert [tuple(k.values()) for k in keywords] == brute_force.keywords(
            text, LEXICON_BY_WORD, STOP_WORDS
        )


def test_tokenize_matches_brute_force(rows, texts, dictionary):
    expected = [
        (text_id, idx, *token)
        for text_id, text in enumerate(texts)
        for idx, token in enumerate(
            brute_force.tokenize(text or "", LEXICON_BY_WORD), 1
        )
    ]
    tokens_df = enrichment.tokenize(rows, dictionary)
    assert values(tokens_df, "id", "idx", "sent_no", "word", "pos") == expected


def test_enrich_matches_brute_force(rows, texts, dictionary):
    enriched_rows = collect_dicts(enrichment.enrich(rows, dictionary))
    assert len(enriched_rows) == len(texts)
    for row in enriched_rows:
        text = texts[row["id"]] or ""
        keywords = [
            word for word, _ in brute_force.keywords(text, LEXICON_BY_WORD, STOP_WORDS)
        ]
        summary = brute_force.summary(text, LEXICON_BY_WORD, STOP_WORDS)
        tokens = brute_force.tokenize(summary, LEXICON_BY_WORD)
        noun_pairs = [
            a[1] + b[1] for a, b in zip(tokens, tokens[1:]) if a[2][0] == b[2][0] == "N"
        ]
        labels = [
            label
            for label in dict.fromkeys(keywords + noun_pairs)
            if 2 <= len(label) <= 8
        ]
        weights = [
            LEXICON_BY_WORD.get(t[1], {}).get("weight")
            for t in brute_force.tokenize(text, LEXICON_BY_WORD)
        ]
        sentiment = (
            "" if not text else "正面" if sum(filter(None, weights)) > 0 else "负面"
        )
        assert (row["keywords"], row["summary"]) == (keywords, summary)
        assert (row["labels"], row["sentiment"]) == (labels[:10], sentiment)


def test_dictionary_over_broadcast_limit_raises(spark):
    with pytest.raises(ValueError, match="max_bytes"):
        make_dictionary(spark, max_bytes=100)


def test_sentiment_is_independent_of_other_rows_in_batch(spark, dictionary):
    for other_rows in ([], [("café",)]):
        df = spark.createDataFrame(
            [("卡拉OKCafé",), *other_rows], "content string"
        ).coalesce(1)
        assert set(values(enrichment.enrich(df, dictionary), "sentiment")) == {"正面"}


def test_segmentation_error_yields_empty_values_for_failing_row_only(
    spark, dictionary, monkeypatch
):
    def failing_segment(texts, index):
        if "坏故事" in texts:
            raise RuntimeError("made up for the test")
        return segment(texts, index)

    monkeypatch.setattr("reviewloom.operators.dictionary.segment", failing_segment)
    df = spark.createDataFrame([("坏故事",), ("好故事",)], "content string").coalesce(1)
    enriched_df = enrichment.enrich(df, dictionary)
    assert values(enriched_df, "summary", "labels", "sentiment") == [
        ("", [], ""),
        ("好故事", ["故事"], "正面"),
    ]


def test_empty_lexicon_yields_one_token_per_han_character(spark, table):
    df = spark.createDataFrame([("故事 Ab1",)], "content string")
    tokens_df = enrichment.tokenize(df, Dictionary(table("lexicon")))
    assert values(tokens_df, "idx", "word", "pos") == [
        (1, "故", "X"),
        (2, "事", "X"),
        (3, "ab1", "X"),
    ]


def test_invalid_utf8_row_is_kept_with_empty_values(spark, dictionary):
    # The first value is deliberately invalid UTF-8.
    raw_df = spark.createDataFrame(
        [(1, b"\xe5\xa5\xbd\xff"), (2, "好".encode())], "id int, raw binary"
    )
    enriched_df = enrichment.enrich(
        raw_df.withColumn("content", col("raw").cast("string")), dictionary
    )
    assert values(enriched_df, "id", "summary", "keywords", "labels", "sentiment") == [
        (1, "", [], [], ""),
        (2, "好", ["好"], [], "正面"),
    ]


def test_lexicon_sentiment_agrees_with_most_star_ratings(spark, data_dir):
    expected_by_rating = {"1": "负面", "2": "负面", "4": "正面", "5": "正面"}
    predictions = dict(
        values(lexicon_sentiment(spark, data_dir), "review_id", "sentiment")
    )
    rated_reviews = [
        r
        for r in load(data_dir, "review_rows")
        if r["rating"] in expected_by_rating and r["content"]
    ]
    assert sum(
        predictions[r["review_id"]] == expected_by_rating[r["rating"]]
        for r in rated_reviews
    ) >= 0.75 * len(rated_reviews)


def test_stop_words_are_stripped_but_not_normalised(spark, tmp_path):
    path = tmp_path / "stop.txt"
    path.write_bytes(f"的\r\n{chr(0x3000)}的\t\r\n\r\n\\n\r\nA b\rc\nthe".encode())
    assert values(parse_stop_words(read_lines(spark, str(path))), "word") == [
        "A b\rc",
        "\\n",
        "the",
        "的",
    ]


def _make_parse_row(row_id, words, pos, *arcs):
    arcs = [dict(zip(("idx", "head", "rel"), arc)) for arc in arcs]
    return {"row_id": row_id, "words": words, "pos": pos, "arcs": arcs}


POSITIVE_PARSE = (
    ["故事", "情节", "很", "好"],
    ["NN", "NN", "AD", "VA"],
    *[(1, 2, "Desc"), (2, 4, "Exp"), (3, 4, "mDegr"), (4, 0, "Root")],
)


@pytest.mark.parametrize(
    ("keywords", "rules", "expected"),
    [
        (["情节", "好"], LabelRules(), ["情节", "好情节", "很好", "故事情节"]),
        (["情节"], LabelRules(), ["情节", "故事情节"]),
        (["情节"], LabelRules(match="word"), ["情节", "故事情节", "好情节"]),
        ([None, "甲，乙", " a"], LabelRules(separator="-"), [" a", "故事-情节"]),
        (None, LabelRules(), ["故事情节"]),
        (["情节", "好"], LabelRules(per_text=2), ["情节", "好情节"]),
    ],
)
def test_merge_labels_orders_keywords_then_arcs_then_noun_pairs(
    table, keywords, rules, expected
):
    parses_df = table("comment_parses", _make_parse_row(1, *POSITIVE_PARSE))
    comments_df = table("book_comments", make_comment(1, "b", keywords))
    merged_df = labelling.merge_labels(parses_df, comments_df, rules)
    assert values(merged_df, "labels") == [expected]


def test_malformed_parses_yield_no_labels_without_raising(table):
    invalid_arcs = [
        (1, 9, "Exp"),
        (-1, 1, "Exp"),
        (1, None, "Exp"),
        (0, 1, "Exp"),
        (1, 2, None),
    ]
    parses_df = table(
        "comment_parses",
        _make_parse_row(1, ["好", "书"], ["VA"], *invalid_arcs),
        _make_parse_row(2, ["好", None], ["NN", "NN"], (1, 2, "Desc")),
        _make_parse_row(3, [], []),
        {"row_id": 4},
        {"row_id": 5, "words": ["好"], "pos": ["NN", "NN"], "arcs": [None]},
    )
    comments_df = table(
        "book_comments", *(make_comment(row_id, "b", ["好"]) for row_id in range(1, 6))
    )
    assert values(labelling.merge_labels(parses_df, comments_df), "labels") == [[]] * 5
    assert labelling.extract_dependency_labels(parses_df, comments_df).isEmpty()
    assert labelling.extract_noun_pair_labels(parses_df).isEmpty()
