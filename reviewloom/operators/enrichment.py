"""Text analysis of reviews: tokens, keywords, summaries, labels and sentiment.

Each result depends on a single text, so every operator is map-only with no shuffle. Popular books
and heavily duplicated texts therefore cannot cause data skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    arrays_zip,
    col,
    get,
    posexplode,
    try_validate_utf8,
    when,
)

from reviewloom.functions import labels, measures, summaries
from reviewloom.functions.arrays import bind_once, or_empty
from reviewloom.functions.labels import DEFAULT_RULES, LabelRules
from reviewloom.functions.text import is_valid_text
from reviewloom.operators.dictionary import Dictionary
from reviewloom.schemas import NEGATIVE, POSITIVE, UNCLASSIFIED

KEYWORDS_PER_TEXT = 5
SENTENCES_PER_SUMMARY = 2


def score_to_sentiment(score: Column, readable: Column) -> Column:
    """Classify scores above 0 as positive and the rest as negative. Invalid text is unclassified."""
    return when(~readable, UNCLASSIFIED).when(score > 0, POSITIVE).otherwise(NEGATIVE)


def tokenize(df: DataFrame, dictionary: Dictionary, text: str = "content") -> DataFrame:
    """Explode the text column into one row per token: 1-based `idx` and `sent_no`, `word` and `pos`."""
    scanned = dictionary.scan(
        df,
        text,
        sent_no=measures.TOKEN_SENTENCE_INDICES,
        word=measures.TOKENS,
        pos=measures.POS_TAGS,
    )
    passthrough_cols = df.drop(text).columns
    tokens = posexplode(arrays_zip("sent_no", "word", "pos")).alias("index", "token")
    idx = (col("index") + 1).alias("idx")
    return scanned.select(*passthrough_cols, tokens).select(
        *passthrough_cols, idx, "token.*"
    )


def rank_keywords(
    df: DataFrame,
    dictionary: Dictionary,
    text: str = "content",
    count: int = KEYWORDS_PER_TEXT,
) -> DataFrame:
    """Explode the text column into one row per keyword: `keyword_rank`, `keyword` and `score`."""
    scanned = dictionary.scan(df, text, ranked=measures.top_keywords(count))
    passthrough_cols = df.drop(text).columns
    exploded = scanned.select(
        *passthrough_cols, posexplode("ranked").alias("index", "entry")
    )
    return exploded.select(
        *passthrough_cols, (col("index") + 1).alias("keyword_rank"), "entry.*"
    )


def summarize(
    df: DataFrame,
    dictionary: Dictionary,
    text: str = "content",
    num_sentences: int = SENTENCES_PER_SUMMARY,
) -> DataFrame:
    """Add `summary`: the most central sentences in their original order, or the full text if short."""
    scanned = dictionary.scan(df, text, _chosen=measures.top_sentences(num_sentences))
    summary = summaries.summary(col(text), col("_chosen"))
    return scanned.withColumn("summary", summary).drop("_chosen")


def with_lexicon_sentiment(
    df: DataFrame, dictionary: Dictionary, text: str = "content"
) -> DataFrame:
    """Add `score`, the sum of the tokens' lexicon weights, and the resulting `sentiment`."""
    scored = dictionary.scan(df, text, score=measures.POLARITY)
    return scored.withColumn(
        "sentiment", score_to_sentiment(col("score"), is_valid_text(text))
    )


def extract_noun_phrases(
    df: DataFrame, dictionary: Dictionary, text: str = "content"
) -> DataFrame:
    """Add `labels`, the distinct noun pairs in the full text, and `sentiment`."""
    features = {
        "_words": measures.TOKENS,
        "_pos": measures.POS_TAGS,
        "_score": measures.POLARITY,
    }
    pairs = labels.extract_noun_pairs(col("_words"), col("_pos"))
    output_cols = {
        "labels": array_distinct(pairs["label"]),
        "sentiment": score_to_sentiment(col("_score"), is_valid_text(text)),
    }
    return (
        dictionary.scan(df, text, **features).withColumns(output_cols).drop(*features)
    )


def enrich(
    df: DataFrame,
    dictionary: Dictionary,
    text: str = "content",
    rules: LabelRules = DEFAULT_RULES,
) -> DataFrame:
    """Add or replace `summary`, `keywords`, `labels` and `sentiment` in one pass over the text.

    Labels are the keywords followed by the summary's noun pairs; `relabel` adds labels from
    semantic arcs once the summaries are parsed. Rows whose text is null, empty or malformed
    Unicode, or whose analysis fails, are kept with empty values.
    """
    features = {
        "_words": measures.TOKENS,
        "_pos": measures.POS_TAGS,
        "_sentences": measures.TOKEN_SENTENCE_INDICES,
        "_ranked": measures.top_keywords(KEYWORDS_PER_TEXT),
        "_chosen": measures.top_sentences(SENTENCES_PER_SUMMARY),
        "_score": measures.POLARITY,
    }
    words, pos, sentence_indices, ranked_keywords, summary_indices, score = map(
        col, features
    )
    content = when(score.isNotNull(), try_validate_utf8(text))
    keywords = or_empty(ranked_keywords["keyword"])
    summary_pairs = bind_once(
        summaries.is_abridged(content, summary_indices),
        lambda abridged: F.filter(
            labels.extract_noun_pairs(words, pos, rules),
            lambda pair: ~abridged
            | array_contains(summary_indices, get(sentence_indices, pair["idx"])),
        ),
    )
    output_cols = {
        "summary": summaries.summary(content, summary_indices),
        "keywords": keywords,
        "labels": labels.final_labels(keywords, summary_pairs["label"], rules=rules),
        "sentiment": score_to_sentiment(score, is_valid_text(content)),
    }
    return (
        dictionary.scan(df, text, **features).withColumns(output_cols).drop(*features)
    )
