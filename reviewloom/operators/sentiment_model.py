"""Multinomial naive Bayes sentiment (McCallum and Nigam, 1998) as a table of word weights.

Fitting is one count by word and scoring is one join, so the vocabulary can be any size. The row
with a null word holds the class bias, fitted and applied as a token that occurs once in every text.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_remove,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    ln,
    map_from_entries,
    nullif,
    sequence,
    struct,
    when,
)

from reviewloom.functions.measures import WORDS
from reviewloom.functions.text import is_valid_text
from reviewloom.operators.decision_lists import NUM_FOLDS, assign_fold
from reviewloom.operators.dictionary import Dictionary
from reviewloom.operators.enrichment import score_to_sentiment
from reviewloom.operators.joins import broadcast_if_small, skew_join
from reviewloom.schemas import NEGATIVE, POSITIVE
from reviewloom.session import materialize

_BIAS_TOKEN = ""  # cannot collide with a real word, which is never empty
_COUNT_COLUMNS = ("positive_count", "negative_count")
_WEIGHT_SCALE = 10**9


def classed(comments: DataFrame) -> DataFrame:
    """Keep the comments labelled positive or negative, which can be used for training."""
    return comments.filter(col("sentiment").isin(POSITIVE, NEGATIVE))


def fit_weights(comments: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Return each `word` with its per-class counts and its log-odds `weight`."""
    counts = _count_words(_words(classed(comments), dictionary, "sentiment"))
    weights = _with_weights(materialize(counts).withColumn("fold", lit(0)))
    return weights.select(
        nullif("word", lit(_BIAS_TOKEN)).alias("word"), *_COUNT_COLUMNS, "weight"
    )


def classify(
    texts: DataFrame, key: str, weights: DataFrame, dictionary: Dictionary
) -> DataFrame:
    """Predict `(key, sentiment)` for each `content`, using any `(word, weight)` table."""
    flagged = texts.withColumn("readable", is_valid_text("content"))
    words = _words(flagged, dictionary, key, "readable")
    scores = _compute_scores(words, weights.fillna({"word": _BIAS_TOKEN}), ["word"])
    return scores.select(
        key, score_to_sentiment(col("score"), col("readable")).alias("sentiment")
    )


def cross_validate(comments: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Return the `actual` and out-of-fold `predicted` class of each labelled comment.

    All five models share one word count: a fold's training counts are the sum of the other four's.
    """
    texts = classed(comments).withColumn("fold", assign_fold("content"))
    words = _words(texts, dictionary, "row_id", "fold", "sentiment")
    other_folds = array_remove(sequence(lit(0), lit(NUM_FOLDS - 1)), col("fold"))
    training_counts = (
        _count_words(words, ["fold"])
        .withColumn("fold", explode(other_folds))
        .groupBy("fold", "word")
        .agg(*(F.sum(count_col).alias(count_col) for count_col in _COUNT_COLUMNS))
    )
    scores = _compute_scores(
        words, _with_weights(materialize(training_counts)), ["fold", "word"]
    )
    predicted = score_to_sentiment(col("score"), readable=lit(True))
    return scores.select(
        "row_id", "fold", col("sentiment").alias("actual"), predicted.alias("predicted")
    )


def accuracy(predictions: DataFrame) -> DataFrame:
    """Compute prediction accuracy per fold and actual class."""
    total = count("*")
    correct = count_if(col("predicted") == col("actual"))
    return predictions.groupBy("fold", "actual").agg(
        total.alias("texts"),
        correct.alias("correct"),
        (correct / total).alias("accuracy"),
    )


def _words(
    texts: DataFrame, dictionary: Dictionary, *passthrough_cols: str
) -> DataFrame:
    tokenized = dictionary.scan(
        texts.select(*passthrough_cols, "content"), "content", words=WORDS
    )
    return tokenized.select(
        *passthrough_cols, explode(array_append("words", _BIAS_TOKEN)).alias("word")
    )


def _count_words(words: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    return words.groupBy(*group_by, "word").agg(
        count_if(col("sentiment") == POSITIVE).alias("positive_count"),
        count_if(col("sentiment") == NEGATIVE).alias("negative_count"),
    )


def _with_weights(counts: DataFrame) -> DataFrame:
    """Add each word's `weight` within its `fold`, with add-one smoothing."""
    is_word = col("word") != _BIAS_TOKEN
    sums = struct(
        *(F.sum(col(count_col) + 1).alias(count_col) for count_col in _COUNT_COLUMNS)
    )
    per_fold = counts.filter(is_word).groupBy("fold").agg(sums.alias("sums"))
    totals = per_fold.agg(
        map_from_entries(collect_list(struct("fold", "sums")))
    ).scalar()

    def log_likelihood(count_col: str) -> Column:
        total = when(is_word, totals[col("fold")][count_col]).otherwise(1)
        return ln((col(count_col) + 1) / total)

    return counts.withColumn(
        "weight", log_likelihood("positive_count") - log_likelihood("negative_count")
    )


def _compute_scores(
    words: DataFrame, weights: DataFrame, join_keys: list[str]
) -> DataFrame:
    # Integer sums do not depend on row order, so identical texts get identical scores.
    scaled_weights = weights.select(
        *join_keys, (col("weight") * _WEIGHT_SCALE).cast("long").alias("units")
    )
    return (
        skew_join(words, broadcast_if_small(scaled_weights), join_keys, "left")
        .groupBy(*words.drop("word").columns)
        .agg(F.sum("units").alias("score"))
    )
