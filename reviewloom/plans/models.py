"""Queries that train models on the stored data or approximate expensive aggregations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from reviewloom.functions.arrays import or_empty
from reviewloom.jobs import training
from reviewloom.operators import enrichment, keyword_graph, sketches
from reviewloom.plans.inputs import load_dictionary, load_lexicon, load_review_texts
from reviewloom.sources.store import Store
from reviewloom.sources.tables import read_table


def train_sentiment_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a naive Bayes model on the stored sentiments and return its word weights."""
    store = Store.scratch(spark, data_dir)
    weights = training.train_sentiment(store, load_lexicon(spark, data_dir))
    return weights.filter(col("word").isNotNull())


def predict_review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each incoming review's sentiment with a model trained on the stored comments."""
    store = Store.scratch(spark, data_dir)
    dictionary = load_lexicon(spark, data_dir)
    training.train_sentiment(store, dictionary)
    return training.predict_sentiment(
        store, load_review_texts(spark, data_dir), "review_id", dictionary
    )


def cross_validate_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comment's stored sentiment alongside its out-of-fold prediction."""
    store = Store.scratch(spark, data_dir)
    return training.cross_validate_sentiment(store, load_lexicon(spark, data_dir))


def learn_word_segmenter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a word segmenter; return the out-of-fold segmentation of each parsed text."""
    store = Store.scratch(spark, data_dir)
    return training.train_segmenter(store, store.read("comment_parses")).select(
        "row_id",
        "fold",
        array_join("words", "").alias("text"),
        col("words").alias("predicted"),
    )


def learn_pos_tagger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a part-of-speech tagger; return out-of-fold tags for each parsed text."""
    store = Store.scratch(spark, data_dir)
    return training.train_tagger(store, store.read("comment_parses")).select(
        "row_id", "idx", "fold", "word", col("label").alias("actual"), "predicted"
    )


def learn_arc_parser(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save semantic arc rules, and evaluate each relation on held-out texts."""
    store = Store.scratch(spark, data_dir)
    return training.train_arc_rules(store, store.read("comment_parses"))


def parse_semantic_arcs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a parser and return the words, POS tags and arcs of each review's summary."""
    store = Store.scratch(spark, data_dir)
    texts = load_review_texts(spark, data_dir)
    parser = training.train_parser(store, store.read("comment_parses"))
    summaries = enrichment.summarize(texts, load_dictionary(spark, data_dir))
    parses = parser.parse(
        summaries.select("review_id", "summary").toDF("row_id", "text")
    )
    array_cols = [or_empty(name).alias(name) for name in ("words", "pos", "arcs")]
    reviews = store.read("review_rows")
    review_parses = parses.withColumnRenamed("row_id", "review_id")
    return reviews.join(review_parses, "review_id", "left").select(
        "review_id", *array_cols
    )


def rank_corpus_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each keyword by PageRank over the keyword co-occurrence graph."""
    return keyword_graph.rank_corpus_keywords(
        read_table(spark, data_dir, "book_comments")
    )


def approx_tag_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each label's occurrence count and approximate distinct book count."""
    tag_counts = sketches.estimate_books_per_tag(
        read_table(spark, data_dir, "book_comments")
    )
    return tag_counts.withColumnRenamed("name", "tag")


def approx_top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 100 most frequent keywords in bounded memory."""
    top_keywords = sketches.estimate_top_keywords(
        read_table(spark, data_dir, "book_comments")
    )
    return top_keywords.select("tag_rank", "name", "approx_count")
