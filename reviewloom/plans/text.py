"""Queries that analyse the text of reviews and comments."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reviewloom.jobs import ingest, maintenance, training
from reviewloom.operators import clouds, enrichment, labelling, reviews
from reviewloom.operators.dictionary import parse_stop_words
from reviewloom.plans.inputs import (
    load_dictionary,
    load_lexicon,
    load_review_texts,
    load_reviews,
)
from reviewloom.plans.settings import AS_OF
from reviewloom.session import new_temp_path, repartition_if_needed
from reviewloom.sources import documents
from reviewloom.sources.store import Store
from reviewloom.sources.tables import read_table, read_tables


def load_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stop word list to a text file on shared storage, then read and parse it."""
    path = new_temp_path(spark, "stop-list")
    documents.write_lines(read_table(spark, data_dir, "stop_lines"), path)
    return parse_stop_words(documents.read_lines(spark, path))


def tokenize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's tokens with their position, sentence number and POS tag."""
    return enrichment.tokenize(
        load_review_texts(spark, data_dir), load_lexicon(spark, data_dir)
    )


def rank_review_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's top five keywords, ranked by TextRank over its own word graph."""
    return enrichment.rank_keywords(
        load_review_texts(spark, data_dir), load_dictionary(spark, data_dir)
    )


def summarize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each review as the two sentences with the most word overlap with the rest."""
    summaries = enrichment.summarize(
        load_review_texts(spark, data_dir), load_dictionary(spark, data_dir)
    )
    return summaries.select("review_id", "summary")


def lexicon_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each review by summing its lexicon word weights, and classify its sentiment."""
    texts = load_review_texts(spark, data_dir)
    dictionary = load_lexicon(spark, data_dir)
    return enrichment.with_lexicon_sentiment(texts, dictionary).select(
        "review_id", "score", "sentiment"
    )


def sentiment_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare lexicon-based sentiment with the reviews' star ratings."""
    reviews_df = repartition_if_needed(load_reviews(spark, data_dir))
    return reviews.sentiment_by_rating(reviews_df, load_lexicon(spark, data_dir))


def reviews_to_tag_cloud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a noun phrase tag cloud from raw reviews without storing intermediate results."""
    valid_df = reviews.filter_valid_reviews(load_reviews(spark, data_dir)).select(
        "book_id", "content"
    )
    labelled_df = enrichment.extract_noun_phrases(
        repartition_if_needed(valid_df), load_lexicon(spark, data_dir)
    )
    return clouds.build_global_tag_cloud(labelled_df).select(
        "name", "value", "total_count", "book_count"
    )


def _enrich_and_store(store: Store, data_dir: str, now: datetime) -> DataFrame:
    reviews_df = load_reviews(store.spark, data_dir)
    new_comments = ingest.enrich_reviews(
        store, reviews_df, load_dictionary(store.spark, data_dir), now
    ).comments
    return new_comments.withColumnRenamed("seq", "review_id").select(
        "review_id",
        "book_id",
        "comment_id",
        "summary",
        "keywords",
        "labels",
        "sentiment",
    )


def enrich_reviews(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Store each valid review as a comment with a summary, keywords, labels and a sentiment."""
    return _enrich_and_store(Store.scratch(spark, data_dir), data_dir, now)


def enrich_reviews_with_arcs(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Like `enrich_reviews`, but train a parser first to also derive labels from semantic arcs."""
    store = Store.scratch(spark, data_dir)
    training.train_parser(store, store.read("comment_parses"))
    return _enrich_and_store(store, data_dir, now)


def noun_pair_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract labels from adjacent noun pairs in the parsed comments."""
    return labelling.extract_noun_pair_labels(
        read_table(spark, data_dir, "comment_parses")
    )


def dependency_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract labels from semantic arcs that match one of the comment's keywords."""
    tables = read_tables(spark, data_dir, "comment_parses", "book_comments")
    return labelling.extract_dependency_labels(*tables)


def merge_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge keyword, arc and noun pair labels into at most ten labels per parsed comment."""
    return labelling.merge_labels(
        *read_tables(spark, data_dir, "comment_parses", "book_comments")
    )


def relabel_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the stored labels of the comments that have a parse."""
    store = Store.scratch(spark, data_dir)
    comments = maintenance.relabel_comments(store, store.read("comment_parses"))
    return comments.select("row_id", "relabelled", "labels")


def repair_failed_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess stored comments that have text but no sentiment."""
    store = Store.scratch(spark, data_dir)
    dictionary = load_dictionary(spark, data_dir)
    comments = maintenance.repair_failed_comments(store, dictionary)
    return comments.select("row_id", "book_id", "repaired", "sentiment")
