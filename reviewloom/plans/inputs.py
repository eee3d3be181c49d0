"""Shared helpers that load query inputs from a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from reviewloom.operators.dictionary import Dictionary
from reviewloom.operators.reviews import from_review_rows
from reviewloom.session import new_temp_path, repartition_if_needed
from reviewloom.sources.tables import read_table, read_tables
from reviewloom.sources.uploaded_files import spool_uploads


def load_lexicon(spark: SparkSession, data_dir: str) -> Dictionary:
    """Load only the lexicon, for queries that do not filter out stop words."""
    return Dictionary(read_table(spark, data_dir, "lexicon"))


def load_dictionary(spark: SparkSession, data_dir: str) -> Dictionary:
    """Load the lexicon and the stop word list."""
    return Dictionary(*read_tables(spark, data_dir, "lexicon", "stop_lines"))


def load_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the incoming reviews."""
    return from_review_rows(read_table(spark, data_dir, "review_rows"))


def load_review_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ID and content of incoming reviews, repartitioned if needed to use all cores."""
    return repartition_if_needed(
        read_table(spark, data_dir, "review_rows").select("review_id", "content")
    )


def stage_upload_files(spark: SparkSession, data_dir: str) -> str:
    """Write the uploaded files to a new directory on shared storage and return its path."""
    staging_dir = new_temp_path(spark, "uploads")
    spool_uploads(read_table(spark, data_dir, "upload_files"), staging_dir)
    return staging_dir
