"""Corpus table definitions and column expressions shared by several operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from reviewloom.sources.tables import table_path

TABLE_COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "embeddings": ("vec_id", "embedding", "label"),
    "labels": ("doc_id", "quality", "toxic"),
}

_FRACTION_BITS = 52


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a corpus table, selecting only the columns listed in `TABLE_COLUMNS`."""
    return spark.read.parquet(table_path(data_dir, table)).select(*TABLE_COLUMNS[table])


def document_key() -> Column:
    """Return a composite key of the document's id and text hash.

    The key identifies a document even if its id is null or duplicated. Keys are never null and
    sort by id, with null ids last.
    """
    return struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("text_hash")
    )


def readable(text: Column | str) -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(text), lit(""))


def uniform(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and columns to a deterministic uniform value in the open interval (0, 1)."""
    bits = shiftrightunsigned(xxhash64(lit(seed), *columns), 64 - _FRACTION_BITS)
    return (bits + 0.5) / float(1 << _FRACTION_BITS)


def wrap_rows(rows: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest each row in a `row` struct so that temporary columns cannot collide with its columns."""
    aliased_columns = [column.alias(name) for name, column in temp_columns.items()]
    return rows.select(struct("*").alias("row"), *aliased_columns)


def unwrap_rows(rows: DataFrame, **new_columns: Column) -> DataFrame:
    """Flatten the `row` struct created by `wrap_rows`, adding or replacing the given columns."""
    row = col("row")
    for name, column in new_columns.items():
        row = row.withField(name, column)
    return rows.select(row.alias("row")).select("row.*")
