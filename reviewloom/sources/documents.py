"""Readers and writers for text interchange formats: JSON Lines and word lists."""

from pyspark.sql import DataFrame, SparkSession

from reviewloom.schemas import schema_of

# Spark's default timestamp format would truncate to milliseconds.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}


def write_json_lines(df: DataFrame, output_dir: str) -> None:
    """Write a DataFrame to a new directory as JSON Lines. Null fields are omitted."""
    df.write.options(**JSON_OPTIONS).json(output_dir)


def read_json_lines(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read JSON Lines with a table's schema. Missing fields are null; malformed lines raise."""
    reader = spark.read.schema(schema_of(table))
    return reader.options(mode="FAILFAST", timeZone="UTC").json(input_dir)


def write_lines(lines: DataFrame, output_dir: str) -> None:
    """Write a single text column to a new directory, one value per line."""
    lines.write.text(output_dir, lineSep="\n")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or directory into a `raw_line` column, splitting on line feeds only."""
    return spark.read.text(path, lineSep="\n").toDF("raw_line")
