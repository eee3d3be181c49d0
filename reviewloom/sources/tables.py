"""Batch and streaming readers for a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from reviewloom.schemas import schema_of

# By default, the file source ignores files more than a week older than the newest one it has seen.
NO_FILE_AGE_LIMIT = {"maxFileAge": "36500d"}
STREAM_OPTIONS = NO_FILE_AGE_LIMIT | {"maxBytesPerTrigger": str(1 << 40)}


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table, which may be a single Parquet file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(schema_of(table)).parquet(table_path(data_dir, table))


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read several tables with their declared schemas."""
    return [read_table(spark, data_dir, table) for table in tables]


def stream_table(
    spark: SparkSession, data_dir: str, table: str, **options: str
) -> DataFrame:
    """Stream a table's existing and new files with its declared schema."""
    # The file stream source only accepts a single file if the path is a glob pattern.
    pattern = table_path(data_dir, f"{{{table}}}")
    reader = spark.readStream.schema(schema_of(table)).options(
        **STREAM_OPTIONS | options
    )
    return reader.parquet(pattern)
