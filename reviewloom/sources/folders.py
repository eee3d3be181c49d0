"""Path and file utilities for Hadoop-compatible file systems."""

from contextlib import closing
from urllib.parse import unquote, urlsplit

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, replace, url_decode

# By default, Spark launches one file listing task per input path.
LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def get_hadoop_path(spark: SparkSession, location: str) -> tuple:
    """Return the Hadoop `FileSystem` and `Path` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, with scheme and host resolved as Spark's readers do."""
    filesystem, path = get_hadoop_path(spark, location)
    return filesystem.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at the location."""
    filesystem, path = get_hadoop_path(spark, location)
    return filesystem.exists(path)


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    filesystem, path = get_hadoop_path(spark, directory)
    if not filesystem.exists(path):
        return []
    # Concatenate the paths in the JVM to avoid a Py4J round trip per entry.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        filesystem.listStatus(path)
    )
    joined = (
        getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\n\n")
    )
    return sorted(child.rpartition("/")[2] for child in joined.split("\n\n") if child)


def size(spark: SparkSession, location: str) -> int:
    """Return the total size of a file or directory tree in bytes."""
    filesystem, path = get_hadoop_path(spark, location)
    return filesystem.getContentSummary(path).getLength()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target must not already exist."""
    filesystem, path = get_hadoop_path(spark, target)
    if filesystem.exists(path) or not filesystem.rename(
        get_hadoop_path(spark, source)[1], path
    ):
        raise OSError(f"Could not rename {source} to {target}")


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file. The file must not already exist."""
    filesystem, path = get_hadoop_path(spark, location)
    with closing(filesystem.create(path, False)) as file:
        file.write(text.encode())


def read_text(spark: SparkSession, location: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    filesystem, path = get_hadoop_path(spark, location)
    if not filesystem.exists(path):
        return None
    with closing(filesystem.open(path)) as file:
        return bytes(file.readAllBytes()).decode()


def input_file_path() -> Column:
    """Return each row's source file path, normalized to match `qualify_path`."""
    uri = replace("_metadata.file_path", lit(":///"), lit(":/"))
    return url_decode(replace(uri, lit("+"), lit("%2B")))


def list_input_files(df: DataFrame) -> list[str]:
    """Return a DataFrame's input file paths, normalized to match `qualify_path`."""
    return [unquote(uri.replace(":///", ":/")) for uri in df.inputFiles()]


def can_list_non_ascii_names(spark: SparkSession, directory: str) -> bool:
    """Return False for a local directory if a non-UTF-8 JVM locale would hide non-ASCII names."""
    encoding = spark._jvm.java.lang.System.getProperty("sun.jnu.encoding")
    return encoding == "UTF-8" or not qualify_path(spark, directory).startswith("file:")


def get_arrow_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a qualified location. Usable on executors."""
    scheme, host, *_ = urlsplit(location)
    path = location.removeprefix(f"{scheme}:").removeprefix(f"//{host}")
    filesystem, root = fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host}/"
    )
    return filesystem, root.rstrip("/") + path
