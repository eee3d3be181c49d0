"""Listing and spooling of uploaded files.

A *listing* has one row per file: `file_id`, `filename`, `upload_time`, `upload_id`, `size_bytes`,
and `path`. Files written by `spool_uploads` encode their id, upload time and original name in the
file name. Other files are identified by path, size and modification time, so their ids are stable
across listings.
"""

import logging
import posixpath
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    timestamp_micros,
    try_url_decode,
    unix_micros,
    url_encode,
    when,
    xxhash64,
)

from reviewloom.session import new_temp_path, get_parallelism
from reviewloom.sources.folders import (
    LISTING_PARALLELISM_KEY,
    get_arrow_filesystem,
    qualify_path,
    can_list_non_ascii_names,
)
from reviewloom.sources.tables import NO_FILE_AGE_LIMIT

_SPOOLED_NAME_PATTERN = (
    r"/upload_(-?\d{1,18})_(-?\d{1,19})_((?:[A-Za-z0-9.+-]|%[0-9A-F]{2}|/=)*+)\z"
)
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_FILE_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "length": pa.int64(),
        "modificationTime": pa.timestamp("ms", "UTC"),
    }
)

logger = logging.getLogger(__name__)


def spool_and_list_files(upload_files: DataFrame) -> DataFrame:
    """Write the files in `upload_files` to a temporary directory and return their listing."""
    spool_dir = new_temp_path(upload_files.sparkSession, "uploads")
    spool_uploads(upload_files, spool_dir)
    return list_files(upload_files.sparkSession, spool_dir)


def list_files(spark: SparkSession, location: str) -> DataFrame:
    """List a single file or a directory tree, excluding hidden files.

    Uses PyArrow because Spark's file listing skips empty files and names starting with `_`, which
    must also be reported.
    """
    location = qualify_path(spark, location)
    filesystem, root = get_arrow_filesystem(location)
    file_infos = [filesystem.get_file_info(root)]
    if not file_infos[0].is_file:
        file_infos = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
    rows = [
        {
            "path": location + relative_path,
            "length": info.size,
            "modificationTime": info.mtime_ns // 10**6,
        }
        for info in file_infos
        if info.is_file
        and not _is_hidden(relative_path := info.path.removeprefix(root))
    ]
    return _to_listing(spark.createDataFrame(pa.Table.from_pylist(rows, _FILE_SCHEMA)))


def stream_file_listing(
    spark: SparkSession, input_dir: str, archive_dir: str | None
) -> DataFrame:
    """Stream the listing of a directory tree. Empty files trigger a batch but produce no rows."""
    if not can_list_non_ascii_names(spark, input_dir):
        logger.warning(
            "Files with non-ASCII names in %s need a locale such as C.UTF-8", input_dir
        )
    if spark.conf.get(LISTING_PARALLELISM_KEY, None) is None:
        spark.conf.set(LISTING_PARALLELISM_KEY, get_parallelism(spark))
    options = NO_FILE_AGE_LIMIT | {"recursiveFileLookup": True}
    if archive_dir:
        options |= {"cleanSource": "archive", "sourceArchiveDir": archive_dir}
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    return _to_listing(reader.options(**options).load(input_dir))


def spool_uploads(upload_files: DataFrame, output_dir: str) -> None:
    """Write each upload's body to a separate file, from the executors.

    Files are renamed into place only once complete, so `output_dir` is safe to use as an inbox.
    """
    output_dir = qualify_path(upload_files.sparkSession, output_dir)
    filesystem, root = get_arrow_filesystem(output_dir)
    filesystem.create_dir(root)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, body in zip(batch["name"].to_pylist(), batch["body"]):
                temp_path = f"{root}/.{uuid.uuid4().hex}"
                with filesystem.open_output_stream(temp_path) as file:
                    file.write(body.as_buffer())
                if "/" in name:
                    filesystem.create_dir(posixpath.dirname(f"{root}/{name}"))
                filesystem.move(temp_path, f"{root}/{name}")
            yield batch.select(["name"])

    files_df = upload_files.select(_spooled_name().alias("name"), "body")
    files_df.mapInArrow(write_files, "name string").write.format("noop").mode(
        "append"
    ).save()


def _to_listing(files_df: DataFrame) -> DataFrame:
    micros, file_id, encoded_name = (
        regexp_extract("path", _SPOOLED_NAME_PATTERN, group) for group in (1, 2, 3)
    )
    original_name = when(micros != "", try_url_decode(replace(encoded_name, lit("/="))))
    upload_time = timestamp_micros(micros.try_cast("long"))
    return files_df.select(
        coalesce(file_id.try_cast("long"), xxhash64(*_FILE_SCHEMA.names)).alias(
            "file_id"
        ),
        coalesce(original_name, substring_index("path", "/", -1)).alias("filename"),
        coalesce(upload_time, "modificationTime").alias("upload_time"),
        col("length").alias("size_bytes"),
        "path",
    ).withColumn("upload_id", _upload_id())


def _spooled_name() -> Column:
    """Build an ASCII file name that is safe for file systems, globs and codec detection.

    Long names are split across subdirectories.
    """
    encoded_name = url_encode("filename")
    for character in "*_.":
        encoded_name = replace(
            encoded_name, lit(character), lit(f"%{ord(character):X}")
        )
    encoded_name = regexp_replace(encoded_name, r"\G(?:%..|[^%]){64}", "$0/=")
    return format_string(
        "upload_%d_%d_%s", unix_micros("upload_time"), "file_id", encoded_name
    )


def _upload_id() -> Column:
    """Build a hex id that sorts by upload time and then file id, even for negative values."""
    sort_keys = (unix_micros("upload_time"), col("file_id"))
    return format_string("%016x%016x", *(key.bitwiseXOR(-(2**63)) for key in sort_keys))


def _is_hidden(relative_path: str) -> bool:
    return re.search(r"/\.|/_(?![^/]*\.csv$)|\._COPYING_$", relative_path) is not None
