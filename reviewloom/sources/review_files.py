"""Read review CSV files with varying encodings and column orders.

Files are read with Spark's text source, which splits them by size. SQL expressions then assemble
lines into records and parse the fields. Spark's CSV source is unsuitable because it supports only
one encoding and layout per read, cannot split files with multiline fields, and alters some values.
"""

import re
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    decode,
    encode,
    every,
    greatest,
    is_valid_utf8,
    isnotnull,
    lag,
    last,
    length,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    nullif,
    pmod,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from reviewloom.functions.arrays import element_at_or_null, or_empty
from reviewloom.operators.joins import choose_join_hint
from reviewloom.schemas import HEADER_NAMES, REQUIRED_FIELDS, REVIEW_FIELDS
from reviewloom.session import materialize, get_parallelism, temporary_settings
from reviewloom.sources import folders

# Candidate encodings, in detection order. GB18030 covers GBK and GB2312. In both encodings, the
# quote, comma and line feed bytes never occur inside a multibyte character.
UTF8, GB18030 = "UTF-8", "GB18030"

# File rejection reasons.
NOT_CSV, UNREADABLE = "not_csv", "unreadable"
UNDECODABLE = "undecodable"
MISSING_COLUMNS = "missing_columns"

_FILE_COLUMNS = ("file_id", "filename", "upload_time", "upload_id", "size_bytes")
_SPLIT_KEYS = ["path", "split"]
_BYTE_ORDER_MARK_BYTES = 3

# A quote opens a quoted field only at the start of the field; elsewhere it is treated as a literal.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+'
_COMPLETE_FIELDS_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"

# With these settings, `decode` supports GB18030 and replaces malformed bytes instead of failing.
_LEGACY_CHARSET_CONF = {
    "spark.sql.legacy.javaCharsets": True,
    "spark.sql.legacy.codingErrorAction": True,
}


class ReviewFiles:
    """Reader for the files in a listing (see `uploaded_files`). Reads them once, on creation."""

    def __init__(self, listing: DataFrame):
        spark = listing.sparkSession
        paths = listing.select("path").toArrow()["path"].to_pylist()
        # Materialize because split boundaries may differ between scans.
        self._lines = materialize(_with_record_boundaries(_read_lines(spark, paths)))
        with temporary_settings(spark, _LEGACY_CHARSET_CONF):
            self._splits = materialize(_build_split_metadata(listing, self._lines))

    def manifest(self) -> DataFrame:
        """Return a row per file with `was_read`, nullable `encoding`, `header`, `record_count`."""
        files = self._splits.filter("is_first")
        return files.select(
            *_FILE_COLUMNS, "was_read", "encoding", "header", "record_count"
        )

    def records(self, file_filter: Column) -> DataFrame:
        """Parse the files whose manifest row matches `file_filter` into the 11 review columns.

        `seq` is the 1-based record number within a file. Empty and missing fields are null. Only
        multiline records are shuffled for reassembly.
        """
        file_cols = ["file_id", "upload_id", "encoding", "places"]
        positions = transform(
            lit([*HEADER_NAMES]), lambda name: array_position("header", name)
        )
        splits = self._splits.filter(file_filter).withColumn(
            "places", positions.cast("array<int>")
        )
        splits = splits.select(*_SPLIT_KEYS, *file_cols, "starts_open", "rows_before")
        start_state = col("starts_open")
        line = col("line").cast("string")
        lines = (
            self._lines.join(choose_join_hint(splits)(splits), _SPLIT_KEYS)
            .withColumn("seq", col("rows_before") + col("ends_before")[start_state])
            .filter(col("seq") > 0)
        )
        is_multiline = col("was_open")[start_state] + col("open")[start_state] > 0
        parts = sort_array(collect_list(struct("split", "number", line.alias("line"))))
        multiline = (
            lines.filter(is_multiline)
            .groupBy(*file_cols, "seq")
            .agg(array_join(parts["line"], "\n"))
        )
        single_line = lines.filter(~is_multiline & ~_is_blank()).select(
            *file_cols, "seq", line.alias("record")
        )
        records = single_line.union(multiline)
        with temporary_settings(records.sparkSession, _LEGACY_CHARSET_CONF):
            parsed = records.withColumn("fields", _fields(col("record").cast("binary")))
        columns = [
            nullif(element_at_or_null(col("fields"), col("places")[i]), lit("")).alias(
                name
            )
            for i, name in enumerate(REVIEW_FIELDS)
        ]
        return parsed.select("file_id", "upload_id", "seq", *columns)


def missing_columns(expected: Sequence[str]) -> Column:
    """Return the expected columns missing from a manifest row's header, in the given order."""
    return array_except(lit(list(expected)), "header")


def failure(
    required: Sequence[str] = REQUIRED_FIELDS, any_name: bool = False
) -> Column:
    """Return the first rejection reason for a manifest row, or null if the file is valid."""
    return (
        when(~lit(any_name) & ~col("filename").endswith(".csv"), NOT_CSV)
        .when(~col("was_read"), UNREADABLE)
        .when(col("encoding").isNull(), UNDECODABLE)
        .when(size(missing_columns(required)) > 0, MISSING_COLUMNS)
    )


def error_message(reason: Column, missing_cols: Column) -> Column:
    """Map a rejection reason to an actionable, user-facing error message."""
    missing_message = concat(
        lit("missing required columns: "), array_join(missing_cols, ", ")
    )
    return (
        when(reason == NOT_CSV, "the file name does not end in .csv")
        .when(
            reason == UNREADABLE,
            "the file is gone or damaged, or its name starts with _",
        )
        .when(reason == UNDECODABLE, f"the file is neither {UTF8} nor {GB18030}")
        .when(reason == MISSING_COLUMNS, missing_message)
    )


def check_headers(manifest: DataFrame) -> DataFrame:
    """Validate each header, adding its missing and extra columns and a `conforms` flag."""
    optional = [name for name in HEADER_NAMES if name not in REQUIRED_FIELDS]
    return manifest.withColumns(
        {
            "conforms": size(missing_columns(REQUIRED_FIELDS)) == 0,
            "missing_required": missing_columns(REQUIRED_FIELDS),
            "missing_optional": missing_columns(optional),
            "extra_columns": F.filter("header", lambda name: ~name.isin(*HEADER_NAMES)),
        }
    )


def _read_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read each line as bytes, with its `path`, `split` and a `number` increasing within the split.

    Unreadable files are skipped. They are detected later by comparing bytes read to file size.
    """
    reader = spark.read.options(
        lineSep="\n", ignoreCorruptFiles=True, ignoreMissingFiles=True
    )

    def read_files(files: list[str]) -> DataFrame:
        return reader.text(
            [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file) for file in files]
        )

    with temporary_settings(
        spark, {folders.LISTING_PARALLELISM_KEY: get_parallelism(spark)}
    ):
        try:
            lines = read_files(paths)
        except AnalysisException:
            lines = read_files([path for path in paths if folders.exists(spark, path)])
    return lines.select(
        folders.input_file_path().alias("path"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("number"),
        col("value").cast("binary").alias("line"),
    )


def _is_blank() -> Column:
    return col("line").isin(b"", b"\r")


def _quote_state_after(
    transition: Column, window: WindowSpec, start_state: int
) -> Column:
    """Return 1 if a quoted field is open after each line or split, given the initial state.

    `transition` holds the next state, indexed by the previous state. A transition preserves,
    toggles or resets the state, so the result is the last reset value plus the number of toggles
    since then, modulo 2.
    """
    toggles = F.sum((transition[0] > transition[1]).cast("int")).over(window)
    reset_offset = last(
        when(transition[0] == transition[1], transition[0] - toggles), True
    ).over(window)
    return pmod(coalesce(reset_offset, lit(start_state)) + toggles, 2).cast("int")


def _with_record_boundaries(lines: DataFrame) -> DataFrame:
    """Add quote state (`was_open`, `open`) and record boundary (`ends`, `ends_before`) columns.

    Each is a pair: index 0 applies if the split starts outside a quoted field, index 1 if inside.
    """
    text = col("line").cast("string")
    transition = [
        ~candidate.rlike(_COMPLETE_FIELDS_PATTERN)
        for candidate in (text, concat(lit('"'), text))
    ]
    identity = lit([0, 1])
    transition = when(
        text.contains('"'), array(*transition).cast("array<int>")
    ).otherwise(identity)
    split_window = Window.partitionBy(*_SPLIT_KEYS).orderBy("number")
    running_window = split_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    quote_states = [
        _quote_state_after(col("effect"), running_window, state) for state in (0, 1)
    ]
    end_flags = [
        ((col("open")[state] == 0) & ~col("blank")).cast("int") for state in (0, 1)
    ]
    return (
        lines.withColumns({"effect": transition, "blank": _is_blank()})
        .withColumn("open", array(*quote_states))
        .select(
            *lines.columns,
            coalesce(lag("open").over(split_window), identity).alias("was_open"),
            "open",
            array(*end_flags).alias("ends"),
            array(
                *(F.sum(flag).over(running_window) - flag for flag in end_flags)
            ).alias("ends_before"),
        )
    )


def _build_split_metadata(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Return file metadata, quote state (`starts_open`) and offset (`rows_before`) per split."""
    split_stats = lines.groupBy(*_SPLIT_KEYS).agg(
        F.sum(length("line") + 1).alias("bytes"),
        every(is_valid_utf8(col("line").cast("string"))).alias("fits_utf8"),
        every(encode(decode("line", GB18030), GB18030) == col("line")).alias("fits_gb"),
        min_by("line", when(~_is_blank(), col("number"))).alias("first_line"),
        array(*(F.sum(col("ends")[state]) for state in (0, 1))).alias("ends"),
        max_by("open", "number").alias("effect"),
    )

    file_window = Window.partitionBy("path")
    ordered_window = file_window.orderBy("split")
    starts_open = lag(_quote_state_after(col("effect"), ordered_window, 0), 1, 0).over(
        ordered_window
    )
    unread_bytes = col("size_bytes") - coalesce(
        F.sum("bytes").over(file_window), lit(0)
    )
    encoding = when(
        coalesce(every("fits_utf8").over(file_window), lit(True)), UTF8
    ).when(every("fits_gb").over(file_window), GB18030)
    first_line = min_by("first_line", when(isnotnull("first_line"), col("split")))
    split_row_count = col("ends")[coalesce("starts_open", lit(0))]
    data_row_count = when(
        isnotnull("encoding"), F.sum(split_row_count).over(file_window) - 1
    )
    was_read = unread_bytes.between(-1, _BYTE_ORDER_MARK_BYTES)
    return (
        listing.join(split_stats, "path", "left")
        .withColumns(
            {
                "is_first": row_number().over(ordered_window) == 1,
                "starts_open": starts_open,
                "was_read": was_read,
                "encoding": when(was_read, encoding),
                "first_line": first_line.over(file_window),
            }
        )
        .withColumns(
            {
                "header": or_empty(_fields(col("first_line"))),
                "record_count": greatest(data_row_count, lit(0)),
                "rows_before": F.sum(split_row_count).over(ordered_window)
                - split_row_count,
            }
        )
    )


def _fields(record: Column) -> Column:
    """Decode a binary record using its file's `encoding` and parse it into field values."""
    text = when(col("encoding") == UTF8, record.cast("string")).when(
        col("encoding") == GB18030, decode(record, GB18030)
    )

    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.startswith('"'), unescaped).otherwise(field)

    comma_prefixed = concat(lit(","), regexp_replace(text, r"\r\z", ""))
    return transform(
        regexp_extract_all(comma_prefixed, lit(f",({_FIELD_PATTERN})")), unquote
    )
