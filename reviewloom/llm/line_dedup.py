"""Remove duplicate runs of lines across a corpus by winnowing line hashes.

Winnowing is from Schleimer, Wilkerson and Aiken (2003).
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_min,
    array_position,
    btrim,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    inline,
    isnull,
    length,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from reviewloom.functions.arrays import bind_once, or_empty
from reviewloom.llm.corpus import wrap_rows, document_key, unwrap_rows
from reviewloom.operators.joins import skew_join
from reviewloom.session import materialize, scratch_table, repartition_if_needed

_LINE_PADDING = " \t\r"


class RunLength(NamedTuple):
    """Minimum length, in either lines or characters, at which a repeated run is removed.

    The default of one line removes every later occurrence of a line, regardless of its length.
    """

    lines: int = 1
    chars: int = 200

    def reached_by(self, run: Column) -> Column:
        chars = aggregate(run["chars"], lit(0), lambda acc, x: acc + x)
        return (size(run) >= self.lines) | (chars >= self.chars)


# Used instead of a one-line window, which would select every line and never extend a match.
_PASSAGE = RunLength(lines=3, chars=200)


def remove_repeated_lines(
    documents: DataFrame, least: RunLength = RunLength()
) -> DataFrame:
    """Remove repeated runs from `text` and add their 0-based line numbers as `removed_lines`.

    No rows are dropped. Null text stays null, and text with all its lines removed becomes empty.
    Rows with the same id and text are one document: they get the same result and do not count as
    duplicates of each other. See `find_repeated_runs` for what is removed.
    """
    line_numbers = flatten(collect_set(sequence("first_line", "last_line")))
    removals = (
        find_repeated_runs(documents, least)
        .groupBy("document")
        .agg(sort_array(array_distinct(line_numbers)).alias("removed"))
    )
    rows = wrap_rows(documents, document=document_key())
    text = col("row.text")
    removed = col("removed")

    def join_remaining_lines(lines: Column) -> Column:
        kept_indices = array_except(sequence(lit(0), size(lines) - 1), removed)
        return array_join(transform(kept_indices, lambda i: lines[i]), "\n")

    # Removals grow with the corpus, so don't broadcast; a shuffle hash join avoids sorting texts.
    return unwrap_rows(
        skew_join(rows, removals.hint("shuffle_hash"), "document", "left"),
        text=when(removed.isNull(), text).otherwise(
            bind_once(split(text, "\n"), join_remaining_lines)
        ),
        removed_lines=or_empty(removed),
    )


def find_repeated_runs(
    documents: DataFrame, least: RunLength = RunLength()
) -> DataFrame:
    """Return `(document, first_line, last_line)` spans covering exactly the repeated runs.

    A run is repeated if it meets the minimum length `least` and the same lines also start at an
    earlier position: in a document with a lower id (nulls last), or earlier in the same document.
    Lines are trimmed before comparison. Blank lines are ignored, and only removed inside a run.

    Runs are found by winnowing with `least` as the window. If the minimum is one line, the window
    is three lines or 200 characters, and an exact pass then finds repeats shorter than the window.
    """
    if least.lines < 1:
        raise ValueError("A window needs one line or more")
    hashed = repartition_if_needed(documents).select(
        document_key().alias("document"), _lines().alias("lines")
    )
    if least.lines > 1:
        return _find_runs_by_winnowing(hashed, least)
    with scratch_table(hashed) as persisted:
        passages = materialize(_find_runs_by_winnowing(persisted, _PASSAGE))
        return passages.unionByName(_find_short_repeats(persisted, passages))


def _find_runs_by_winnowing(hashed: DataFrame, least: RunLength) -> DataFrame:
    """Return the spans of repeated runs that are at least one window long.

    Each fingerprint is joined only to its first occurrence, so a line that appears in every
    document costs one row per document. If the first occurrence has different surrounding lines,
    the run may still repeat elsewhere, so a second pass joins those positions to the first
    occurrence with the same context.
    """
    duplicates = _shared(
        hashed.select("document", inline(_fingerprints(col("lines"), least)))
    )
    matches = materialize(_extend_matches(duplicates, ["fingerprint"]))
    unmatched = matches.withColumn("window", explode(_hash_unmatched_windows(least)))
    context_matches = _extend_matches(unmatched, ["fingerprint", "window"]).drop(
        "window"
    )
    runs = matches.unionByName(context_matches).withColumn(
        "run", _context_window(col("up"), col("down"))
    )
    return runs.filter(least.reached_by(col("run"))).select(
        "document",
        array_min("run.number").alias("first_line"),
        array_max("run.number").alias("last_line"),
    )


def _shared(fingerprinted: DataFrame) -> DataFrame:
    """Return the positions whose `fingerprint` occurs more than once."""
    with scratch_table(fingerprinted) as positions:
        duplicate_keys = (
            positions.groupBy("fingerprint").count().filter("count > 1").drop("count")
        )
        return materialize(
            skew_join(positions, duplicate_keys, "fingerprint", "left_semi")
        )


def _find_short_repeats(hashed: DataFrame, passages: DataFrame) -> DataFrame:
    """Return the spans of repeated lines that are outside `passages` and shorter than a window.

    Blank lines are removed if the two lines around them are also consecutive at an earlier
    position. The first line of a passage can be the second of such a pair, so it is included too.
    """

    def build_line_struct(line: Column, index: Column) -> Column:
        previous_line = get("lines", index - 1)
        return struct(
            line["hash"].alias("fingerprint"),
            line["number"].alias("last_line"),
            line["chars"].alias("chars"),
            previous_line["hash"].alias("above"),
            (line["number"] - previous_line["number"] - 1).alias("blanks"),
        )

    all_lines = hashed.select("document", inline(transform("lines", build_line_struct)))
    short_lines = all_lines.filter(col("chars") < _PASSAGE.chars).drop("chars")
    line_numbers = posexplode(sequence("first_line", "last_line")).alias(
        "depth", "last_line"
    )
    line_key = ["document", "last_line"]
    passage_lines = (
        passages.select("document", line_numbers)
        .groupBy(line_key)
        .agg(F.max("depth").alias("depth"))
    )
    is_outside_passage = isnull("depth")
    is_passage_start = col("depth") == 0
    with_depth = skew_join(
        short_lines, passage_lines.hint("shuffle_hash"), line_key, "left"
    )
    duplicates = _shared(with_depth.filter(is_outside_passage | is_passage_start))

    def drop_first_occurrences(positions: DataFrame, *join_keys: str) -> DataFrame:
        position = struct(*line_key)
        earliest = duplicates.groupBy(*join_keys).agg(F.min(position).alias("earliest"))
        return skew_join(positions, earliest, join_keys).filter(
            position != col("earliest")
        )

    lines = drop_first_occurrences(
        duplicates.filter(is_outside_passage).withColumn("blanks", lit(0)),
        "fingerprint",
    )
    spans = lines.unionByName(
        drop_first_occurrences(duplicates.filter("blanks > 0"), "fingerprint", "above")
    )
    return spans.selectExpr("document", "last_line - blanks AS first_line", "last_line")


def _lines() -> Column:
    """Return a `(number, hash, chars)` struct for each non-blank line."""
    trimmed = transform(
        split("text", "\n"), lambda line: btrim(line, lit(_LINE_PADDING))
    )
    line_structs = transform(
        trimmed,
        lambda line, number: struct(
            number.alias("number"),
            xxhash64(line).alias("hash"),
            length(line).alias("chars"),
        ),
    )
    return F.filter(line_structs, lambda line: line["chars"] > 0)


def _fingerprints(lines: Column, least: RunLength) -> Column:
    """Select each window's minimum-hash line, with the lines `above` and `below`, nearest first.

    A window is the shortest run from a given line that meets the minimum length, so every
    qualifying run contains a fingerprint wherever it occurs. A match therefore only has to be
    extended by one window length: the next fingerprint covers what follows.
    """

    def get_lines_at(index: Column, offsets: range) -> Column:
        return array_compact(array(*(get(lines, index + offset) for offset in offsets)))

    def find_min_hash_offset(lookahead: Column) -> Column:
        prefixes = transform(lookahead, lambda _, i: F.slice(lookahead, 1, i + 1))
        window = get(F.filter(prefixes, least.reached_by), 0)["hash"]
        return bind_once(
            window, lambda hashes: array_position(hashes, array_min(hashes)) - 1
        )

    min_indices = transform(
        lines,
        lambda _, start: start
        + bind_once(get_lines_at(start, range(least.lines)), find_min_hash_offset).cast(
            "int"
        ),
    )
    return transform(
        array_distinct(array_compact(min_indices)),
        lambda index: struct(
            lines[index]["hash"].alias("fingerprint"),
            lines[index].alias("line"),
            get_lines_at(index, range(-1, -least.lines, -1)).alias("above"),
            get_lines_at(index, range(1, least.lines)).alias("below"),
        ),
    )


def _extend_matches(positions: DataFrame, join_keys: list[str]) -> DataFrame:
    """Join each later occurrence to the first, and count the matching lines `up` and `down`."""
    position = struct("document", "line", "above", "below")
    earliest = positions.groupBy(*join_keys).agg(F.min(position).alias("earliest"))
    repeats = skew_join(positions, earliest, join_keys).filter(
        position != col("earliest")
    )

    def count_matches(side: str) -> Column:
        is_match = zip_with(
            f"{side}.hash", f"earliest.{side}.hash", lambda a, b: a.eqNullSafe(b)
        )
        return (array_position(array_append(is_match, False), False) - 1).cast("int")

    return repeats.withColumns(
        {"up": count_matches("above"), "down": count_matches("below")}
    ).drop("earliest")


def _hash_unmatched_windows(least: RunLength) -> Column:
    """Hash each window around a fingerprint that its match does not cover."""
    window_hashes = []
    for up in range(least.lines):
        for down in range(least.lines - up):
            run = _context_window(lit(up), lit(down))
            is_uncovered = (col("up") < up) | (col("down") < down)
            is_window = (size(run) == up + 1 + down) & least.reached_by(run)
            window_hashes.append(
                when(is_uncovered & is_window, xxhash64(lit(up), run["hash"]))
            )
    return array_compact(array(*window_hashes))


def _context_window(up: Column, down: Column) -> Column:
    return concat(F.slice("above", 1, up), array("line"), F.slice("below", 1, down))
