"""Table storage with atomic writes that does not require a transactional table format."""

import json
import logging
import posixpath
import threading
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    shiftleft,
    spark_partition_id,
)

from reviewloom.operators.joins import skew_join
from reviewloom.schemas import schema_of
from reviewloom.session import new_temp_path, get_parallelism, temporary_settings
from reviewloom.sources import folders
from reviewloom.sources.tables import STREAM_OPTIONS, stream_table, table_path

# After this many consecutive appends, the small ones are compacted into one directory.
APPENDS_BEFORE_MERGE = 64
SMALL_APPEND_BYTES = 128 << 20

_ADDED = "added"
_CHANGED = "whole"
_MERGED = "merged"
_KEPT_LIST, _SEED_MARK = "_KEPT", "<seed>"
_PARTITION_BITS = 20
_ROW_BITS = (
    33  # low bits of `monotonically_increasing_id`: the row index within a partition
)

Step = Callable[[DataFrame], DataFrame]

logger = logging.getLogger(__name__)
_paths_written_this_run: set[str] = set()
_conf_lock = threading.Lock()


class _PendingWrite(NamedTuple):
    serial: int
    mode: str
    batch: str
    path: str


@dataclass(frozen=True)
class Store:
    """A directory of tables in which every write creates a new numbered subdirectory.

    A write is committed by renaming its staging directory, so an interrupted job leaves the table
    unchanged. A rewrite also stores a manifest of the earlier files it retains. A table consists of
    its latest rewrite, the retained files and all later appends. Files are never overwritten, so a
    DataFrame read earlier stays valid until `erase_superseded`. Each table supports only one writer
    at a time.

    `seed` is a directory of `<table>.parquet` tables that provide the initial rows. It is never
    modified, so the store acts as a zero-copy clone of those tables.
    """

    spark: SparkSession
    root: str
    seed: str | None = None
    file_format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.seed is not None and not folders.exists(self.spark, self.seed):
            raise FileNotFoundError(f"There is no folder of tables at {self.seed}")

    @classmethod
    def scratch(cls, spark: SparkSession, seed: str | None = None) -> "Store":
        """Create a temporary store in the cluster's shared directory, kept until the run ends."""
        root = new_temp_path(spark, "store")
        logger.info("Writing to the scratch store %s", root)
        return cls(spark, root, seed)

    def read(self, table: str) -> DataFrame:
        """Read the table's current snapshot, which is empty if it was never written or seeded."""
        return self._scan(table, self.live_paths(table))

    def stream(self, table: str) -> DataFrame:
        """Stream the rows of the table's current `edition` and all subsequent appends."""
        edition = self.edition(table)
        base_paths = self._sources(
            table, [w for w in self._writes(table) if w.serial <= edition]
        )
        file_path = folders.input_file_path()
        is_base_file = file_path.isin(base_paths) | regexp_replace(
            file_path, "/[^/]*$", ""
        ).isin(base_paths)
        serial = regexp_extract(
            file_path, rf"/(\d+)-{_ADDED}-[^/]*/[^/]*$", 1
        ).try_cast("long")
        reader = self.spark.readStream.format(self.file_format).schema(schema_of(table))
        store_df = reader.options(**STREAM_OPTIONS | self.options).load(
            f"{self._folder(table)}/[0-9]*"
        )
        df = store_df.filter(is_base_file | (serial > edition))
        if not self._is_seeded(table):
            return df
        return stream_table(self.spark, self.seed, table).filter(is_base_file).union(df)

    def edition(self, table: str) -> int:
        """Return a version number that increases on updates and deletes, but not on appends."""
        return max(
            (w.serial for w in self._writes(table) if w.mode == _CHANGED), default=0
        )

    def has(self, table: str) -> bool:
        """Return whether the table has been written or seeded."""
        return bool(self._writes(table)) or self._is_seeded(table)

    def append(self, table: str, df: DataFrame, batch: str | None = None) -> DataFrame:
        """Append rows atomically and return them as read back from storage.

        Named batches are idempotent: appending one again only returns the rows already stored.
        """
        writes = self._writes(table)
        if batch_paths := [write.path for write in writes if write.batch == batch]:
            return self._scan(table, batch_paths)
        recent_appends = [
            write.path
            for write in writes[-APPENDS_BEFORE_MERGE:]
            if write.mode == _ADDED
        ]
        if len(recent_appends) == APPENDS_BEFORE_MERGE:
            self._merge(table, recent_appends)
        return self._write(table, df, _ADDED, batch)

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df`, which may derive from it, and return the new contents."""
        return self._write(table, df, _CHANGED)

    def rewrite(self, table: str, filter_fn: Step, transform_fn: Step) -> bool:
        """Apply `transform_fn` to files with rows matching `filter_fn`; return False if none match."""
        source_paths = self.live_paths(table)
        source_df = self._scan(
            table, source_paths, folders.input_file_path().alias("_file")
        )
        matched_files = {
            row[0] for row in filter_fn(source_df).select("_file").distinct().collect()
        }
        if matched_files:
            affected_paths = matched_files | set(map(posixpath.dirname, matched_files))
            unmatched_files = set(folders.list_input_files(source_df)) - matched_files
            candidate_paths = {
                *source_paths,
                *(
                    file
                    for file in unmatched_files
                    if posixpath.dirname(file) in affected_paths
                ),
            }
            rewritten_df = transform_fn(self._scan(table, sorted(matched_files)))
            self._write(
                table,
                rewritten_df,
                _CHANGED,
                None,
                sorted(candidate_paths - affected_paths),
            )
        return bool(matched_files)

    def delete(self, table: str, keys_df: DataFrame) -> None:
        """Delete the rows that match `keys_df`, using all of its columns as the join key."""
        self.rewrite(
            table,
            _make_key_filter(keys_df, "left_semi"),
            _make_key_filter(keys_df, "left_anti"),
        )

    def upsert(self, table: str, df: DataFrame, key: str) -> None:
        """Upsert rows by `key`, falling back to a plain append if no existing row matches."""
        keys_df = df.select(key)

        def replace_matches(existing_df: DataFrame) -> DataFrame:
            return _make_key_filter(keys_df, "left_anti")(existing_df).unionByName(
                _fit(df, table)
            )

        if not self.rewrite(
            table, _make_key_filter(keys_df, "left_semi"), replace_matches
        ):
            self.append(table, df)

    def not_stored(self, table: str, df: DataFrame, key_cols: list[str]) -> DataFrame:
        """Return the rows of `df` whose key is not already in the table.

        The first key column should increase over time. File statistics then prune nearly all of
        the table, and the anti join is only needed on a retry.
        """
        if not self.has(table):
            return df
        # Arrow preserves the time zone of timestamps; `first()` would return ambiguous local times.
        bounds = df.agg(F.min(key_cols[0]), F.max(key_cols[0])).toArrow()
        min_key, max_key = (column[0].as_py() for column in bounds.columns)
        existing_df = (
            self.read(table)
            .filter(col(key_cols[0]).between(min_key, max_key))
            .select(*key_cols)
        )
        return (
            df if existing_df.isEmpty() else df.join(existing_df, key_cols, "left_anti")
        )

    def last_id(self, table: str, column: str) -> Column:
        """Return a scalar subquery for the maximum value of an id column, or 0 if there is none."""
        return self.read(table).agg(coalesce(F.max(column), lit(0))).scalar()

    def new_id(self, table: str, column: str) -> Column:
        """Generate a unique id per row, greater than all stored ids and in no particular order.

        Ids are interleaved across partitions, so no shuffle is needed and they grow with the number
        of rows appended rather than the cumulative number of write tasks.
        """
        row_index = monotonically_increasing_id().bitwiseAND(2**_ROW_BITS - 1)
        offset = shiftleft(row_index, _PARTITION_BITS) + spark_partition_id() + 1
        return self.last_id(table, column) + offset

    def live_paths(self, table: str) -> list[str]:
        """Return the directories and files in the table's current snapshot."""
        return self._sources(table, self._writes(table))

    def read_all_files(self, table: str) -> DataFrame:
        """Read every file under the table's directory, including unreferenced ones."""
        paths = (
            [self._folder(table)]
            if folders.exists(self.spark, self._folder(table))
            else []
        )
        return self._reader(table).option("recursiveFileLookup", True).load(paths)

    def erase_superseded(self, table: str) -> list[str]:
        """Delete the files written by this run that the table no longer references.

        Unreferenced files from other runs are never deleted; their paths are returned instead.
        """
        writes = self._writes(table)
        if [write.mode for write in writes if write.mode != _ADDED][-1:] == [_MERGED]:
            # Start a new edition: a stream on this one may not have read all compacted appends yet.
            self._write(
                table, self._scan(table, []), _CHANGED, None, self.live_paths(table)
            )
        live_files = set(folders.list_input_files(self.read(table)))
        skipped_files = []
        for file in sorted(
            set(folders.list_input_files(self.read_all_files(table))) - live_files
        ):
            if posixpath.dirname(file) in _paths_written_this_run:
                filesystem, path = folders.get_hadoop_path(self.spark, file)
                filesystem.delete(path, False)
            else:
                skipped_files.append(file)
        return skipped_files

    @cached_property
    def _places(self) -> tuple[str, str | None]:
        """The root and seed paths, fully qualified to match the file paths Spark reports."""
        seed = self.seed and folders.qualify_path(self.spark, self.seed)
        return folders.qualify_path(self.spark, self.root), seed

    def _folder(self, table: str) -> str:
        return f"{self._places[0]}/{table}"

    def _seed_path(self, table: str) -> str:
        return table_path(self._places[1], table)

    def _is_seeded(self, table: str) -> bool:
        return self.seed is not None and folders.exists(
            self.spark, self._seed_path(table)
        )

    def _write(
        self,
        table: str,
        df: DataFrame,
        mode: str,
        batch: str | None = None,
        retained_paths: Sequence = (),
    ) -> DataFrame:
        table_dir = self._folder(table)
        write_id = uuid.uuid4().hex
        staging_path = f"{table_dir}/pending-{write_id}"
        _paths_written_this_run.add(staging_path)
        _fit(df, table).write.format(self.file_format).options(**self.options).save(
            staging_path
        )
        if retained_paths:
            entries = [
                path.replace(self._seed_path(table), _SEED_MARK)
                for path in retained_paths
            ]
            manifest = json.dumps([path.removeprefix(table_dir) for path in entries])
            folders.write_text(self.spark, f"{staging_path}/{_KEPT_LIST}", manifest)
        serial = max((write.serial for write in self._writes(table)), default=0) + 1
        path = f"{table_dir}/{serial:010d}-{mode}-{batch or write_id}"
        folders.rename(self.spark, staging_path, path)
        _paths_written_this_run.symmetric_difference_update({staging_path, path})
        return self._scan(table, [path])

    def _merge(self, table: str, append_paths: list[str]) -> None:
        small_paths = [
            path
            for path in append_paths
            if folders.size(self.spark, path) < SMALL_APPEND_BYTES
        ]
        retained_paths = [
            path for path in self.live_paths(table) if path not in small_paths
        ]
        self._write(
            table,
            self._scan(table, small_paths).hint("rebalance"),
            _MERGED,
            None,
            retained_paths,
        )

    def _reader(self, table: str) -> DataFrameReader:
        reader = self.spark.read.format(self.file_format).options(**self.options)
        return reader.schema(schema_of(table))

    def _scan(self, table: str, paths: list[str], *extra_cols: Column) -> DataFrame:
        store_paths = [
            path for path in paths if path.startswith(f"{self._folder(table)}/")
        ]
        seed_paths = sorted(set(paths).difference(store_paths))
        listing_conf = {folders.LISTING_PARALLELISM_KEY: get_parallelism(self.spark)}
        with _conf_lock, temporary_settings(self.spark, listing_conf):
            scans = (
                [self.spark.read.schema(schema_of(table)).parquet(*seed_paths)]
                if seed_paths
                else []
            )
            scans += (
                [self._reader(table).load(store_paths)]
                if store_paths or not seed_paths
                else []
            )
        return reduce(
            DataFrame.union, (scan.select("*", *extra_cols) for scan in scans)
        )

    def _writes(self, table: str) -> list[_PendingWrite]:
        writes = []
        for name in folders.list_child_names(self.spark, self._folder(table)):
            serial, *rest = name.split("-", 2)
            if serial.isdigit() and len(rest) == 2:
                writes.append(
                    _PendingWrite(int(serial), *rest, f"{self._folder(table)}/{name}")
                )
        return writes

    def _sources(self, table: str, writes: list[_PendingWrite]) -> list[str]:
        """Resolve the paths in the table's snapshot as of the given writes."""
        last_rewrite = max(
            (i for i, write in enumerate(writes) if write.mode != _ADDED), default=None
        )
        if last_rewrite is None:
            retained_paths = [self._seed_path(table)] if self._is_seeded(table) else []
        else:
            manifest = (
                folders.read_text(
                    self.spark, f"{writes[last_rewrite].path}/{_KEPT_LIST}"
                )
                or "[]"
            )
            retained_paths = [
                (
                    self._folder(table) + entry
                    if entry.startswith("/")
                    else entry.replace(_SEED_MARK, self._seed_path(table))
                )
                for entry in json.loads(manifest)
            ]
        return retained_paths + [write.path for write in writes[last_rewrite:]]


def _make_key_filter(keys_df: DataFrame, how: str) -> Step:
    return lambda df: skew_join(df, keys_df, keys_df.columns, how)


def _fit(df: DataFrame, table: str) -> DataFrame:
    """Select and cast columns to match the table's schema, filling missing columns with null."""
    input_cols = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({column.name if column.name in input_cols else 'NULL'} "
            f"AS {column.dataType.simpleString()}) AS {column.name}"
            for column in schema_of(table)
        )
    )
