"""Parquet tables managed by ``Versions``. Writing an already committed batch is a no-op.

Changes are merged on write, so a read is a plain scan that supports partition pruning.
"""

import logging
from collections import defaultdict
from collections.abc import Callable, Collection, Container, Mapping, Sequence
from typing import Any
from urllib.parse import unquote

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, pmod, row_number, xxhash64
from pyspark.sql.types import StructType

from watchfloor.schemas import INT, STRING, build_schema
from watchfloor.session import STORE_BUCKETS
from watchfloor.sources import files
from watchfloor.sources.tables import empty_table
from watchfloor.stores.versions import Piece, State, Versions

logger = logging.getLogger(__name__)

# A partition with more segments than this has its smaller ones compacted.
MAX_SEGMENTS = 8
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

Partition = str | None


class VersionedTable:
    """A table with an optional ``key``, partitioned by ``partition_by`` and sorted per partition.

    A segment (``Piece``) is the set of files that one version wrote to one partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str] = (),
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
        damaged_is_empty: bool = False,
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.versions = Versions(spark, path, damaged_is_empty)
        self._key = list(key)
        self._partition_by = partition_by
        self._sort_by = sort_by
        self._damaged_is_empty = damaged_is_empty
        if self.pieces() and not any(map(self._counts, self.pieces())):
            # No valid segments remain, so allow replaying any batch. Only a write persists this.
            self.versions.state = State(number=self.versions.state.number)

    def has(self, batch: str) -> bool:
        """Return whether ``batch`` has been committed."""
        return self.versions.has(batch)

    def next_batch(self, prefix: str) -> str:
        """Return an unused, numbered batch ID with the given prefix."""
        return f"{prefix}#{self.versions.state.number + 1}"

    def days(self) -> dict[int, str]:
        """Map epoch days to partition values for a date-partitioned table."""
        dates = set(map(_parse_partition, self.versions.state.pieces)) - {None}
        return {int(np.datetime64(date, "D").astype(np.int64)): date for date in dates}

    def pieces_on(self, days: Container[int]) -> list[Piece]:
        """Return the segments for ``days``. Reading them avoids listing files for other days."""
        return self.pieces({date for day, date in self.days().items() if day in days})

    def pieces(
        self, partitions: Collection[Partition] | None = None, before: str | None = None
    ) -> list[Piece]:
        """Return the segments of ``partitions`` (default all), now or ``before`` the last batch."""
        state = self.versions.state
        use_previous = before is not None and self.has(before)
        if use_previous and before != state.last_batch:
            raise KeyError(
                f"{self.versions.path} no longer has its state before {before}."
            )
        segments = state.earlier if use_previous else state.pieces
        return [
            segment
            for segment in segments
            if partitions is None or _parse_partition(segment) in partitions
        ]

    def read(self, segments: Sequence[Piece] | None = None) -> DataFrame:
        """Read the given segments, or the whole table by default."""
        return self._scan(self.pieces() if segments is None else segments).select(
            *self.schema.names
        )

    def read_last_written(self) -> DataFrame:
        """Read the rows written by the last batch, including any existing rows it rewrote."""
        return self.read(sorted({*self.pieces()} - {*self.versions.state.earlier}))

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not stored. A key range filter enables file skipping."""
        if not self.pieces():
            return df
        stored_df = self.read()
        key_ranges = df.agg(
            *[array(F.min(name), F.max(name)) for name in self._key]
        ).first()
        for name, (min_value, max_value) in zip(self._key, key_ranges):
            stored_df = stored_df.filter(col(name).between(min_value, max_value))
        return df.join(stored_df, self._key, "anti")

    def write(
        self,
        df: DataFrame,
        batch: str,
        replacing: Collection[Piece] = (),
        notes: (
            Callable[[DataFrame], Mapping[str, Any]] | Mapping[str, Any] | None
        ) = None,
    ) -> None:
        """Write ``df`` as a batch, optionally replacing existing segments.

        ``notes`` is the commit metadata, or a function that computes it from the written rows.
        """
        if not self.has(batch):
            added = self._written(df)
            notes = notes(self.read(added)) if callable(notes) else notes
            self.versions.commit(batch, added, replacing, notes)
            self._merge(MAX_SEGMENTS)

    def overwrite(self, df: DataFrame, batch: str) -> None:
        """Overwrite the whole table with ``df``."""
        self.write(df, batch, replacing=self.pieces())

    def amend(self, df: DataFrame, batch: str, stale: DataFrame) -> None:
        """Insert ``df`` and delete the stored rows whose key and partition appear in ``stale``.

        Only segments containing such rows are rewritten. ``stale`` is read up to three times.
        """
        if self.has(batch):
            return
        partition_col = col(self._partition_by).cast("string")
        affected = self.pieces(
            {row[0] for row in stale.select(partition_col).distinct().collect()}
        )
        if len(affected) > len(set(map(_parse_partition, affected))):
            matched_df = (
                self._scan(affected)
                .join(stale, self._key, "semi")
                .select("version", partition_col)
            )
            segment_ids = {
                (f"version={version}", partition)
                for version, partition in matched_df.distinct().collect()
            }
            affected = [
                segment
                for segment in affected
                if (segment.version, _parse_partition(segment)) in segment_ids
            ]
        # Write retained rows separately so the next update to the new rows does not rewrite them.
        retained_df = self.read(affected).join(stale, self._key, "anti")
        retained_segments = self._written(retained_df) if affected else []
        self.versions.commit(batch, [*retained_segments, *self._written(df)], affected)
        self._merge(MAX_SEGMENTS)

    def compact(self) -> None:
        """Compact each partition to one segment and immediately vacuum files this run no longer uses."""
        self._merge(1)
        self.versions.commit(self.next_batch("compaction"))
        self.versions.free_space()

    def _merge(self, max_segments: int) -> None:
        """Compact partitions that have more than ``max_segments`` segments.

        Where the limit allows, a segment larger than all smaller ones combined is skipped, so each
        row is rewritten only a logarithmic number of times as batches accumulate.
        """
        by_partition = defaultdict(list)
        for piece in sorted(self.pieces(), key=lambda piece: piece.size):
            by_partition[piece.part].append(piece)
        to_compact = []
        for segments in by_partition.values():
            min_to_compact = len(segments) - max_segments + 1
            if min_to_compact > 1:
                while len(segments) > min_to_compact and segments[-1].size > sum(
                    segment.size for segment in segments[:-1]
                ):
                    segments.pop()
                to_compact += segments
        if to_compact:
            df = self.read(to_compact)
            df = df if self._partition_by else df.hint("rebalance")
            self.versions.commit(None, self._written(df), to_compact)

    def _written(self, df: DataFrame) -> list[Piece]:
        version = self.versions.new_version()
        df = df.select(*self.schema.names)
        directory = self.versions.folder(version)
        partition_col = self._partition_by
        if partition_col is None:
            df.write.parquet(directory)
            partition_dirs = [""]
        else:
            # Rebalancing writes one file per small partition and splits large ones across tasks.
            sorted_df = df.hint("rebalance", partition_col).sortWithinPartitions(
                partition_col, *self._sort_by
            )
            sorted_df.write.parquet(directory, partitionBy=partition_col)
            partition_dirs = [
                name for name in files.list_names(self.spark, directory) if "=" in name
            ]
        if not partition_dirs:
            files.remove_managed_folder(self.spark, directory)
        sizes = (
            files.size_in_bytes(self.spark, f"{directory}/{name}")
            for name in partition_dirs
        )
        return [Piece(version, name, size) for name, size in zip(partition_dirs, sizes)]

    def _scan(self, segments: Sequence[Piece]) -> DataFrame:
        schema = build_schema(self.schema, version=STRING)
        paths = [
            self.versions.folder(segment.version, segment.part)
            for segment in segments
            if self._counts(segment)
        ]
        if not paths:
            return empty_table(self.spark, schema)
        return self.spark.read.load(
            paths, "parquet", schema, basePath=self.versions.path
        )

    def _counts(self, piece: Piece) -> bool:
        if not self._damaged_is_empty:
            return True
        directory = self.versions.folder(piece.version, piece.part)
        size = (
            files.size_in_bytes(self.spark, directory)
            if files.exists(self.spark, directory)
            else None
        )
        if size != piece.size:
            logger.warning(
                "The files in %s are missing or damaged and count as empty.", directory
            )
        return size == piece.size


class KeyedTable:
    """A hash-bucketed table with one row per ``key``. A batch reads and rewrites only its buckets."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str,
        damaged_is_empty: bool = False,
    ) -> None:
        table_schema = build_schema(schema, bucket=INT)
        self._table = VersionedTable(
            spark, path, table_schema, [key], "bucket", [key], damaged_is_empty
        )
        self._key = key
        self.versions = self._table.versions
        self._notes = self.versions.state.notes or {"buckets": STORE_BUCKETS.of(spark)}
        self._bucket = pmod(xxhash64(key), lit(self._notes["buckets"])).cast("int")

    def read(
        self, keys_df: DataFrame | None = None, before: str | None = None
    ) -> DataFrame:
        """Read all buckets, or those covering ``keys_df``, as of now or ``before`` a batch."""
        return self._table.read(self._pieces(keys_df, before)).drop("bucket")

    def overwrite(self, df: DataFrame, batch: str) -> None:
        """Overwrite the whole table with ``df``."""
        self._write(df, batch, self._table.pieces())

    def update(
        self,
        keys_df: DataFrame,
        batch: str,
        compute_updates: Callable[[DataFrame], DataFrame],
        keeps_unchanged: bool = False,
    ) -> None:
        """Upsert the rows that ``compute_updates`` derives from the buckets covering ``keys_df``.

        Set ``keeps_unchanged`` if it also returns unchanged rows, to skip a second read and shuffle.
        """
        if self.versions.has(batch):
            return
        segments = self._pieces(keys_df)
        stored_df = self._table.read(segments).drop("bucket")
        # Force a sort-merge join. Arrays compress so well that Spark would underestimate the table
        # size, then collect and broadcast all the stored rows in every batch.
        updated_df = compute_updates(stored_df.hint("merge"))
        if segments and not keeps_unchanged:
            combined_df = updated_df.withColumn("_age", lit(0)).unionByName(
                stored_df.withColumn("_age", lit(1))
            )
            rank = row_number().over(Window.partitionBy(self._key).orderBy("_age"))
            updated_df = combined_df.withColumn("_rank", rank).filter("_rank = 1")
        self._write(updated_df, batch, segments)

    def _write(self, df: DataFrame, batch: str, replacing: Sequence[Piece]) -> None:
        self._table.write(
            df.withColumn("bucket", self._bucket), batch, replacing, self._notes
        )

    def _pieces(
        self, keys_df: DataFrame | None, before: str | None = None
    ) -> list[Piece]:
        segments = self._table.pieces(before=before)
        if keys_df is None or not segments:
            return segments
        buckets = keys_df.select(self._bucket).distinct().collect()
        return self._table.pieces({str(row[0]) for row in buckets}, before)


def _parse_partition(piece: Piece) -> Partition:
    value = unquote(piece.part.partition("=")[2])
    return None if value == _NULL_PARTITION else value
