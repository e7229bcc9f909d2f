"""A Parquet table with exactly-once appends and upserts, tracked by batch ID."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from clickloom import storage
from clickloom.operators.lookups import inner_join_lookup

BUCKETS_SETTING = "spark.clickloom.tableBuckets"
BUCKETS = 8

_VERSION = "_version"
_PART = "_part"


@dataclass(frozen=True)
class BatchTable:
    """A merge-on-read table with one directory per batch, so write cost scales with batch size.

    A batch is committed once Spark marks its directory complete; partial output from an interrupted
    run is ignored. Concurrent writers are not supported.

    With ``keys``, rows are deduplicated by key, keeping the greatest ``newest_by`` and breaking ties
    by latest write. If that row matches the SQL condition ``deleted``, it is a tombstone that
    deletes the key. Rows are bucketed by ``bucket_by``, which upserts must never change, and sorted
    by ``sort_by``. A lookup reads only the buckets for its keys. ``spark.clickloom.tableBuckets``
    sets the bucket count on the first write. A bucket is compacted after at least ``compact_every``
    batches have written to it; the threshold varies by bucket to stagger compactions.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: Sequence[str] = ()
    bucket_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    newest_by: Sequence[str] = ()
    deleted: str = "false"
    compact_every: int = 32

    def has(self, batch_id: str) -> bool:
        """Return whether the batch has already been committed."""
        return storage.sanitize_folder_name(batch_id) in {
            name.split("-", 2)[2] for name in self._batches()
        }

    @storage.short_lived_stages()
    def write(self, batch_id: str, df: DataFrame) -> None:
        """Append the rows, or upsert them if the table has keys. No-op for a committed batch."""
        if self.has(batch_id):
            return
        version = (
            max((int(name.split("-")[0]) for name in self._batches()), default=0) + 1
        )
        df = df.withColumn(_VERSION, lit(version)).to(self._versions([]).schema)
        to_compact = {
            bucket: paths
            for bucket, paths in self._live_folders().items()
            if self.keys
            and len(paths) >= self.compact_every + bucket % self.compact_every
        }
        num_buckets = self._bucket_count()
        bucket = self._bucket(num_buckets)
        if to_compact:
            df = storage.stage(df)
            to_compact = self._touched(to_compact, df)
            existing_df = self._versions(chain(*to_compact.values()))
            compacted_df = self._winners(
                existing_df.union(df.filter(bucket.isin(*to_compact)))
            )
            df = df.filter(~bucket.isin(*to_compact)).union(
                self._without_deleted(compacted_df, bucket)
            )

        partition_type = when(bucket.isin(*to_compact), "whole").otherwise("batch")
        df = df.withColumn(_PART, concat_ws("-", bucket, partition_type))
        if self.bucket_by:
            df = df.hint("rebalance", _PART)
        batch_dir = (
            f"{version:010d}-{num_buckets}-{storage.sanitize_folder_name(batch_id)}"
        )
        writer = df.sortWithinPartitions(_PART, *self.sort_by).write.partitionBy(_PART)
        writer.options(**storage.WRITE_OPTIONS).parquet(
            f"{self.folder}/{batch_dir}", mode="overwrite"
        )

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        active_paths = self._live_folders()
        return self._current(
            self._versions(chain(*active_paths.values())), active_paths.values()
        )

    def read_matching(
        self, lookup_df: DataFrame, where: Column | None = None
    ) -> DataFrame:
        """Join current rows with ``lookup_df``, a materialized table unique on ``bucket_by``.

        Unmatched rows are dropped before any shuffle. ``where`` is pushed down to the scan and
        applied before deduplication, so an older version of a row may be returned if its current
        version fails the predicate.
        """
        active_paths = self._touched(self._live_folders(), lookup_df)
        versions = self._versions(chain(*active_paths.values()))
        versions = versions if where is None else versions.filter(where)
        matched_df = inner_join_lookup(
            versions, lookup_df if active_paths else lookup_df.limit(0), self.bucket_by
        )
        return self._current(matched_df, active_paths.values())

    def _batches(self) -> list[str]:
        """List committed batch directories, named ``<version>-<num_buckets>-<batch_id>``."""
        return storage.complete_subfolders(self.spark, self.folder)

    def _bucket_count(self) -> int:
        if batches := self._batches():
            return int(batches[0].split("-")[1])
        return (
            int(self.spark.conf.get(BUCKETS_SETTING, str(BUCKETS)))
            if self.bucket_by
            else 1
        )

    def _bucket(self, num_buckets: int) -> Column:
        return (
            pmod(xxhash64(*self.bucket_by), lit(num_buckets))
            if self.bucket_by
            else lit(0)
        )

    def _live_folders(self) -> dict[int, list[str]]:
        """Return each bucket's committed partition paths, starting from its latest compaction."""
        committed = set(self._batches())
        active_paths = defaultdict(list)
        for path in storage.glob_paths(self.spark, f"{self.folder}/*/{_PART}=*"):
            batch_dir, partition_dir = path.split("/")[-2:]
            bucket, partition_type = partition_dir.removeprefix(f"{_PART}=").split("-")
            if batch_dir in committed:
                previous_paths = (
                    active_paths[int(bucket)] if partition_type == "batch" else []
                )
                active_paths[int(bucket)] = [
                    *previous_paths,
                    f"{self.folder}/{batch_dir}/{partition_dir}",
                ]
        return dict(active_paths)

    def _touched(
        self, bucket_paths: dict[int, list[str]], df: DataFrame
    ) -> dict[int, list[str]]:
        """Prune ``bucket_paths`` to the buckets that the rows of ``df`` hash to."""
        if not bucket_paths:
            return {}
        buckets = df.select(self._bucket(self._bucket_count())).distinct().collect()
        return {
            bucket: bucket_paths[bucket]
            for (bucket,) in buckets
            if bucket in bucket_paths
        }

    def _versions(self, paths: Iterable[str]) -> DataFrame:
        return self.spark.read.schema(f"{self.schema}, {_VERSION} int").parquet(*paths)

    def _current(
        self, versions: DataFrame, bucket_paths: Iterable[list[str]]
    ) -> DataFrame:
        needs_dedup = self.keys and any(len(paths) > 1 for paths in bucket_paths)
        latest_df = self._winners(versions) if needs_dedup else versions
        return latest_df.filter(~expr(self.deleted)).drop(_VERSION)

    def _winners(self, versions: DataFrame) -> DataFrame:
        value_columns = [name for name in versions.columns if name not in self.keys]
        ordering = (
            struct(*self.newest_by, _VERSION) if self.newest_by else col(_VERSION)
        )
        latest_values = [max_by(name, ordering).alias(name) for name in value_columns]
        return (
            versions.groupBy(*self.keys).agg(*latest_values).select(*versions.columns)
        )

    def _without_deleted(self, latest_df: DataFrame, bucket: Column) -> DataFrame:
        """Drop all but one tombstone per bucket, so empty buckets get a compacted partition too."""
        tombstones = (
            latest_df.filter(self.deleted)
            .withColumn(_PART, bucket)
            .dropDuplicates([_PART])
        )
        return latest_df.filter(~expr(self.deleted)).union(tombstones.drop(_PART))
