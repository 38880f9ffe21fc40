"""The mutation log of a wide-column table, laid out so that selective reads scan only the relevant data.

Every batch and every compaction is range-partitioned and sorted by family and row key. Reads are then pruned
at three levels: per-file key bounds select the files to open, Parquet statistics select the row groups and pages
within them, and Bloom filters skip row groups whose key range covers a key that they do not contain.
"""

from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyweave.operators import cells, regions
from tallyweave.operators.sizing import is_small, estimate_shuffle_tasks
from tallyweave.settings import ROW_GROUP_BYTES
from tallyweave.sources.batch_table import BatchTable, MergeFn
from tallyweave.sources.files import Location, escape_glob
from tallyweave.sources.tables import create_local_df
from tallyweave.workspace import temporary_steps

# Maximum number of requested keys to push down as a Parquet filter. Larger requests only use file pruning.
MAX_PUSHED_KEYS = 1000

_ORDER = ["col_family", "row_key", "qualifier"]
_FILE_BOUNDS = "file string, col_family string, first_key string, last_key string"
_MIN_FILTER_BYTES = 2048

# Tests whether a read overlaps the inclusive range from a first to a last key, both UTF-8 encoded.
_KeyRangePredicate = Callable[[bytes, bytes], bool]


class CellLog(BatchTable):
    """A batch table of mutations. Each write records its highest ``seq`` and key bounds before it is committed.

    Large writes store bounds per file; small writes store a single pair in their summary.
    """

    def __init__(self, spark: SparkSession, name: str, schema: str, merge: MergeFn):
        row_group_bytes = ROW_GROUP_BYTES.get(spark)
        options = {
            "parquet.block.size": row_group_bytes,
            "parquet.bloom.filter.enabled#row_key": "true",
            "parquet.bloom.filter.max.bytes": max(
                row_group_bytes // 16, _MIN_FILTER_BYTES
            ),
            "parquet.bloom.filter.adaptive.enabled": "true",
        }
        super().__init__(
            spark,
            name,
            schema,
            merge,
            partition_by=["col_family"],
            parquet_options=options,
        )

    def highest_seq(self) -> int | None:
        """Return the highest stored ``seq``, or None. Only writes without a summary are scanned."""
        max_seqs = []
        for write in self._live_writes():
            summary = self._summary(write.write_id).read_json()
            max_seqs.append(
                summary["highest_seq"]
                if summary
                else self._scan([write]).agg(F.max("seq")).first()[0]
            )
        return max((seq for seq in max_seqs if seq is not None), default=None)

    def rows_with_keys(
        self, keys: Sequence[str], families: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the puts and deletes for a few row keys, optionally limiting the puts to ``families``."""
        key_array = F.lit(list(keys)).cast("array<string>")
        file_filter = F.exists(
            key_array, lambda key: key.between(F.col("first_key"), F.col("last_key"))
        )

        def range_filter(first_key: bytes, last_key: bytes) -> bool:
            return any(first_key <= str(key).encode() <= last_key for key in keys)

        return self._narrowed(file_filter, range_filter, families).filter(
            F.col("row_key").isin(list(keys))
        )

    def rows_for(self, requests: DataFrame) -> DataFrame:
        """Return a superset of the mutations needed for any number of ``row_key`` and ``col_family`` lookups."""
        lookups = (
            requests.select("row_key", "col_family")
            .dropna()
            .distinct()
            .limit(MAX_PUSHED_KEYS + 1)
            .collect()
        )
        if len(lookups) > MAX_PUSHED_KEYS:
            return self._chosen_files(
                lambda bounds: regions.prune_files_for_requests(bounds, requests)
            )
        return self.rows_with_keys(
            *(
                sorted({row[name] for row in lookups})
                for name in ("row_key", "col_family")
            )
        )

    def rows_between(
        self, start: str | None, stop: str | None, families: Sequence[str] | None = None
    ) -> DataFrame:
        """Like :meth:`rows_with_keys`, for the key range ``[start, stop)``. A null or empty bound is unbounded."""

        def overlaps(min_col: str, max_col: str) -> Column:
            return (F.col(max_col) >= (start or "")) & (
                F.col(min_col) < stop if stop else F.lit(True)
            )

        def range_filter(first_key: bytes, last_key: bytes) -> bool:
            return last_key >= (start or "").encode() and (
                not stop or first_key < stop.encode()
            )

        if not start and not stop:
            return _filter_families(self.rows(), families)
        return self._narrowed(
            overlaps("first_key", "last_key"), range_filter, families
        ).filter(overlaps("row_key", "row_key"))

    def rows_scanned(self, scans: DataFrame, families: Sequence[str]) -> DataFrame:
        """Return a superset of the mutations needed for any number of range scans on a table with ``families``."""
        return self._chosen_files(
            lambda bounds: regions.prune_files_for_scans(bounds, scans, families)
        )

    def split(self, n_regions: int) -> None:
        """Compact the log so that each file lies within one region, and record the region bounds."""
        self.compact(
            lambda log: regions.partition_by_region(self._merge(log), n_regions)
        )

    def regions(self) -> DataFrame:
        """Return the regions recorded by :meth:`split`. Empty before a split or after a later full compaction."""
        summaries = (
            self._summary(write.write_id).read_json() or {}
            for write in self._live_writes()
        )
        region_rows = [
            region for summary in summaries for region in summary.get("regions", [])
        ]
        return create_local_df(self.spark, region_rows, regions.BOUNDS_SCHEMA)

    def _narrowed(
        self,
        file_filter: Column,
        range_filter: _KeyRangePredicate,
        families: Sequence[str] | None,
    ) -> DataFrame:
        pruned_df = self._chosen_files(
            lambda bounds: _filter_families(bounds, families).filter(file_filter),
            range_filter,
        )
        return _filter_families(pruned_df, families)

    def _chosen_files(
        self,
        prune_files: Callable[[DataFrame], DataFrame],
        range_filter: _KeyRangePredicate | None = None,
    ) -> DataFrame:
        """Scan only the files whose bounds pass ``prune_files`` and the small writes that pass ``range_filter``."""

        def should_scan(write_id: str) -> bool:
            hex_keys = range_filter and (self._summary(write_id).read_json() or {}).get(
                "hex_keys"
            )
            return not hex_keys or range_filter(
                *map(bytes.fromhex, hex_keys.split("-"))
            )

        live_writes, files = self._live_writes(), []
        indexed_writes = [
            write for write in live_writes if self._file_bounds(write.write_id).exists()
        ]
        if indexed_writes:
            bounds_paths = (
                escape_glob(self._file_bounds(write.write_id))
                for write in indexed_writes
            )
            with temporary_steps(self.spark):
                matched_bounds = prune_files(
                    self.spark.read.schema(_FILE_BOUNDS).parquet(*bounds_paths)
                ).collect()
            files = [self.folder / unquote(row.file) for row in matched_bounds]
        return self._scan(
            [
                write
                for write in live_writes
                if write not in indexed_writes and should_scan(write.write_id)
            ],
            files,
        )

    def _insert(self, rows: DataFrame, write_id: str) -> None:
        """Write sorted rows and their metadata. Input with a ``region`` column must already be partitioned by it."""
        has_regions = "region" in rows.columns
        is_single_task = not has_regions and is_small(rows)
        if has_regions:
            partitioned_df = rows
        else:
            partitioned_df = (
                rows.coalesce(1)
                if is_single_task
                else rows.repartitionByRange(estimate_shuffle_tasks(rows), *_ORDER)
            )
        # Min and max metrics are unaffected by task retries.
        observation = Observation()
        metrics = [F.max("seq").cast("bigint").alias("highest_seq")]
        if is_single_task:
            metrics.append(
                F.expr("hex(min(row_key)) || '-' || hex(max(row_key)) AS hex_keys")
            )
        super()._insert(
            partitioned_df.observe(observation, *metrics).sortWithinPartitions(*_ORDER),
            write_id,
        )

        summary = {"highest_seq": None}
        if self._partition(write_id).exists():
            summary |= observation.get
            if has_regions:
                summary["regions"] = regions.bounds(cells.puts(rows)).collect()
            if not is_single_task:
                self._record_file_bounds(write_id)
        self._summary(write_id).write_json(summary)

    def _record_file_bounds(self, write_id: str) -> None:
        stored_df = self._reader().parquet(escape_glob(self._partition(write_id)))
        relative_path = F.substring_index("_metadata.file_path", "/", -3).alias("file")
        key_bounds = F.min("row_key").alias("first_key"), F.max("row_key").alias(
            "last_key"
        )
        stored_df.groupBy(relative_path, "col_family").agg(*key_bounds).write.parquet(
            str(self._file_bounds(write_id))
        )

    def _summary(self, write_id: str) -> Location:
        return self.records / "_summaries" / f"{write_id}.json"

    def _file_bounds(self, write_id: str) -> Location:
        return self.records / "_file_bounds" / write_id


def _filter_families(rows: DataFrame, families: Sequence[str] | None) -> DataFrame:
    return (
        rows
        if families is None
        else cells.filter_log_to_cells(rows, F.col("col_family").isin(list(families)))
    )
