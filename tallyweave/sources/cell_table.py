"""A persistent wide-column table with bulk writes and reads."""

import datetime
from collections.abc import Mapping, Sequence
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.operators import cell_history, cells
from tallyweave.operators.cells import CELL, DELETE, LOG_SCHEMA, PART_CELLS, PUT
from tallyweave.sources.batch_table import BatchTable
from tallyweave.sources.cell_log import CellLog
from tallyweave.workspace import temporary_steps

_FAMILIES_PATH = "_families"
_MIN_SEQ = -(2**63)
_MAX_SEQ = 2**63 - 1


class CellTable:
    """A merge-on-read catalog table of cell mutations, sorted by column family and row key.

    Families must be declared and are stored with the table's files; qualifiers need no declaration. Every write
    is a named batch that is atomic and idempotent. Invalid mutations are written to
    ``<name>_rejected`` with a ``reason``.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.log = CellLog(spark, name, LOG_SCHEMA, merge=cells.compact_log)
        self.rejected = BatchTable(
            spark, f"{name}_rejected", f"{LOG_SCHEMA}, reason string"
        )

    def exists(self) -> bool:
        return self.log.exists()

    def create(self, families: Sequence[str]) -> bool:
        """Create the table with all its families in one step. If it exists, change nothing and return False."""
        if not families or not all(families) or len(set(families)) < len(families):
            raise ValueError(
                f"expected one or more distinct, non-empty family names, got {families}"
            )
        self.rejected.create()
        return self.log.create(families=list(families))

    def drop(self, if_exists: bool = False) -> bool:
        """Drop the table with its data and families. A missing table raises ``LookupError`` unless ``if_exists``."""
        dropped = self.log.drop(if_exists)
        self.rejected.drop(if_exists=True)
        return dropped

    def families(self) -> list[str]:
        added_families = (
            unquote(name.removeprefix("family="))
            for name in (self.log.records / _FAMILIES_PATH).names()
        )
        return sorted([*self.log.properties()["families"], *added_families])

    def add_family(self, family: str) -> None:
        """Add a column family. This is a metadata-only operation."""
        if not family or family in self.families():
            raise ValueError(f"family {family!r} is empty or already declared")
        (
            self.log.records / _FAMILIES_PATH / f"family={quote(family, safe='')}"
        ).write_text()

    def apply(
        self, batch: str, mutations: DataFrame, keep_history: bool = False
    ) -> bool:
        """Apply a batch of puts and deletes, each with its own ``seq``. Return False if it was already applied.

        Values overwritten within the batch are not stored unless ``keep_history`` is set.
        """
        if self.log.has_batch(batch):
            return False
        families = self.families()
        rejected_df = mutations.withColumn(
            "reason", cells.rejection_reason(families)
        ).filter(F.col("reason").isNotNull())
        if not rejected_df.isEmpty():
            self.rejected.append(batch, rejected_df)
        return self.log.append(batch, self._to_store(mutations, families, keep_history))

    def _to_store(
        self, mutations: DataFrame, families: Sequence[str], keep_history: bool
    ) -> DataFrame:
        valid_df = cells.filter_valid_mutations(mutations, families)
        return valid_df if keep_history else cells.deduplicate_log(valid_df)

    def load(self, batch: str, cells_df: DataFrame) -> bool:
        """Bulk-load cells as a baseline that any put, earlier or later, overrides."""
        return self.apply(batch, _to_mutations(cells_df, PUT, F.lit(_MIN_SEQ)))

    def put(self, batch: str, cells_df: DataFrame) -> bool:
        """Upsert cells, overriding any stored values. This is a blind write: no stored rows are read."""
        return self.apply(batch, _to_mutations(cells_df, PUT, self._next_seq()))

    def delete_rows(self, batch: str, keys: DataFrame) -> bool:
        """Delete all cells stored under each ``row_key``. Unknown and duplicate keys are allowed."""
        null_columns = {
            name: F.lit(None).cast("string")
            for name in ("col_family", "qualifier", "cell_value")
        }
        return self.apply(
            batch,
            _to_mutations(keys.withColumns(null_columns), DELETE, self._next_seq()),
        )

    def delete_between(self, batch: str, start: str | None, stop: str | None) -> bool:
        """Delete the existing rows in ``[start, stop)``. One bound, but not both, may be null or empty (unbounded).

        Only files that overlap the range are opened, and no cell values are read.
        """
        if not start and not stop:
            raise ValueError("a range to delete needs a start or a stop")
        return self.delete_rows(
            batch,
            cells.puts(self.log.rows_between(start, stop)).select("row_key").distinct(),
        )

    def delete_ranges(self, batch: str, ranges: DataFrame) -> bool:
        """Delete the existing rows in any number of ``[start_key, stop_key)`` ranges.

        A range with a null or empty bound deletes nothing, so that one incomplete row cannot empty the table. Only
        files that overlap the ranges are opened, and each row gets one tombstone even if several ranges contain it.
        """
        if self.log.has_batch(batch):
            return False
        scans = cells.get_bounded_ranges(ranges).withColumn(
            "col_family", F.lit(None).cast("string")
        )
        with temporary_steps(self.log.spark):
            candidate_puts = cells.puts(self.log.rows_scanned(scans, self.families()))
            return self.delete_rows(
                batch, cells.find_keys_in_ranges(candidate_puts, scans)
            )

    def _next_seq(self) -> Column:
        highest_seq = max(self.log.highest_seq() or 0, 0)
        if highest_seq == _MAX_SEQ:
            raise ValueError(
                f"{self.log.name} holds the highest possible seq, so no write can be newer"
            )
        return F.lit(highest_seq + 1)

    def compact(self) -> None:
        """Rewrite the table without overwritten and deleted values. Reads are unaffected, even if interrupted."""
        self.log.compact()

    def split(self, n_regions: int) -> None:
        """Compact the table, partitioning each family into ``n_regions`` key ranges with similar cell counts."""
        self.log.split(n_regions)

    def regions(self) -> DataFrame:
        """Return ``first_key``, ``last_key``, ``n_rows`` and ``n_cells`` per ``col_family`` and non-empty ``region``.

        These reflect the last :meth:`split`. Later writes are stored outside the regions until the next split.
        """
        return self.log.regions()

    def cells(
        self,
        family: str | None = None,
        start: str | None = None,
        stop: str | None = None,
    ) -> DataFrame:
        """Return the current cells with their ``seq``, optionally filtered by family and key range ``[start, stop)``.

        Files for other families and keys are pruned.
        """
        return cells.get_current_cells(
            self.log.rows_between(start, stop, None if family is None else [family])
        )

    def get(self, row_key: str, family: str | None = None) -> DataFrame:
        """Look up one row, or one family of it, reading only its region and the matching part of each later batch.

        Nothing is written. Filtering the result by ``qualifier`` skips the other row groups of a wide row.
        """
        return cells.get_current_cells(self._log_of_row(row_key, family), [row_key])

    def _log_of_row(self, row_key: str, family: str | None) -> DataFrame:
        return self.log.rows_with_keys([row_key], None if family is None else [family])

    def get_many(self, requests: DataFrame) -> DataFrame:
        """Look up each requested ``row_key`` and ``col_family``, adding a ``qualifier`` and ``cell_value`` per cell."""
        return cells.get(self.log.rows_for(requests), requests)

    def scan(
        self,
        start: str | None = None,
        stop: str | None = None,
        part_cells: int = PART_CELLS,
    ) -> DataFrame:
        """Return all rows, or those in ``[start, stop)``, in byte order, as maps from family to qualifier to value.

        A row with more than ``part_cells`` cells is split into consecutive rows with the same key.
        """
        return cells.scan_as_maps(self.cells(start=start, stop=stop), part_cells)

    def scan_many(self, scans: DataFrame) -> DataFrame:
        """Run a DataFrame of range scans with :func:`cells.scan_ranges`, opening only the files that they overlap."""
        return cells.scan_ranges(
            cells.get_current_cells(self.log.rows_scanned(scans, self.families())),
            scans,
        )


class VersionedCellTable(CellTable):
    """A table that retains every version of a cell, with a ``stored_at`` timestamp, until it is expired.

    The timestamp is the mutation's ``arrived_at``, or the current time if the batch has no such column.
    """

    def __init__(self, spark: SparkSession, name: str):
        super().__init__(spark, name)
        self.log = CellLog(
            spark,
            name,
            f"{LOG_SCHEMA}, stored_at timestamp_ntz",
            merge=cell_history.compact_versions,
        )

    def _to_store(
        self, mutations: DataFrame, families: Sequence[str], keep_history: bool
    ) -> DataFrame:
        stored_at = (
            F.col("arrived_at")
            if "arrived_at" in mutations.columns
            else F.localtimestamp()
        )
        return cells.filter_valid_mutations(
            mutations.withColumn("stored_at", stored_at), families, keep=["stored_at"]
        )

    def versions(self) -> DataFrame:
        """Return every distinct version not masked by a tombstone, with its ``seq`` and ``stored_at``."""
        return cell_history.get_visible_versions(self.log.rows())

    def history(self, row_key: str, family: str | None = None) -> DataFrame:
        """Return the :meth:`versions` of one row, or of one family of it, at the same cost as :meth:`get`."""
        return cell_history.get_visible_versions(
            self._log_of_row(row_key, family), [row_key]
        )

    def get_as_of(self, requests: DataFrame) -> DataFrame:
        """Run point-in-time lookups with :func:`cell_history.get_as_of`, opening only the files for their keys.

        A mutation takes effect at its ``stored_at``. Only retained history can be queried: expiry removes
        old versions, and any compaction removes versions masked by a tombstone.
        """
        log = self.log.rows_for(requests).withColumnRenamed("stored_at", "arrived_at")
        return cell_history.get_as_of(log, requests)

    def expire(
        self, today: datetime.date, policies: Mapping[str, cell_history.RetentionPolicy]
    ) -> None:
        """Rewrite the table, applying each family's retention policy. The default keeps one version indefinitely.

        Tombstones are retained to mask late-arriving older puts. An interrupted run leaves the table unchanged.
        """
        if unknown_families := policies.keys() - set(self.families()):
            raise ValueError(
                f"limits were given for undeclared families: {sorted(unknown_families)}"
            )
        retention = {
            family: policies.get(family, cell_history.RetentionPolicy())
            for family in self.families()
        }
        self.log.compact(lambda log: cell_history.expire(log, today, retention))


def _to_mutations(df: DataFrame, op: str, seq: Column) -> DataFrame:
    return df.select(
        F.lit(op).alias("op"), *CELL, "cell_value", seq.cast("bigint").alias("seq")
    )
