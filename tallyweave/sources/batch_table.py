"""A merge-on-read catalog table with exactly-once appends of named batches.

Plain Parquet tables do not support row updates, so each batch is appended as a separate partition and partitions
are merged on read. The cost of an update therefore depends on the batch size, not the table size. A batch is
committed only once a numbered marker file references it, so partial writes are never visible and are safe to
retry. The latest marker lists all live partitions, so no operation has to replay the table's history.

Assumes a single writer at a time.
"""

import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from tallyweave.sources.files import Location, escape_glob
from tallyweave.sources.tables import create_local_df
from tallyweave.workspace import temporary_steps

_DEFINITION = "_table.json"
_MARKERS = "_batches"
_NAMES = "_names"
_DROPS = "_drops"

# Number of same-tier partitions that are compacted into one partition of the next tier. Tiered compaction keeps
# both read and write amplification logarithmic in the number of batches.
BATCHES_PER_TIER = 16

MergeFn = Callable[[DataFrame], DataFrame]


class _CommittedPartition(NamedTuple):
    """A committed partition: a single batch at tier 0, or the output of a compaction at higher tiers."""

    write_id: str
    batch: str | None
    tier: int


class BatchTable:
    """A managed Parquet table whose current state is ``merge`` applied to the rows of all its batches.

    ``merge`` must preserve the table's columns and be associative: merging its result with more rows must equal
    merging all rows at once. Sums, minima and set unions all qualify. Without ``merge``, the table is append-only.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        schema: str,
        merge: MergeFn = lambda rows: rows,
        partition_by: Sequence[str] = (),
        parquet_options: Mapping[str, object] | None = None,
    ):
        if not re.fullmatch(r"\w+(\.\w+)?", name, re.ASCII):
            raise ValueError(
                f"expected a name like 'table' or 'database.table', got {name!r}"
            )
        self.spark = spark
        self.name = name if "." in name else f"{spark.catalog.currentDatabase()}.{name}"
        self.columns = StructType.fromDDL(schema).names
        self._schema = schema
        self._merge = merge
        self._partition_by = list(partition_by)
        self._parquet_options = dict(parquet_options or {})
        self._found: tuple[Location, Location] | None = None
        self._n_markers = 0

    def exists(self) -> bool:
        """Return whether the table exists. Raise if an unrelated table has this name, so it is never modified.

        Without a metastore, catalog entries are lost when the session ends. If the table's files are still in
        the database directory, the table is re-registered here so that jobs can still be restarted.
        """
        is_registered, folder, metadata_dir = self._locate()
        definition = (metadata_dir / _DEFINITION).read_json()
        self._found, self._n_markers = None, 0
        if definition is None:
            return False
        if not set(self.columns) <= set(definition["columns"]):
            raise ValueError(f"{self.name} is some other kind of table")
        if not is_registered:
            self._register(folder)
        self._found = folder, metadata_dir
        return True

    def create(self, **properties: object) -> bool:
        """Atomically create the table with its properties if it does not exist. Return whether it was created."""
        if self.exists():
            return False
        is_registered, folder, metadata_dir = self._locate()
        if (metadata_dir / _MARKERS).exists():
            raise ValueError(
                f"{folder} holds batches, but no definition of a table that this version can read"
            )
        if not is_registered:
            has_definition_file = (folder / _DEFINITION).exists()
            self._register(folder if has_definition_file else None)
            _, folder, metadata_dir = self._locate()
        (metadata_dir / _DEFINITION).write_json(
            {"columns": self.columns, "properties": properties}
        )
        self._found = folder, metadata_dir
        return True

    def drop(self, if_exists: bool = False) -> bool:
        """Drop the table and return whether it existed. A new table with the same name starts empty.

        The catalog deletes the files of a managed table. Files left by an earlier process that ran without a
        metastore are only marked as dropped; see :meth:`leftovers`.
        """
        if not self.exists():
            if if_exists:
                return False
            raise LookupError(f"table {self.name} does not exist")
        (self.folder / _DROPS / uuid.uuid4().hex).write_text()
        self.spark.sql(f"DROP TABLE {self.name}")
        self._found = None
        return True

    def leftovers(self) -> Location | None:
        """Return the directory of a dropped table if its files remain, so that the owner can delete them."""
        _, folder, _ = self._locate()
        return folder if (folder / _DROPS).exists() and not self.exists() else None

    @property
    def folder(self) -> Location:
        return self._places()[0]

    @property
    def records(self) -> Location:
        """The directory containing the table's metadata files."""
        return self._places()[1]

    def properties(self) -> dict:
        return (self.records / _DEFINITION).read_json()["properties"]

    def has_batch(self, batch: str) -> bool:
        """Return whether the named batch was committed, even if it has since been compacted."""
        marker_ref = self._name_file(batch).read_json()
        manifest = (
            None
            if marker_ref is None
            else self._marker(marker_ref["marker"]).read_json()
        )
        return (
            manifest is not None and _CommittedPartition(*manifest[-1]).batch == batch
        )

    def recent_batches(self) -> list[str]:
        """Return the names of committed batches that have not been compacted, oldest first."""
        return [
            partition.batch for partition in self._live_writes() if not partition.tier
        ]

    def is_new(self) -> bool:
        """Return whether the table has never had a batch committed."""
        return not self._live_writes()

    def append(self, batch: str, rows: DataFrame) -> bool:
        """Append a batch unless one with the same name is already committed. Return whether it was appended."""
        if self.has_batch(batch):
            return False
        self._write(rows, batch, replacing=[])
        return True

    def read(self) -> DataFrame:
        """Return a snapshot of the merged rows. It becomes unreadable once compaction deletes its files."""
        return self._merge(self.rows())

    def rows(self, before: str | None = None) -> DataFrame:
        """Return the unmerged rows, optionally limited to those written before the named batch."""
        partitions = self._live_writes()
        return self._scan(
            partitions
            if before is None
            else partitions[: self._position(partitions, before)]
        )

    def later_rows(self) -> DataFrame:
        """Return the unmerged rows, excluding the oldest batch or compacted partition."""
        return self._scan(self._live_writes()[1:])

    def rows_of(self, batch: str) -> DataFrame:
        """Return the rows appended by the named batch."""
        partitions = self._live_writes()
        return self._scan([partitions[self._position(partitions, batch)]])

    def compact(self, merge: MergeFn | None = None) -> None:
        """Compact all batches into one partition, using ``merge`` if given or the table's merge function otherwise.

        Readers switch to the compacted partition once its marker is written, and only then are the old
        partitions dropped from the catalog. The table stays complete if compaction is interrupted at any point.
        """
        if partitions := self._live_writes():
            self._rewrite(partitions, merge or self._merge)
        self._drop_unused_partitions()

    def compact_if_fragmented(self) -> None:
        """Compact the newest partitions once they fill a tier, leaving older, larger partitions untouched.

        Replaced partitions are not dropped until the next compaction, so that in-flight reads can finish.
        """
        if self._full_tier():
            self._drop_unused_partitions()
            while tier_partitions := self._full_tier():
                self._rewrite(tier_partitions, self._merge)

    def _rewrite(self, partitions: list[_CommittedPartition], merge: MergeFn) -> None:
        with temporary_steps(self.spark):
            self._write(merge(self._scan(partitions)), None, replacing=partitions)

    def _full_tier(self) -> list[_CommittedPartition]:
        latest = self._live_writes()[-BATCHES_PER_TIER:]
        return (
            latest
            if len(latest) == BATCHES_PER_TIER
            and len({partition.tier for partition in latest}) == 1
            else []
        )

    def _drop_unused_partitions(self) -> None:
        live_write_ids = {partition.write_id for partition in self._live_writes()}
        for (partition_path,) in self.spark.sql(
            f"SHOW PARTITIONS {self.name}"
        ).collect():
            partition_values = dict(
                segment.split("=", 1) for segment in partition_path.split("/")
            )
            if partition_values["write_id"] not in live_write_ids:
                spec = ", ".join(
                    f"{column} = {{{column}}}" for column in partition_values
                )
                literals = {
                    column: unquote(value) for column, value in partition_values.items()
                }
                self.spark.sql(
                    f"ALTER TABLE {self.name} DROP PARTITION ({spec})", **literals
                )

    def _locate(self) -> tuple[bool, Location, Location]:
        """Return whether the table is in the catalog, its directory, and its current metadata directory."""
        is_registered = self.spark.catalog.tableExists(self.name)
        if is_registered:
            describe_rows = self.spark.sql(
                f"DESCRIBE TABLE EXTENDED {self.name}"
            ).collect()
            details = {row.col_name: row.data_type for row in describe_rows}
            if not {"write_id", *self.columns} <= details.keys():
                raise ValueError(f"{self.name} is some other kind of table")
            folder = Location(self.spark, details["Location"])
        else:
            database, table = self.name.split(".")
            folder = (
                Location(
                    self.spark, self.spark.catalog.getDatabase(database).locationUri
                )
                / table.lower()
            )
        n_drops = len((folder / _DROPS).names())
        return (
            is_registered,
            folder,
            folder / f"_after_drop_{n_drops}" if n_drops else folder,
        )

    def _places(self) -> tuple[Location, Location]:
        if self._found is None and not self.exists():
            raise LookupError(f"table {self.name} does not exist")
        return self._found

    def _register(self, folder: Location | None) -> None:
        """Register the table in the catalog as a managed table, or as an external table if ``folder`` is given."""
        partition_columns = ", ".join(["write_id", *self._partition_by])
        create_sql = (
            f"CREATE TABLE {self.name} ({self._schema}, write_id string) USING parquet"
        )
        if options := ", ".join(
            f"'{key}' = '{value}'" for key, value in self._parquet_options.items()
        ):
            create_sql += f" OPTIONS ({options})"
        if folder is None:
            self.spark.sql(f"{create_sql} PARTITIONED BY ({partition_columns})")
        else:
            self.spark.sql(
                f"{create_sql} PARTITIONED BY ({partition_columns}) LOCATION {{folder}}",
                folder=str(folder),
            )

    def _marker(self, number: int) -> Location:
        return self.records / _MARKERS / f"{number:010d}.json"

    def _name_file(self, batch: str) -> Location:
        return self.records / _NAMES / f"{quote(batch, safe='')}.json"

    def _live_writes(self) -> list[_CommittedPartition]:
        # Marker numbers are contiguous, so find the latest by exponential search from the last one seen.
        step = 1
        while step:
            if self._marker(self._n_markers + step - 1).exists():
                self._n_markers, step = self._n_markers + step, 2 * step
            else:
                step //= 2
        while self._n_markers:
            if manifest := self._marker(self._n_markers - 1).read_json():
                return [_CommittedPartition(*entry) for entry in manifest]
            self._n_markers -= 1
        return []

    def _position(self, partitions: list[_CommittedPartition], batch: str) -> int:
        for index, partition in enumerate(partitions):
            if partition.batch == batch:
                return index
        raise LookupError(f"{self.name} has no batch {batch!r}, or has compacted it")

    def _partition(self, write_id: str) -> Location:
        return self.folder / f"write_id={write_id}"

    def _scan(
        self, partitions: list[_CommittedPartition], files: Sequence[Location] = ()
    ) -> DataFrame:
        # Reading by path pins the file list now and picks up batches written by other processes. An empty batch
        # may have no directory.
        partition_dirs = filter(
            Location.exists,
            (self._partition(partition.write_id) for partition in partitions),
        )
        paths = [escape_glob(location) for location in (*partition_dirs, *files)]
        if not paths:
            return create_local_df(self.spark, [], self._schema)
        return self._reader().parquet(*paths).select(*self.columns)

    def _reader(self) -> DataFrameReader:
        return self.spark.read.schema(self._schema).option("basePath", str(self.folder))

    def _write(
        self, rows: DataFrame, batch: str | None, replacing: list[_CommittedPartition]
    ) -> None:
        retained_partitions = [
            partition for partition in self._live_writes() if partition not in replacing
        ]
        marker_number = self._n_markers
        # Each attempt writes to a unique partition, so partial output from a failed attempt is never read.
        write_id = f"{marker_number:010d}-{uuid.uuid4().hex[:8]}"
        self._insert(rows, write_id)
        if batch is not None:
            self._name_file(batch).write_json({"marker": marker_number})
        tier = max((partition.tier + 1 for partition in replacing), default=0)
        self._marker(marker_number).write_json(
            [*retained_partitions, _CommittedPartition(write_id, batch, tier)]
        )

    def _insert(self, rows: DataFrame, write_id: str) -> None:
        columns = [
            name for name in self.columns if name not in self._partition_by
        ] + self._partition_by
        partition_spec = ", ".join([f"write_id = '{write_id}'", *self._partition_by])
        insert_sql = f"INSERT INTO {self.name} PARTITION ({partition_spec}) SELECT * FROM {{rows}}"
        rows.sparkSession.sql(insert_sql, rows=rows.select(*columns))
