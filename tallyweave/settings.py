"""Tuning parameters read from the Spark session config. They affect how work is distributed, never the results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer session setting with a default value."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Keys with more rows than this are treated as hot and split across tasks in joins, windows and sorted lists.
HOT_KEY_ROWS = Setting("spark.tallyweave.hotKeyRows", 100_000)

# Rows per side of one tile in a many-to-many join.
TILE_ROWS = Setting("spark.tallyweave.tileRows", 500)

# Friends with an in-degree above this are not expanded into pairs when searching for top matches.
HUB_IN_DEGREE = Setting("spark.tallyweave.hubListers", 200)

# Skip hot-key detection for inputs estimated at or below this size, since even the hottest key fits in a small task.
SMALL_INPUT_BYTES = Setting("spark.tallyweave.smallInputBytes", 8 << 20)

# Approximate maximum stored bytes per task when shuffling a full table.
SHUFFLE_TASK_BYTES = Setting("spark.tallyweave.shuffleTaskBytes", 32 << 20)

# Approximate size limit for broadcasting a lookup table's most frequent keys; the remaining keys are shuffled.
FREQUENT_KEY_BYTES = Setting("spark.tallyweave.frequentKeyBytes", 16 << 20)

# Stop lists with up to this many entries may be inlined in the query plan; longer lists are joined.
INLINE_STOP_WORDS = Setting("spark.tallyweave.inlineStopWords", 10_000)

# With at least this many points, k-means stops rescanning those too far from a cluster boundary to be reassigned.
BOUNDARY_POINTS = Setting("spark.tallyweave.borderlandPoints", 20_000_000)

# Parquet row group size for wide-column tables, which bounds how much a single-row lookup reads from each file.
ROW_GROUP_BYTES = Setting("spark.tallyweave.rowGroupBytes", 8 << 20)

# Size, in 64-bit words, of the Bloom filter that is broadcast instead of a large batch of lookup keys.
KEY_FILTER_WORDS = Setting("spark.tallyweave.keyFilterWords", 1 << 20)
