"""Size limits on the data held in a single broadcast, task or row.

An operator with a fast path, such as a broadcast, measures its input first. It uses the fast path
within the limit and otherwise falls back to an equivalent, fully distributed plan. These Spark
settings therefore affect a job's performance but never its results.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame


class Limit(NamedTuple):
    """An integer Spark setting and its default."""

    key: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the value of this setting in the SparkSession of `df`."""
        return int(df.sparkSession.conf.get(self.key, str(self.default)))


# Maximum uncompressed size of a broadcast table.
MAX_BROADCAST_BYTES = Limit("spark.haulbook.maxBroadcastBytes", 32 * 1024 * 1024)
# Maximum rows of one group processed by a single task.
MAX_GROUP_ROWS = Limit("spark.haulbook.maxGroupRows", 1_000_000)
# Maximum values collected into, or exploded from, a single row.
MAX_ROW_VALUES = Limit("spark.haulbook.maxRowValues", 65_536)
# Rows written per task to a partitioned table, which bounds the output file size.
ROWS_PER_WRITER = Limit("spark.haulbook.rowsPerWriter", 4_000_000)
# Maximum Parquet bytes read per task. The default is about a million delivery lines.
MAX_SCAN_BYTES = Limit("spark.haulbook.maxScanBytes", 8 * 1024 * 1024)
# Maximum rows a task retains from its scan, regardless of how they are grouped and compressed.
MAX_SCAN_ROWS = Limit("spark.haulbook.maxScanRows", 2_000_000)

SHUFFLE_PARTITIONS = Limit("spark.sql.shuffle.partitions", 200)
