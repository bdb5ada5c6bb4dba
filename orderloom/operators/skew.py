"""Isolate hot keys so that the remaining rows can be partitioned by key without skew."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, pmod, xxhash64

SLOTS_PER_PARTITION = 16
# A hash slot is hot if its row count exceeds this fraction of an average shuffle partition.
HOT_KEY_THRESHOLD = 0.25


class HotKeys:
    """The values of ``key`` that would skew a partition of ``rows``, plus any that share their hash slots.

    Rows are counted per hash slot rather than per key, which keeps each task's partial aggregate small. Fewer
    than ``1 / HOT_KEY_THRESHOLD`` slot IDs per shuffle partition are broadcast, regardless of data size.
    """

    def __init__(self, rows: DataFrame, key: str):
        self.width = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        # Cast to string so a key hashes to the same slot whether it is stored as int or bigint.
        self._slot = pmod(
            xxhash64(col(key).cast("string")), self.width * SLOTS_PER_PARTITION
        )
        slot_counts = rows.groupBy(self._slot.alias("_slot")).count()
        slot_shares = slot_counts.withColumn(
            "share",
            col("count") / F.sum("count").over(Window.partitionBy()) * self.width,
        )
        self._hot = broadcast(
            slot_shares.where(col("share") > HOT_KEY_THRESHOLD).select("_slot")
        )

    def only(self, rows: DataFrame) -> DataFrame:
        """Return the rows with a hot key. Accepts any DataFrame that has the key column."""
        return rows.join(self._hot, self._slot == col("_slot"), "left_semi")

    def without(self, rows: DataFrame) -> DataFrame:
        """Return the rows without a hot key, the exact complement of ``only``."""
        return rows.join(self._hot, self._slot == col("_slot"), "left_anti")
