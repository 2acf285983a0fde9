"""Daily gold that follows corrected deliveries of its lines.

A corrected delivery replaces all earlier bronze, but usually differs in a few days. Beside gold
lies one digest per day of the lines that it counts. The new lines' digests show which days
differ, and only those are computed and written again, from the new lines, so that withdrawn
lines no longer count and new ones do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions import columns as C
from tillroll.operators import cleaning, metrics
from tillroll.sources import layers
from tillroll.sources.warehouse_store import remove_own_folder

DIGESTS = "invoice_date date, line_count long, high long, low long"


def day_digests(silver: DataFrame) -> DataFrame:
    """One row per day that tells its set of counted lines from any other, copies included.

    The lines' hashes are added up in two halves, so lines never move between tasks.
    """
    columns = [F.col(c) for c in schemas.BRONZE_COLUMNS]
    # A null leaves a hash as it is, so which columns are null is hashed too.
    line = F.xxhash64(*columns, *(c.isNull() for c in columns))
    lines = cleaning.keep_dated_lines(silver).select(C.invoice_day().alias("invoice_date"), line.alias("line"))
    return lines.groupBy("invoice_date").agg(
        F.count("*").alias("line_count"),
        F.sum(F.shiftrightunsigned("line", 32)).alias("high"),
        F.sum(F.col("line").bitwiseAND(F.lit(0xFFFFFFFF))).alias("low"),
    )


class CorrectedGold:
    """Gold in ``root/gold``, one folder per date, and its digests in ``root/digests``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.gold, self.digests = f"{root}/gold", f"{root}/digests"
        self.own = False

    def write(self, silver: DataFrame) -> None:
        """Write gold and digests of all days anew."""
        layers.write_gold(metrics.daily_sales(silver), self.gold)
        day_digests(silver).write.mode("overwrite").parquet(self.digests)
        self.own = True

    def correct(self, silver: DataFrame) -> DataFrame:
        """Bring gold in line with the corrected lines; return ``invoice_date, change`` of its days.

        ``change`` is ``added``, ``changed`` or ``same``. The folders of days that stay the same
        aren't touched. A day without lines loses its folder if this object wrote it, else the
        folder stays and holds no rows. Run again, also after a stop, a correction ends the same.
        """
        new = layers.checkpointed(day_digests(silver))
        stored = self.spark.read.schema(DIGESTS).parquet(self.digests) if layers.exists(self.spark, self.digests) else self.spark.createDataFrame([], DIGESTS)
        before = layers.read_gold(self.spark, self.gold).select("invoice_date", F.lit(True).alias("had_gold"))
        same = F.struct("line_count", "high", "low")
        days = before.join(stored.select("invoice_date", same.alias("old")), "invoice_date", "left").join(new.select("invoice_date", same.alias("new")), "invoice_date", "full_outer")
        change = F.when(F.col("had_gold").isNull(), "added").when(F.col("new").isNull(), "gone").when(F.col("old").eqNullSafe(F.col("new")), "same").otherwise("changed")
        changes = layers.checkpointed(days.select("invoice_date", change.alias("change")))

        touched = changes.where(F.col("change").isin("added", "changed")).select("invoice_date")
        lines = _of_days(silver, touched)
        layers.merge_gold_days(metrics.daily_sales(lines), self.gold)
        for row in changes.where("change = 'gone'").collect():  # a few dates
            self._empty(f"{self.gold}/invoice_date={row['invoice_date']}")
        new.write.mode("overwrite").parquet(self.digests)
        return changes.where("change != 'gone'")

    def _empty(self, folder: str) -> None:
        if self.own:
            remove_own_folder(self.spark, folder)
        else:
            self.spark.createDataFrame([], schemas.GOLD_FILE).write.mode("overwrite").parquet(folder)


def _of_days(silver: DataFrame, days: DataFrame) -> DataFrame:
    """The lines of the given invoice dates."""
    days = days.select(F.col("invoice_date").alias("_day"))
    return silver.join(days, C.invoice_day() == F.col("_day"), "left_semi")
