"""Totals that later runs carry on, each record counted once.

Two small tables stand for all records read so far: the totals of each place,
and one bit for every position of the topics.  A new batch is compared with the
bits of its own offset ranges, so old records are never read again, however
late a copy of one arrives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogflow.schemas import PM10_ALERT_THRESHOLD
from smogflow.streaming.sinks import ChangelogFolder
from smogflow.streaming.versions import VersionedTable

_BYTE = 8
BUCKETS_PER_PART = 4096  # of 32,768 positions each


def _columns(**types: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in types.items()])


TEXT, INT, LONG = T.StringType(), T.IntegerType(), T.LongType()
TOTALS = _columns(stationLocation=TEXT, gas_count=LONG, top=LONG, total=LONG, readings=LONG)
SEEN = _columns(topic=TEXT, partition=INT, bucket=LONG, bits=T.BinaryType())
TABLE = _columns(stationLocation=TEXT, gas_count=LONG, max_pm10=INT, averagePM10=T.DoubleType())


def _positions(rows: DataFrame) -> DataFrame:
    """Adds where the bit of each row's position is kept."""
    bucket = F.bitmap_bucket_number(F.col("offset") + 1)
    part = F.concat_ws("-", "topic", "partition", F.floor(bucket / BUCKETS_PER_PART).cast("string"))
    return rows.withColumns({"bucket": bucket, "bit": F.bitmap_bit_position(F.col("offset") + 1), "part": part})


def _is_set(bits: Column, bit: Column) -> Column:
    byte = F.conv(F.hex(F.substr(bits, (F.floor(bit / _BYTE) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, (bit % _BYTE).cast("int")) == 1


class PlaceTotals:
    """Gas count, largest and mean PM10 of each place over all records taken in so far.

    ``table`` can be read at any time, also under ``view_name``; ``changes``
    holds the rows that each batch changed, keyed by place.
    """

    def __init__(self, spark: SparkSession, path: str, view_name: str | None = None):
        self.totals = VersionedTable(spark, f"{path}/totals", TOTALS)
        self.seen = VersionedTable(spark, f"{path}/seen", SEEN)
        self.changes = ChangelogFolder(spark, f"{path}/changes", ["stationLocation"], TABLE)
        self.view_name = view_name

    def table(self, threshold: int = PM10_ALERT_THRESHOLD) -> DataFrame:
        return self._shown(self.totals.read(), threshold)

    def _shown(self, totals: DataFrame, threshold: int = PM10_ALERT_THRESHOLD) -> DataFrame:
        top = F.when(F.col("top") > threshold, F.col("top")).cast("int")
        mean = F.when(F.col("readings") > 0, F.col("total") / F.col("readings")).cast("double")
        return totals.select("stationLocation", "gas_count", top.alias("max_pm10"), mean.alias("averagePM10"))

    def take_in(self, records: DataFrame, source: str, batch_id: int) -> None:
        """Add ``records`` (``topic``, ``partition``, ``offset``, ``order``, ``is_gas``, ``stationLocation``, ``pm10``).

        Of records at one position the one with the smallest ``order`` counts,
        unless an earlier batch had the position already.  A batch of a
        ``source`` that is repeated after a stop is not added again.
        """
        known = _positions(records)
        if self.totals.latest().done.get(source, -1) < batch_id:
            parts = [r[0] for r in known.select("part").distinct().collect()]
            fresh = known.join(self.seen.read(parts), ["topic", "partition", "bucket"], "left")
            fresh = fresh.where(F.col("bits").isNull() | ~_is_set(F.col("bits"), F.col("bit")))
            once = fresh.groupBy("topic", "partition", "offset").agg(
                F.min(F.struct("order", "is_gas", "stationLocation", "pm10")).alias("r")
            )
            pm10 = F.when(~F.col("is_gas"), F.col("pm10")).cast("bigint")
            added = once.select("r.*").where("stationLocation IS NOT NULL").groupBy("stationLocation").agg(
                F.count_if("is_gas").alias("gas_count"),
                F.max(pm10).alias("top"),
                F.coalesce(F.sum(pm10), F.lit(0)).alias("total"),
                F.count(pm10).alias("readings"),
            )
            sums = [F.sum(c).alias(c) for c in ("gas_count", "total", "readings")]
            whole = self.totals.read().unionByName(added).groupBy("stationLocation").agg(*sums, F.max("top").alias("top"))
            self.totals.write(whole, keep=False, done={source: batch_id})
        # Both steps below may be repeated after a stop; neither changes anything the second time.
        places = records.select("stationLocation").distinct()
        changed = self.totals.read().join(places, "stationLocation", "left_semi")
        self.changes.write_batch(self._shown(changed), self.totals.latest().number)
        if self.seen.latest().done.get(source, -1) < batch_id:
            self._mark(known, source, batch_id)
        if self.view_name:
            self.table().createOrReplaceTempView(self.view_name)

    def _mark(self, known: DataFrame, source: str, batch_id: int) -> None:
        bits = known.groupBy("part", "topic", "partition", "bucket").agg(F.bitmap_construct_agg("bit").alias("bits"))
        touched = [r[0] for r in bits.select("part").distinct().collect()]
        part = F.concat_ws("-", "topic", "partition", F.floor(F.col("bucket") / BUCKETS_PER_PART).cast("string"))
        before = self.seen.read(touched).withColumn("part", part)
        both = bits.unionByName(before).groupBy("part", "topic", "partition", "bucket").agg(F.bitmap_or_agg("bits").alias("bits"))
        self.seen.write_parts(both.repartition("part"), "part", done={source: batch_id})
