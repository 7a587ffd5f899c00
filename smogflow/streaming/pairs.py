"""Pairs of two streams, found a micro-batch at a time.

Spark's own stream join puts every row into keyed state, one by one, to look for
its partners.  Over a long history that takes many times as long as the join
itself.  Here a batch join pairs the rows of a micro-batch with each other and
with those kept from earlier ones.  Only rows that may still find a partner are
kept, as files beside the pairs, so the job goes on where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from smogflow.schemas import ALLOWED_LATENESS
from smogflow.streaming.versions import VersionedTable

SIDES = ("left", "right")


class StreamPairs:
    """The pairs that ``join`` finds between two streams, stored in ``path``.

    ``join`` takes two batch DataFrames and pairs rows whose ``time`` differs by
    at most ``distance``.  A row may be up to ``lateness`` older than the newest
    one of its stream and still finds all its partners.
    """

    def __init__(
        self,
        left: DataFrame,
        right: DataFrame,
        path: str,
        join: Callable[[DataFrame, DataFrame], DataFrame],
        time: str,
        distance: str,
        lateness: str = ALLOWED_LATENESS,
    ):
        spark: SparkSession = left.sparkSession
        self.streams = dict(zip(SIDES, (left, right)))
        self.join = join
        self.time = time
        self.reach = F.expr(f"INTERVAL {lateness}") + F.expr(f"INTERVAL {distance}")
        empty = [spark.createDataFrame([], side.schema) for side in (left, right)]
        self.pairs = VersionedTable(spark, f"{path}/pairs", join(*empty).schema)
        rows = T.StructType([T.StructField(name, side.schema) for name, side in self.streams.items()])
        self.waiting = VersionedTable(spark, f"{path}/waiting", rows)

    def writer(self) -> DataStreamWriter:
        """A writer that reads both streams and stores each pair exactly once."""
        left, right = (rows.select(F.struct("*").alias(name)) for name, rows in self.streams.items())
        return left.unionByName(right, allowMissingColumns=True).writeStream.foreachBatch(self.take_in)

    def table(self) -> DataFrame:
        """All pairs so far."""
        return self.pairs.read()

    def take_in(self, batch: DataFrame, batch_id: int) -> None:
        """Store the pairs of one micro-batch; safe to repeat for the same batch."""
        earlier = self.waiting.latest()
        if earlier.done.get("batch", -1) >= batch_id:
            return
        waiting = self.waiting.read() if earlier.parts else None
        if self.pairs.latest().done.get("batch", -1) < batch_id:
            left, right = self._sides(batch)
            if waiting is None:
                found = self.join(left, right)
            else:
                old_left, old_right = self._sides(waiting)
                found = self.join(left, right.unionByName(old_right)).unionByName(self.join(old_left, right))
            self.pairs.write(found, done={"batch": batch_id})
        newest = batch.agg(*[F.max(F.unix_micros(f"{side}.{self.time}")).alias(side) for side in SIDES]).first()
        times = {side: max(filter(None, (newest[side], earlier.done.get(side))), default=None) for side in SIDES}
        rows = batch if waiting is None else batch.unionByName(waiting)
        may_pair = self._reached("left", times["right"]) | self._reached("right", times["left"])
        done = {"batch": batch_id, **{side: t for side, t in times.items() if t is not None}}
        self.waiting.write(rows.where(may_pair), keep=False, done=done)

    def _sides(self, rows: DataFrame) -> list[DataFrame]:
        return [rows.where(F.col(side).isNotNull()).select(f"{side}.*") for side in SIDES]

    def _reached(self, side: str, newest: int | None) -> Column:
        """Whether rows still to come from the other stream, whose newest time is given, can pair with a row."""
        if newest is None:
            return F.col(side).isNotNull()
        return F.col(f"{side}.{self.time}") >= F.timestamp_micros(F.lit(newest)) - self.reach
