"""Jobs that go on under their name after a stop.

A job keeps all it has, the positions of its inputs, its state and its outputs,
in one folder.  Starting it again with the same folder continues it: nothing is
read twice and nothing is lost.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from smogflow.session import checkpoint_root, run_folder
from smogflow.sources.tables import read_table
from smogflow.sources.topics import read_topic_export
from smogflow.streaming.runner import await_all, start_all, stop_all


@dataclass
class Job:
    """Where a job keeps its state, what it reads, and how long it runs.

    ``messages`` (a stream of topic envelopes, such as live Kafka topics) and
    ``registry`` take the place of the tables in the folder a job is given.
    Without a ``trigger`` a job ends once it has read all there is; with one,
    for example ``{"processingTime": "1 minute"}``, it runs until ``stop``.
    """

    spark: SparkSession
    home: str
    messages: DataFrame | None = None
    registry: DataFrame | None = None
    trigger: dict = field(default_factory=lambda: {"availableNow": True})
    queries: dict[str, StreamingQuery] = field(default_factory=dict)

    @classmethod
    def named(cls, spark: SparkSession, name: str, **settings) -> Job:
        """The job of this name: new, or continued from where it stopped."""
        return cls(spark, f"{checkpoint_root(spark)}/smogflow/jobs/{name}", **settings)

    @classmethod
    def once(cls, spark: SparkSession, name: str) -> Job:
        """A job with a fresh folder, which reads everything from the start."""
        return cls(spark, run_folder(spark, name))

    def path(self, output: str) -> str:
        return f"{self.home}/{output}"

    def topic_messages(self, folder: str, topics: list[str] | None = None, table: str = "sensor_messages") -> DataFrame:
        """Envelopes of ``topics``: the job's own messages, or the export in ``folder``."""
        if self.messages is None:
            return read_topic_export(self.spark, folder, topics, table=table)
        return self.messages.where(self.messages.topic.isin(*topics)) if topics else self.messages

    def schemas(self, folder: str, table: str = "schema_registry") -> DataFrame:
        return read_table(self.spark, folder, table) if self.registry is None else self.registry

    def run(self, writers: dict[str, DataStreamWriter], feeding: dict[str, DataStreamWriter] | None = None) -> None:
        """Run one query for each output and wait for their end.

        ``feeding`` queries write what the others read.  A job that ends by
        itself runs them first, otherwise all run side by side.
        """
        ends = "availableNow" in self.trigger
        for group in [feeding or {}, writers] if ends else [{**(feeding or {}), **writers}]:
            # The name of the job is in each query's, so the same job cannot run twice at once.
            placed = {
                f"{self.home.rsplit('/', 1)[-1]}: {name}": writer.trigger(**self.trigger).option(
                    "checkpointLocation", self.path(f"checkpoint/{name}")
                )
                for name, writer in group.items()
            }
            self.queries = start_all(placed, available_now=False)
            await_all(self.queries)

    def stop(self) -> None:
        """End a running job; called from another thread than the one that runs it."""
        stop_all(self.queries)
