"""Polling the vendor's snapshots as a stream.

Each trigger of the stream polls every group of devices once, in tasks of their own,
and yields the responses as landed ones: ``seq``, ``fetched_at`` and ``body``.  Progress
is the number of the last poll, kept in the stream's checkpoint, so a restarted
stream goes on with the next.  A poll that failed half-way is repeated whole; the
keyed load behind it takes repeated readings for what they are.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

Transport = Callable[[list[str]], str]
SCHEMA = "seq long, fetched_at timestamp, body string"


class _Group(InputPartition):
    """The devices that one task polls, and the number of their response."""

    def __init__(self, seq: int, serials: list[str]) -> None:
        self.seq, self.serials = seq, serials


def snapshot_source(transport: Transport, groups: list[list[str]], interval_seconds: int = 60) -> type[DataSource]:
    """A stream source named ``snapshots`` that asks ``transport`` for each group's snapshot once an interval.

    Polls are numbered by the clock.  Intervals that pass while the stream is busy or
    stopped are not made up for, since a snapshot only tells the present.
    """
    class Reader(DataSourceStreamReader):
        def initialOffset(self) -> dict:
            return {"poll": -1}  # before any poll, so the first is due however long the start takes

        def latestOffset(self) -> dict:
            return {"poll": int(time.time()) // interval_seconds}

        def partitions(self, start: dict, end: dict) -> list[InputPartition]:
            return [_Group(end["poll"] * len(groups) + k, serials) for k, serials in enumerate(groups)] if end["poll"] > start["poll"] else []

        def read(self, partition: _Group) -> Iterator[tuple]:
            yield partition.seq, datetime.now(timezone.utc), transport(partition.serials)

    class Snapshots(DataSource):
        @classmethod
        def name(cls) -> str:
            return "snapshots"

        def schema(self) -> str:
            return SCHEMA

        def streamReader(self, schema) -> DataSourceStreamReader:
            return Reader()

    return Snapshots


def poll_snapshots(spark: SparkSession, transport: Transport, groups: list[list[str]], interval_seconds: int = 60) -> DataFrame:
    """A stream of landed snapshot responses, polled through ``transport``; it fits ``streaming.jobs.ingest_snapshots_stream``."""
    spark.dataSource.register(snapshot_source(transport, groups, interval_seconds))
    return spark.readStream.format("snapshots").load()
