"""Topic feeds backed by Kafka or by a Parquet table that emulates a topic."""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from gaugeline.sources.feeds import Feed, TableFeed, Until

MESSAGE_SCHEMA = "offset_no bigint, partition_no bigint, appended_at timestamp, msg_key binary, payload binary"

# "earliest", "latest", or a starting offset for every partition that exists at startup.
StartPosition = str | Mapping[int, int]
# Sentinel offsets for the start and end of a partition, matching Spark's Kafka connector.
EARLIEST_OFFSET, LATEST_OFFSET = -2, -1


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic, addressed as ``kafka://host:port,host:port/topic?option=value``.

    Options such as ``maxOffsetsPerTrigger`` or ``kafka.security.protocol`` are passed to Spark's connector.
    """

    name: str
    options: Mapping[str, str]

    @classmethod
    def at(cls, address: str) -> Self | None:
        """Parse a ``kafka://`` address, or return None if ``address`` is a path."""
        url = urlsplit(address)
        if url.scheme != "kafka":
            return None
        name = url.path.strip("/")
        if not url.netloc or not name:
            raise ValueError("expected an address of the form kafka://host:port/topic")
        return cls(
            name, {"kafka.bootstrap.servers": url.netloc, **dict(parse_qsl(url.query))}
        )


def create_topic_feed(
    spark: SparkSession,
    address: str,
    start: StartPosition = "earliest",
    until: Until = Until.CAUGHT_UP,
) -> Feed:
    """Create a feed of messages matching ``MESSAGE_SCHEMA`` from a Kafka address or a path.

    ``start`` applies only to a job's first run; later runs resume from the checkpoint. Partitions added
    afterwards are read from the earliest offset.
    """
    if isinstance(start, str) and start not in ("earliest", "latest"):
        raise ValueError(
            f"start must be 'earliest', 'latest' or offsets by partition, got {start!r}"
        )
    topic = KafkaTopic.at(address)
    return (
        KafkaFeed(spark, topic, start, until)
        if topic
        else StoredTopicFeed(spark, address, start, until)
    )


class KafkaFeed(Feed):
    """Streams a Kafka topic using Spark's ``spark-sql-kafka-0-10`` connector."""

    def __init__(
        self,
        spark: SparkSession,
        topic: KafkaTopic,
        start: StartPosition = "earliest",
        until: Until = Until.CAUGHT_UP,
    ):
        super().__init__(spark, until)
        offsets = (
            start if isinstance(start, str) else json.dumps({topic.name: dict(start)})
        )
        self.options = {
            **topic.options,
            "subscribe": topic.name,
            "startingOffsets": offsets,
        }
        self.all_at_once = "maxoffsetspertrigger" not in map(str.lower, self.options)

    def open(self, state_folder):
        return (
            self.spark.readStream.format("kafka")
            .options(**self.options)
            .load()
            .select(*message_columns())
        )


def message_columns() -> list:
    """Return the Kafka connector's columns, renamed and cast to match ``MESSAGE_SCHEMA``."""
    return [
        F.col("offset").alias("offset_no"),
        F.col("partition").cast("bigint").alias("partition_no"),
        F.col("timestamp").alias("appended_at"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("payload"),
    ]


class StoredTopicFeed(TableFeed):
    """Streams messages stored as Parquet, for replays and for running without a broker."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        start: StartPosition = "earliest",
        until: Until = Until.CAUGHT_UP,
    ):
        super().__init__(spark, path, until, schema=MESSAGE_SCHEMA)
        self._start = start

    def open(self, state_folder):
        offsets_file = state_folder / "start.json"
        if not offsets_file.exists():
            offsets_file.publish_json(self._first_offsets())
        offsets = offsets_file.read_json()
        messages_df = super().open(state_folder)
        if not offsets:
            return messages_df
        offsets_map = F.from_json(F.lit(json.dumps(offsets)), "map<string, bigint>")
        start_offset = F.try_element_at(
            offsets_map, F.col("partition_no").cast("string")
        )
        return messages_df.where(
            start_offset.isNull() | (F.col("offset_no") >= start_offset)
        )

    def _first_offsets(self) -> dict[int, int]:
        if self._start == "earliest":
            return {}
        messages_df = self.spark.read.schema(MESSAGE_SCHEMA).parquet(self.source.path)
        end_offsets = dict(
            messages_df.groupBy("partition_no").agg(F.max("offset_no") + 1).collect()
        )
        if self._start == "latest":
            return end_offsets
        if missing := sorted(end_offsets.keys() - self._start.keys()):
            raise ValueError(
                f"start offsets lack {missing}; name every partition, with {EARLIEST_OFFSET} to read all"
            )
        return {
            partition: end_offsets[partition] if offset == LATEST_OFFSET else offset
            for partition, offset in self._start.items()
            if offset != EARLIEST_OFFSET
            and (offset != LATEST_OFFSET or partition in end_offsets)
        }
