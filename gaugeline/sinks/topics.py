"""Sinks that publish each row as a keyless message containing one UTF-8 CSV record."""

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugeline.functions.literals import format_value
from gaugeline.operators.parsing import encode_csv_record, decode_csv
from gaugeline.sinks.base import Sink, TableSink
from gaugeline.sources.topics import KafkaTopic
from gaugeline.storage.locations import Location
from gaugeline.storage.tables import Schema

# The columns that Spark's Kafka connector publishes.
HEADERS_TYPE = "array<struct<key: string, value: binary>>"
OUTGOING_MESSAGE_SCHEMA = (
    f"topic string, key binary, value binary, headers {HEADERS_TYPE}"
)


class TopicSink(Sink):
    """Base class for topic sinks. Columns in ``headers`` are sent as message headers instead of in the payload."""

    def __init__(self, name: str, schema: Schema, headers: Sequence[str]):
        super().__init__(name, schema)
        self._headers = [self.schema[name] for name in headers]
        self._record = StructType(
            [field for field in self.schema if field.name not in headers]
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Serialize ``df`` to messages matching ``OUTGOING_MESSAGE_SCHEMA``."""
        headers = [
            F.struct(
                F.lit(field.name),
                format_value(F.col(field.name), field.dataType).cast("binary"),
            )
            for field in self._headers
        ]
        return self.bind(df).select(
            F.lit(self.name).alias("topic"),
            F.lit(None).cast("binary").alias("key"),
            encode_csv_record(self._record).cast("binary").alias("value"),
            F.array(*headers).cast(HEADERS_TYPE).alias("headers"),
        )

    @abstractmethod
    def messages(self) -> DataFrame:
        """Read the raw messages in the topic."""

    def payloads(self) -> DataFrame:
        """Return each message's ``topic``, its header columns, and its ``payload`` as a string."""
        headers = [
            F.get("headers", index)["value"]
            .cast("string")
            .cast(field.dataType)
            .alias(field.name)
            for index, field in enumerate(self._headers)
        ]
        return self.messages().select(
            "topic", *headers, F.col("value").cast("string").alias("payload")
        )

    def read(self) -> DataFrame:
        """Return each message's ``topic``, ``payload`` and decoded columns."""
        decoded_df = decode_csv(
            self.payloads().withColumn("line", F.col("payload")),
            self._record,
            strict=True,
        )
        return decoded_df.select("topic", "payload", *self.schema.names)


class KafkaSink(TopicSink):
    """An at-least-once Kafka sink. Spark's connector is not transactional, so replayed batches are republished."""

    def __init__(
        self,
        spark: SparkSession,
        topic: KafkaTopic,
        schema: Schema,
        headers: Sequence[str] = (),
    ):
        super().__init__(topic.name, schema, headers)
        self.options = topic.options
        self._spark = spark

    def write(self, df, batch_id=None):
        self.encode(df).write.save(format="kafka", mode="append", **self.options)

    def messages(self):
        return self._spark.read.load(
            format="kafka", subscribe=self.name, includeHeaders=True, **self.options
        )


class StoredTopicSink(TopicSink):
    """Writes messages to a Parquet folder that emulates the topic of the same name."""

    def __init__(self, folder: Location, schema: Schema, headers: Sequence[str] = ()):
        super().__init__(folder.name, schema, headers)
        self._table = TableSink(folder, OUTGOING_MESSAGE_SCHEMA)

    def write(self, df, batch_id=None):
        self._table.write(self.encode(df), batch_id)

    def messages(self):
        return self._table.read()


def create_topic_sink(
    spark: SparkSession, address: str, schema: Schema, headers: Sequence[str] = ()
) -> TopicSink:
    """Create a Kafka sink for a ``kafka://`` address, or a Parquet-backed sink for a folder path."""
    topic = KafkaTopic.at(address)
    if topic:
        return KafkaSink(spark, topic, schema, headers)
    return StoredTopicSink(Location(spark, address), schema, headers)
