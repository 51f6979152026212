"""Message topics as append-only folders of ``(key, value)`` records.

On a cluster with a Kafka connector the same DataFrames go to
``df.write.format("kafka")`` / ``spark.readStream.format("kafka")`` with the
``topic`` option; the folder form keeps the exact message bytes so that jobs
can be tested and replayed without a broker. Reading "from the earliest
offset" is reading the whole folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TOPIC_SCHEMA = "key string, value string"


def publish(messages: DataFrame, topic_path: str) -> None:
    """Append ``(key, value)`` messages to the topic folder (one file per partition)."""
    messages.select("key", "value").write.mode("append").parquet(topic_path)


def read_topic(spark: SparkSession, topic_path: str, stream: bool = False) -> DataFrame:
    """All messages of a topic from the earliest offset, as a batch or as a stream."""
    if stream:
        return spark.readStream.schema(TOPIC_SCHEMA).parquet(topic_path)
    return spark.read.schema(TOPIC_SCHEMA).parquet(topic_path)
