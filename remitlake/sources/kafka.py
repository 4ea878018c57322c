"""The message log read from a Kafka topic.

Connection and authentication options come from the caller (for example
SASL settings read from a secret store); nothing is hard-coded and no
option value is logged.  Needs the spark-sql-kafka connector on the
classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TOPIC_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]


def topic_options(bootstrap_servers: str, topic: str, extra: dict | None = None, starting: str = "earliest") -> dict:
    """Reader options for one topic; ``extra`` carries ``kafka.*`` security settings."""
    options = {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": topic, "startingOffsets": starting}
    for key, value in (extra or {}).items():
        options[key] = value
    return options


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str, extra: dict | None = None) -> DataFrame:
    """Batch read of everything retained in the topic, from the earliest offset."""
    options = topic_options(bootstrap_servers, topic, extra)
    options.setdefault("endingOffsets", "latest")
    return spark.read.format("kafka").options(**options).load().select(*TOPIC_COLUMNS)


def read_topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str, extra: dict | None = None) -> DataFrame:
    """The topic as a stream; progress is kept in the query's checkpoint."""
    options = topic_options(bootstrap_servers, topic, extra)
    return spark.readStream.format("kafka").options(**options).load().select(*TOPIC_COLUMNS)
