"""Kafka and JDBC sources and sinks. The connector jars must be on the classpath."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def convert_kafka_records(records_df: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Convert Kafka records from ``topics`` to the message log schema that every stream expects.

    ``message_id`` increases with the offset and is unique for up to 4,096 partitions per topic.
    """
    topic_index = F.array_position(F.lit(sorted(topics)), F.col("topic")) - 1
    message_id = (F.col("offset") * len(topics) + topic_index) * 4096 + F.col(
        "partition"
    )
    return records_df.select(
        message_id.alias("message_id"),
        "topic",
        F.col("partition").alias("topic_partition"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("timestamp").alias("received_at"),
        F.col("value").cast("string").alias("payload"),
    )


def read_kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: Sequence[str],
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read several topics as one stream, starting from the latest offsets on the first run."""
    kafka_options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(topics),
        "startingOffsets": "latest",
        # Topics have far fewer partitions than the cluster has cores available for parsing.
        "minPartitions": str(spark.sparkContext.defaultParallelism),
        **(options or {}),
    }
    records_df = spark.readStream.format("kafka").options(**kafka_options).load()
    return convert_kafka_records(records_df, topics)


def forward_to_kafka(
    events_df: DataFrame,
    key_col: str,
    bootstrap_servers: str,
    topic: str,
    checkpoint_dir: str,
) -> StreamingQuery:
    """Write the ``payload`` of a stream, such as an outbox stream, to a topic at least once."""
    records_df = events_df.select(
        F.col(key_col).alias("key"), F.col("payload").alias("value")
    )
    options = {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic}
    return records_df.writeStream.format("kafka").start(
        checkpointLocation=checkpoint_dir, **options
    )


def read_jdbc(
    spark: SparkSession, url: str, table: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Read a database table. Spark pushes downstream projections and filters into the query.

    Pass ``partitionColumn``, ``lowerBound``, ``upperBound`` and ``numPartitions`` as options
    to read a large table in parallel.
    """
    jdbc_options = {
        "url": url,
        "dbtable": table,
        "fetchsize": "10000",
        **(options or {}),
    }
    return spark.read.format("jdbc").options(**jdbc_options).load()


def append_jdbc(
    df: DataFrame, url: str, table: str, options: Mapping[str, str] | None = None
) -> None:
    """Append rows to a database table, using one connection per task."""
    jdbc_options = {
        "url": url,
        "dbtable": table,
        "batchsize": "10000",
        **(options or {}),
    }
    df.write.format("jdbc").options(**jdbc_options).mode("append").save()
