"""Publishing rows as unkeyed JSON messages to a topic or to text files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType


def rule_messages(rules: DataFrame) -> DataFrame:
    """One JSON object per row; null columns are left out, timestamps become epoch ms."""
    cols = [F.unix_millis(F.col(f.name)).alias(f.name) if isinstance(f.dataType, TimestampType)
            else F.col(f.name) for f in rules.schema.fields]
    return rules.select(F.to_json(F.struct(*cols), {"ignoreNullFields": "true"}).alias("message"))


def publish(messages: DataFrame, target: str, kafka_options: dict[str, str] | None = None) -> None:
    """Write messages (a `message` column) to a Kafka topic (`kafka:<topic>`) or text files.

    Kafka needs the connector on the cluster and `kafka.bootstrap.servers` in kafka_options.
    """
    if target.startswith("kafka:"):
        (messages.select(F.col("message").alias("value")).write.format("kafka")
         .options(**(kafka_options or {})).option("topic", target[len("kafka:"):]).save())
    else:
        messages.select("message").write.mode("append").text(target)
