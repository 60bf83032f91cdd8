"""Publishing rows as keyed JSON messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_messages(df: DataFrame, key: str | None) -> DataFrame:
    """Rows as (key, value): ``value`` is the JSON object of the row's non-null fields.

    Keying by an entity (here the location) spreads messages over topic
    partitions and keeps each entity's messages in order.
    """
    value = F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "true"})
    k = F.col(key).cast("string") if key else F.lit(None).cast("string")
    return df.select(k.alias("key"), value.alias("value"))


def write_messages(messages: DataFrame, fmt: str, path: str | None, options: dict) -> None:
    """Write messages to a topic (``fmt="kafka"``, servers and topic in ``options``) or a file sink."""
    writer = messages.write.format(fmt).options(**options)
    if fmt == "kafka":
        writer.save()
    else:
        writer.mode("overwrite").save(path)
