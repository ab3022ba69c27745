"""Publishing roll events as keyed, compact JSON messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Payload field order of a roll message, as the game client sends it.
PAYLOAD_FIELDS = ["Roll", "Dice", "SystemID", "GameID", "Class", "Race", "Name", "Location", "RollDateTime"]


def to_messages(events: DataFrame, key: str, fields: Sequence[str] = PAYLOAD_FIELDS) -> DataFrame:
    """``key`` and ``value`` columns: one compact JSON object per event, NULL written as JSON null."""
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return events.select(F.lit(key).alias("key"), value.alias("value"))


def publish(events: DataFrame, key: str, path: str, fmt: str = "parquet",
            options: dict[str, str] | None = None) -> None:
    """Write messages to a sink: a message folder by default, or a broker format such as ``kafka``."""
    msgs = to_messages(events, key)
    writer = msgs.write.format(fmt).options(**(options or {}))
    if fmt == "kafka":
        writer.save()
    else:
        writer.mode("append").save(path)
