"""The dice-roll domain: columns, event identity, versions, validity and decoding.

Everything else in ``plans`` composes these with the generic operators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.hashing import row_fingerprint, row_hash
from starforge.functions.json import decode_payload
from starforge.functions.names import name_token
from starforge.functions.times import parse_iso_local
from starforge.operators.dedupe import latest_per_key
from starforge.operators.quality import keep_valid
from starforge.sources.landing import LANDING_COLUMNS

# Event identity: a roll is its event time as sent, its game and its system id.
IDENTITY = ["RollDateTime", "GameID", "SystemID"]
# The nine fields the game client sends.
EVENT_COLUMNS = ["Class", "Dice", "GameID", "Location", "Name", "Race", "Roll", "RollDateTime", "SystemID"]
# Fields added by the transport.
TRANSPORT_COLUMNS = ["EventEnqueuedUtcTime", "EventProcessedUtcTime", "PartitionId"]
# Fields of the content hash: the landing fields in alphabetical order, without RollDateTime.
HASH_FIELDS = [c for c in LANDING_COLUMNS if c != "RollDateTime"]
# Of two versions of an event, the later processed (then enqueued, then higher roll) wins.
VERSION_ORDER = ["EventProcessedUtcTime", "EventEnqueuedUtcTime", "Roll"]
# Payload fields of a roll message and their JSON types.
MESSAGE_FIELDS = {
    "Roll": "integer", "Dice": "integer", "SystemID": "integer", "GameID": "integer",
    "Class": "string", "Race": "string", "Name": "string", "Location": "string", "RollDateTime": "string",
}
MESSAGE_KEY = ["topic", "partition", "offset"]


def latest_versions(landed: DataFrame) -> DataFrame:
    """One row per event identity (NULL matches NULL): the latest version."""
    return latest_per_key(landed, IDENTITY, VERSION_ORDER)


def is_valid_roll(roll: str | Column = "Roll") -> Column:
    """A roll of at least 1 is valid; zero, negative and NULL are not. No upper bound."""
    r = F.col(roll) if isinstance(roll, str) else roll
    return r >= 1


def valid_rolls(landed: DataFrame) -> DataFrame:
    """Latest version of every event, valid rolls only (the silver rows)."""
    return keep_valid(latest_versions(landed), is_valid_roll())


def valid_events(landed: DataFrame) -> DataFrame:
    """The event fields of the valid rolls.

    Of a landed record only the landing fields are compared: others, such as its file, could only
    choose between records that are equal in all of these.
    """
    return valid_rolls(landed.select(*LANDING_COLUMNS)).select(*EVENT_COLUMNS)


def with_roll_time(df: DataFrame, name: str = "RollDT") -> DataFrame:
    """Add the parsed event time (NULL when RollDateTime is not an ISO local time)."""
    return df.withColumn(name, parse_iso_local("RollDateTime"))


def content_hash(strict: bool = True) -> Column:
    """SHA-256 of the hash fields; ``strict`` uses the collision-free encoding."""
    return row_hash(HASH_FIELDS, strict=strict)


def landing_fingerprint() -> Column:
    """CRC-32 of all twelve landing fields."""
    return row_fingerprint(LANDING_COLUMNS)


def event_fingerprint() -> Column:
    """CRC-32 of the nine event fields."""
    return row_fingerprint(sorted(EVENT_COLUMNS))


def first_name(name: str = "Name") -> Column:
    return name_token(name, 0)


def family_name(name: str = "Name") -> Column:
    return name_token(name, 1)


def decoded_messages(messages: DataFrame, extra_fields: dict[str, str] | None = None) -> DataFrame:
    """Typed payload fields of every message, plus ``_is_object``.

    ``value`` is UTF-8 JSON; each field is taken only when its JSON type matches
    (see ``starforge.functions.json``).
    """
    fields = dict(MESSAGE_FIELDS)
    fields.update(extra_fields or {})
    return messages.select("*", F.inline(decode_payload(F.col("value").cast("string"), fields, "_is_object")))


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per message position; re-read copies are identical rows."""
    return messages.dropDuplicates(MESSAGE_KEY)


def message_rolls(messages: DataFrame, extra_fields: dict[str, str] | None = None) -> DataFrame:
    """The rolls that arrived as messages: one per distinct message whose payload is a JSON object."""
    decoded = decoded_messages(distinct_messages(messages), extra_fields)
    return decoded.filter("_is_object").drop("_is_object", "value")


def known_characters(landed: DataFrame) -> DataFrame:
    """What the landed files had shown of each player, and when: ``player``, ``known`` (SeenAt, KnownClass, KnownRace), ``since``, ``until``.

    ``known`` is the character at the latest roll seen so far; a file that shows only older rolls
    changes nothing. Each file is first reduced to one row per player, so a player's history has at most one row per file.
    """
    seen = with_roll_time(landed).where("Name IS NOT NULL AND Class IS NOT NULL AND Race IS NOT NULL AND RollDT IS NOT NULL")
    character = F.struct(F.col("RollDT").alias("SeenAt"), F.col("Class").alias("KnownClass"), F.col("Race").alias("KnownRace"))
    by_file = seen.groupBy(F.col("Name").alias("player"), F.col("file_modification_time").alias("since")).agg(F.max(character).alias("best"))
    order = Window.partitionBy("player").orderBy("since")
    best = by_file.withColumn("known", F.max("best").over(order))
    news = best.withColumn("before", F.lag("known").over(order)).where(~F.col("known").eqNullSafe(F.col("before")))
    return news.select("player", "known", "since", F.lead("since").over(order).alias("until"))


def with_known_character(messages: DataFrame, known: DataFrame) -> DataFrame:
    """Messages with what was known of their player (``Name``) at their ``timestamp``, NULL if nothing was.

    Spans of knowledge are cut to the days that have messages of the player, so a message
    meets only the spans of its own day.
    """
    daily = messages.withColumn("_day", F.to_date("timestamp"))
    days = daily.select(F.col("Name").alias("_name"), "_day").where("_name IS NOT NULL").distinct()
    overlap = ((F.col("player") == F.col("_name")) & (F.to_date("since") <= F.col("_day"))
               & (F.col("until").isNull() | (F.to_date("until") >= F.col("_day"))))
    spans = known.join(days, overlap).select("player", F.col("_day").alias("_known_day"), "known", "since", "until")
    then = ((F.col("Name") == F.col("player")) & (F.col("_day") == F.col("_known_day")) & (F.col("timestamp") >= F.col("since"))
            & (F.col("until").isNull() | (F.col("timestamp") < F.col("until"))))
    return daily.join(spans, then, "left").select(*messages.columns, "known.KnownClass", "known.KnownRace", "known.SeenAt")
