"""Gold layer of the roll domain: dimensions, bridge, facts and history.

Every dimension is a spec for the generic ``load_dimension``; every fact is a
chain of key lookups on the silver rows. Silver rows here are valid rolls, one
per event identity (``plans.rolls.valid_rolls``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.times import date_key, time_of_day, two_digit_hour, two_digit_minute
from starforge.operators.dimensions import DimensionSpec, load_dimension
from starforge.operators.history import reload_history, runs, scd2
from starforge.operators.joins import attach_key, join_on, lookup
from starforge.operators.keys import assign_dense_keys
from starforge.plans.rolls import IDENTITY, family_name, first_name, with_roll_time
from starforge.session import checkpoint_root

CHARACTER = DimensionSpec(("Class", "Race"), "CharacterID")
PLAYER_CHARACTER = DimensionSpec(("Class", "Race", "Player"), "CharacterID")
CLASS = DimensionSpec(("ClassName",), "ClassID")
DICE = DimensionSpec(("Dice",), "DiceID")
GAME = DimensionSpec(("Game", "SystemID"), "GameID")
USER = DimensionSpec(("Name",), "UserID")
PLAYER = DimensionSpec(("gameid", "name", "race", "class"), "player_ID", key_type="int")
TIME = DimensionSpec(("Time_Hour", "Time_min"), "time_ID", key_type="int")
PERSON = DimensionSpec(("name_id", "first_name_id", "family_name_id"), "person_ID", key_type="int")


def stamps(at: Column) -> dict[str, Column]:
    """Load date and load time stamped on new dimension members."""
    return {"Current_Date": F.to_date(at), "LoadDate": at}


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame read by several later steps, so it is computed once and its lineage is cut."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def dim_character(silver: DataFrame, existing: DataFrame | None = None, at: Column | None = None) -> DataFrame:
    """Members are (Class, Race); NULL is a member value."""
    return load_dimension(silver, CHARACTER, existing, stamps(at) if existing is not None else None)


def dim_class(silver: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    return load_dimension(silver.select(F.col("Class").alias("ClassName")), CLASS, existing)


def dim_dice(silver: DataFrame, prefix: str = "D", existing: DataFrame | None = None) -> DataFrame:
    """Die sizes with a label such as ``D20``; later rolls match by size, never by label."""
    keyed = load_dimension(silver, DICE, existing)
    return keyed.withColumn("DiceName", F.concat(F.lit(prefix), F.col("Dice").cast("string")))


def dim_game(silver: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """(game, system id) pairs; as large as the fact, so never broadcast."""
    pairs = silver.select(F.col("GameID").alias("Game"), "SystemID")
    return load_dimension(pairs, GAME, existing).select("GameID", "Game", "SystemID")


def dim_user(silver: DataFrame, existing: DataFrame, at: Column) -> DataFrame:
    """Exact names; new names get keys above the existing maximum."""
    return load_dimension(silver, USER, existing, stamps(at))


def dim_player_character(silver: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Characters of each player: members are (Class, Race, Player), ``Player`` being the player's name."""
    named = silver.withColumn("Player", F.col("Name"))
    return load_dimension(named, PLAYER_CHARACTER, existing).select("CharacterID", "Class", "Race", "Player")


def dim_named_user(silver: DataFrame, existing: DataFrame, at: Column) -> DataFrame:
    """The user dimension with ``FirstName`` and ``LastName``, the first two parts of every name."""
    users = dim_user(silver, existing.drop("FirstName", "LastName"), at)
    return users.withColumns({"FirstName": first_name(), "LastName": family_name()})


def player_key(name: str | Column) -> Column:
    """What different spellings of one player's name share: no outer spaces or tabs, and no capitals."""
    return F.lower(F.btrim(F.col(name) if isinstance(name, str) else name, F.lit(" \t")))


def with_survivors(users: DataFrame, silver: DataFrame) -> DataFrame:
    """``UserID``, ``Name``, ``rolls`` and ``SurvivorID`` of every user: of one player's users the one with most rolls.

    Ties go to the smallest key. A user without a name stands alone.
    """
    per_name = silver.groupBy("Name").agg(F.count("*").alias("rolls"))
    counted = join_on(users.select("UserID", "Name"), per_name, ["Name"], "left").fillna(0, ["rolls"])
    counted = counted.withColumn("_player", player_key("Name"))
    best = counted.groupBy("_player").agg(F.max(F.struct("rolls", (-F.col("UserID")).alias("_id"))).alias("_best"))
    return join_on(counted, best, ["_player"], "left").select(
        F.col("UserID").cast("bigint"), "Name", "rolls", (-F.col("_best._id")).cast("bigint").alias("SurvivorID"))


def companions(silver: DataFrame) -> DataFrame:
    """For each player: games, different companions, and the companion of most shared games (ties to the smallest name).

    A player who rolls often in a game takes part once, so the pairs grow with the players of each game only.
    Each pair is counted once, for both of its players.
    """
    seats = silver.where("Name IS NOT NULL").select(F.col("Name").alias("player"), "GameID").distinct()
    others = seats.select(F.col("player").alias("other"), "GameID")
    pairs = join_on(seats, others, ["GameID"]).where("player < other").groupBy("player", "other").agg(F.count("*").alias("n"))
    both = F.array(F.struct("player", "other", "n"), F.struct(F.col("other").alias("player"), F.col("player").alias("other"), "n"))
    shared = pairs.select(F.inline(both))
    best = F.min(F.struct((-F.col("n")).alias("n"), "other"))
    partners = shared.groupBy("player").agg(F.count("*").alias("companions"), best.alias("best"))
    games = seats.groupBy("player").agg(F.count("*").alias("games"))
    return join_on(games, partners, ["player"], "left").select(
        "player", "games", F.coalesce("companions", F.lit(0)).alias("companions"), F.col("best.other").alias("top_companion"),
        F.coalesce(-F.col("best.n"), F.lit(0)).alias("shared_games"))


def class_changes(silver: DataFrame, bucket: str = "minute") -> DataFrame:
    """Every change of a player's class with the number and average of the rolls in the stints before and after it.

    Names and classes are compared without outer spaces and tabs or capitals; rolls without a
    name, class or time are left out. Returning to an earlier class is a change too.
    """
    rolls = (with_roll_time(silver).where("Name IS NOT NULL AND Class IS NOT NULL AND RollDT IS NOT NULL")
             .select(player_key("Name").alias("player"), player_key("Class").alias("class"), "RollDT", "Roll"))
    stints = runs(rolls, ["player"], ["class"], "RollDT", "Roll", bucket)
    stints = stints.withColumn("avg", F.col("total").cast("double") / F.col("rows"))
    before = F.lag(F.struct("class", "rows", "avg")).over(Window.partitionBy("player").orderBy("_run"))
    return stints.withColumn("old", before).where("old IS NOT NULL").select(
        "player", F.col("old.class").alias("old_class"), F.col("class").alias("new_class"), F.col("RollDT").alias("changed_at"),
        F.col("old.rows").alias("rolls_before"), F.col("old.avg").alias("avg_before"),
        F.col("rows").alias("rolls_after"), F.col("avg").alias("avg_after"))


def attribute_values(silver: DataFrame) -> DataFrame:
    """(attribute, value, number) rows of the seven attributes of every silver row."""
    exprs = {
        "name": F.col("Name"), "first_name": first_name(), "family_name": family_name(),
        "race": F.col("Race"), "location": F.col("Location"), "class": F.col("Class"),
        "dice": F.col("Dice"),
    }
    stacked = silver.select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("attribute"), e.cast("string").alias("value"),
                 (e.cast("bigint") if a == "dice" else F.lit(None).cast("bigint")).alias("number"))
        for a, e in exprs.items()])).alias("a")).select("a.*")
    return stacked


def dim_attributes(silver: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Seven one-column dimensions in one table: (attribute, value, attr_id).

    All new members are numbered in one distributed pass ordered by attribute,
    then number (for dice), then text; each attribute's keys then continue from
    that attribute's existing maximum (or start at 1) by shifting with one row
    per attribute. Members already in ``existing`` (NULL matching NULL) keep
    their keys, so a rerun adds nothing, not even a second NULL member.
    """
    members = attribute_values(silver).distinct()
    if existing is not None:
        members = join_on(members, existing.select("attribute", "value"), ["attribute", "value"], "left_anti")
    order = [F.col("attribute").asc(), F.col("number").asc_nulls_first(), F.col("value").asc_nulls_first()]
    keyed = assign_dense_keys(members, order, "_k")
    firsts = keyed.groupBy("attribute").agg(F.min("_k").alias("_first"))
    if existing is not None:
        tops = existing.groupBy("attribute").agg(F.max("attr_id").alias("_top"))
        firsts = firsts.join(tops, "attribute", "left")
    else:
        firsts = firsts.withColumn("_top", F.lit(0))
    # one row per attribute (seven), so the broadcast is bounded
    out = keyed.join(F.broadcast(firsts), "attribute")
    shift = F.coalesce(F.col("_top"), F.lit(0))
    fresh = out.select("attribute", "value", (F.col("_k") - F.col("_first") + 1 + shift).cast("int").alias("attr_id"))
    return fresh if existing is None else existing.select("attribute", "value", "attr_id").unionByName(fresh)


def attribute_ids(df: DataFrame, attributes: DataFrame, mapping: dict[str, Column]) -> DataFrame:
    """Attach ``<id column> -> value expression`` lookups into ``dim_attributes``."""
    out = df
    for id_col, (attribute, value) in mapping.items():
        dim = attributes.filter(F.col("attribute") == attribute).select(
            F.col("value").alias(f"_v_{id_col}"), F.col("attr_id").alias(id_col))
        out = out.withColumn(f"_v_{id_col}", value.cast("string"))
        out = join_on(out, dim, [f"_v_{id_col}"], "left").drop(f"_v_{id_col}")
    return out


def dim_person(silver: DataFrame, attributes: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Snowflaked on the name, first-name and family-name surrogates."""
    names = silver.select("Name").distinct()
    ids = attribute_ids(names, attributes, {
        "name_id": ("name", F.col("Name")),
        "first_name_id": ("first_name", first_name()),
        "family_name_id": ("family_name", family_name()),
    }).drop("Name")
    return load_dimension(ids, PERSON, existing).select("person_ID", "name_id", "first_name_id", "family_name_id")


def dim_player(silver: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Members are (game, name, race, class)."""
    src = silver.select(F.col("GameID").alias("gameid"), F.col("Name").alias("name"),
                        F.col("Race").alias("race"), F.col("Class").alias("class"))
    return load_dimension(src, PLAYER, existing).select("player_ID", "gameid", "name", "race", "class")


PROFILE_IDS = ["name_id", "race_id", "class_id", "location_id"]
PROFILE = DimensionSpec(tuple(PROFILE_IDS), "dnd_player_ID", key_type="int")


def profile_ids() -> dict[str, tuple[str, Column]]:
    """Player-profile surrogate columns and the attribute value each looks up."""
    return {
        "name_id": ("name", F.col("Name")),
        "race_id": ("race", F.col("Race")),
        "class_id": ("class", F.col("Class")),
        "location_id": ("location", F.col("Location")),
    }


def dim_player_profile(silver: DataFrame, attributes: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Snowflaked on the name, race, class and location surrogates."""
    ids = attribute_ids(silver.select("Name", "Race", "Class", "Location").distinct(), attributes, profile_ids())
    return load_dimension(ids, PROFILE, existing).select("dnd_player_ID", *PROFILE_IDS)


def dim_observed_dates(silver: DataFrame) -> DataFrame:
    """Dates on which valid rolls occur, keyed by yyyyMMdd."""
    timed = with_roll_time(silver).filter(F.col("RollDT").isNotNull())
    return timed.select(date_key("RollDT").alias("DateID"), F.to_date("RollDT").alias("Date")).distinct()


def dim_time(events: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Hour and minute pairs that occur (at most 1,440), numbered in order."""
    timed = with_roll_time(events).filter(F.col("RollDT").isNotNull())
    pairs = timed.select(two_digit_hour("RollDT").alias("Time_Hour"), two_digit_minute("RollDT").alias("Time_min"))
    return load_dimension(pairs, TIME, existing).select("time_ID", "Time_Hour", "Time_min")


def player_history(silver: DataFrame, bucket: str = "minute") -> DataFrame:
    """Type-2 history of each player's race and class."""
    obs = with_roll_time(silver).select(F.col("Name").alias("name"), F.col("Race").alias("race"),
                                        F.col("Class").alias("class"), "RollDT")
    hist = scd2(obs, ["name"], ["race", "class"], "RollDT", "player_ID", bucket=bucket)
    return hist


def refresh_player_history(existing: DataFrame, silver: DataFrame, batch: DataFrame,
                           bucket: str = "minute") -> DataFrame:
    """Reopen the history of every player in ``batch`` (late rows included) and keep surviving keys.

    ``batch`` names the players, also those that lost rolls to a correction of the name.
    Their histories are recomputed from all their silver rows; a version with the same
    start, race and class keeps its key, new versions get keys above the existing
    maximum, and other players stay as they are.
    """
    touched = batch.select("Name").distinct()
    affected = join_on(silver, touched, ["Name"], "left_semi")
    return reload_history(existing, player_history(affected, bucket), touched.withColumnRenamed("Name", "name"),
                          ["name"], ["race", "class"], "player_ID")


def bridge(silver: DataFrame, users: DataFrame, games: DataFrame) -> DataFrame:
    """Distinct (user, game, system, location) with the user and game surrogates."""
    tuples = silver.select("Name", "GameID", "SystemID", "Location").distinct()
    with_user = attach_key(tuples, users, ["Name"], ["UserID"], "left")
    g = games.select(F.col("Game").alias("GameID"), "SystemID", F.col("GameID").alias("GameKey"))
    with_game = attach_key(with_user, g, ["GameID", "SystemID"], ["GameKey"], "left")
    return with_game.select("UserID", "GameKey", "SystemID", "Location")


def fact_by_lookup(silver: DataFrame, characters: DataFrame, users: DataFrame, classes: DataFrame,
                   dice: DataFrame) -> DataFrame:
    """One row per silver row with character, class, date, dice and user keys; unmatched rows stay."""
    f = lookup(with_roll_time(silver), users, ["Name"], "UserID", pick="max", spread=True)
    f = lookup(f, characters, ["Class", "Race"], "CharacterID", pick="max")
    f = lookup(f, classes, {"Class": "ClassName"}, "ClassID", pick="max")
    f = lookup(f, dice, ["Dice"], "DiceID", pick="max")
    return f.select(*IDENTITY, F.col("CharacterID").cast("bigint"), F.col("ClassID").cast("bigint"),
                    date_key("RollDT").alias("DateID"), F.col("DiceID").cast("bigint"),
                    F.col("UserID").cast("bigint"), "Location", time_of_day("RollDT").alias("RollTime"), "Roll")


def fact_by_join(silver: DataFrame, dates: DataFrame, users: DataFrame, dice: DataFrame,
                 characters: DataFrame, games: DataFrame) -> DataFrame:
    """Inner joins to every dimension; only rows without a parseable time drop."""
    f = with_roll_time(silver).withColumn("_date", date_key("RollDT"))
    f = attach_key(f, dates.select(F.col("DateID").alias("_date"), "DateID"), ["_date"], ["DateID"], null_safe=False)
    f = attach_key(f, users, ["Name"], ["UserID"])
    f = attach_key(f, dice, ["Dice"], ["DiceID"])
    f = attach_key(f, characters, ["Class", "Race"], ["CharacterID"])
    g = games.select(F.col("Game").alias("GameID"), "SystemID", F.col("GameID").alias("GameKey"))
    f = attach_key(f, g, ["GameID", "SystemID"], ["GameKey"])
    return f.select("RollDateTime", F.col("GameID").alias("Game"), "SystemID", "DateID", "UserID", "DiceID",
                    "CharacterID", F.col("GameKey").alias("GameID"), "Roll")


def fact_any_match(silver: DataFrame, characters: DataFrame, users: DataFrame, dice: DataFrame,
                   games: DataFrame) -> DataFrame:
    """Optional user, dice and character keys (any one match, never multiplying rows), required game key."""
    f = with_roll_time(silver)
    f = lookup(f, users, ["Name"], "UserID", pick="min", null_safe=False, spread=True)
    f = lookup(f, dice, ["Dice"], "DiceID", pick="min")
    f = lookup(f, characters, ["Class", "Race"], "CharacterID", pick="min", null_safe=False)
    g = games.select(F.col("Game").alias("GameID"), "SystemID", F.col("GameID").alias("GameKey"))
    f = attach_key(f, g, ["GameID", "SystemID"], ["GameKey"])
    return f.select(*IDENTITY, "Location", "Roll", time_of_day("RollDT").alias("RollTime"),
                    F.col("UserID").cast("bigint"), F.col("DiceID").cast("bigint"),
                    F.col("CharacterID").cast("bigint"), F.col("GameKey").cast("bigint"))


WIDE_IDS = ["class_id", "location_id", "dice_id", "name_id", "first_name_id", "family_name_id", "race_id"]


def wide_ids() -> dict[str, tuple[str, Column]]:
    """Wide-fact surrogate columns and the attribute value each looks up."""
    return {
        "class_id": ("class", F.col("Class")),
        "location_id": ("location", F.col("Location")),
        "dice_id": ("dice", F.col("Dice")),
        "name_id": ("name", F.col("Name")),
        "first_name_id": ("first_name", first_name()),
        "family_name_id": ("family_name", family_name()),
        "race_id": ("race", F.col("Race")),
    }


def compact_ids() -> dict[str, tuple[str, Column]]:
    """Surrogates that the compact fact needs: those of the player profile and the dice key."""
    return {**profile_ids(), "dice_id": ("dice", F.col("Dice"))}


def with_attribute_keys(silver: DataFrame, attributes: DataFrame, ids: dict[str, tuple[str, Column]],
                        profiles: DataFrame | None = None) -> DataFrame:
    """The rolls with a time (``RollDT``) and the attribute keys ``ids``, with ``profiles`` also the player-profile key.

    The keys are looked up once per distinct (Name, Race, Class, Location, Dice) tuple
    instead of once per roll, so the rolls themselves take one join for all of them.
    """
    natural = ["Name", "Race", "Class", "Location", "Dice"]
    tuples, keys = attribute_ids(silver.select(*natural).distinct(), attributes, ids), list(ids)
    if profiles is not None:
        tuples = attach_key(tuples, profiles, list(PROFILE_IDS), ["dnd_player_ID"], "left")
        keys.append("dnd_player_ID")
    return attach_key(with_roll_time(silver).filter(F.col("RollDT").isNotNull()), tuples, natural, keys, "left")


def fact_wide(rolls: DataFrame, players: DataFrame) -> DataFrame:
    """Eight attribute and player surrogates, calendar key, hour and roll of ``with_attribute_keys`` rows."""
    p = players.select(F.col("gameid").alias("GameID"), F.col("name").alias("Name"),
                       F.col("race").alias("Race"), F.col("class").alias("Class"), "player_ID")
    f = attach_key(rolls, p, ["GameID", "Name", "Race", "Class"], ["player_ID"], "left")
    return f.select(*IDENTITY, *WIDE_IDS, "player_ID", date_key("RollDT").alias("DateInt"),
                    two_digit_hour("RollDT").alias("RollHour"), F.col("Roll").alias("roll"))


def fact_compact(rolls: DataFrame) -> DataFrame:
    """System and game ids, dice key, calendar key, hour, roll and player-profile key of ``with_attribute_keys`` rows."""
    return rolls.select("RollDateTime", "SystemID", F.col("GameID").alias("Gameid"), "dice_id",
                        date_key("RollDT").alias("DateInt"), two_digit_hour("RollDT").alias("RollHour"),
                        F.col("Roll").alias("roll"), "dnd_player_ID")


def average_roll_report(fact: DataFrame, characters: DataFrame) -> DataFrame:
    """Average roll per character class and race, highest first.

    The fact is first reduced to one sum and count per character key, so only a
    few rows per partition cross the shuffle and meet the dimension.
    """
    sums = fact.groupBy("CharacterID").agg(F.sum("Roll").alias("total"), F.count(F.lit(1)).alias("rolls"))
    return report_from_sums(sums, characters)


def report_from_sums(sums: DataFrame, characters: DataFrame) -> DataFrame:
    """The report from the ``total`` and number of ``rolls`` of each ``CharacterID``; the mean is their exact quotient."""
    joined = sums.select("CharacterID", "total", "rolls").join(characters.select("CharacterID", "Class", "Race"), "CharacterID")
    report = joined.groupBy("Class", "Race").agg(
        (F.sum("total").cast("double") / F.sum("rolls")).alias("AvgRoll"), F.sum("rolls").alias("rolls"))
    return report.orderBy(F.col("AvgRoll").desc())
