"""Answers to the chat commands ``/kpi``, ``/top_critiques`` and ``/station NAME``.

Each distinct question is answered once, and the answer is then joined to every message that asks it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockpulse.functions import clock
from dockpulse.functions.text import ASCII_SPACE, figure, format_percent, strip
from dockpulse.operators.skew import salted_join
from dockpulse.operators.substrings import find_best_matches
from dockpulse.plans.alerts.tick import rank_critical_stations
from dockpulse.plans.kpis.current import global_summary
from dockpulse.plans.kpis.report import summary_text
from dockpulse.schemas import BIKES, DOCKS
from dockpulse.session import cached
from dockpulse.sources.store import Store, Table, collect_partition_values

KPI = "/kpi"
TOP = "/top_critiques"
STATION = "/station"
REPLIES = Table("replies", ("sent_date",))


def parse_commands(messages: DataFrame) -> DataFrame:
    """Return one row per distinct message with a supported ``command``, with its argument as ``term``."""
    text = strip(F.lower("message_text"), ASCII_SPACE)
    parsed = messages.withColumn("text", text).withColumn(
        "command", F.regexp_extract("text", r"\A\S*", 0)
    )
    term = strip(F.substr("text", F.length("command") + 1), ASCII_SPACE)
    supported = parsed.where(F.col("command").isin(KPI, TOP, STATION))
    columns = (
        "update_id",
        "chat_id",
        "command",
        term.alias("term"),
        clock.date_of("sent_at").alias("sent_date"),
    )
    return supported.select(*columns).distinct()


def build_replies(commands: DataFrame, occupancy: DataFrame) -> DataFrame:
    """Build the reply lines for each parsed command. A command with no results gets a single fallback line."""
    searches = commands.where(F.col("command") == STATION)
    # Small enough to broadcast: the summary and the top ten critical stations are at most eleven rows.
    shared_replies = F.broadcast(
        _build_summary_reply(occupancy).unionByName(_build_top_reply(occupancy))
    )
    replies = (
        commands.where(F.col("command") != STATION)
        .join(shared_replies, "command", "left")
        .unionByName(
            salted_join(
                searches,
                _build_search_replies(searches, occupancy),
                "term",
                "update_id",
                how="left",
            )
        )
    )
    fallback_reply = F.when(
        F.col("command") == TOP, "Aucune station critique."
    ).otherwise("Aucune station trouvée.")
    return replies.select(
        "update_id",
        F.coalesce("line", F.lit(1)).alias("line"),
        "chat_id",
        "command",
        "station_id",
        "bikes",
        "occupancy_pct",
        F.coalesce("reply", fallback_reply).alias("reply"),
        "sent_date",
    )


def answer_messages(
    messages: DataFrame, occupancy: DataFrame, outbox_root: str
) -> Store:
    """Append replies to the outbox, skipping messages that were already answered, regardless of their age.

    A redelivered message keeps its ``sent_at``, so deduplication only reads the matching date partitions.
    """
    outbox = Store(messages.sparkSession, outbox_root)
    commands = parse_commands(messages)
    if outbox.has(REPLIES):
        commands = commands.join(
            outbox.read(REPLIES, collect_partition_values(commands, "sent_date")),
            "update_id",
            "left_anti",
        )
    with cached(occupancy), cached(commands):
        outbox.commit(REPLIES.append(build_replies(commands, occupancy)))
    return outbox


def read_sent_replies(outbox: Store) -> DataFrame:
    """Read all replies from the outbox."""
    return outbox.read(REPLIES).drop("sent_date")


def _build_summary_reply(occupancy: DataFrame) -> DataFrame:
    return global_summary(occupancy).select(
        F.lit(KPI).alias("command"),
        F.lit(1).alias("line"),
        F.lit(None).cast("bigint").alias("station_id"),
        F.col("total_bikes").alias("bikes"),
        F.col("avg_occupancy_pct").alias("occupancy_pct"),
        F.concat(F.lit("📊 État du réseau\n"), summary_text()).alias("reply"),
    )


def _build_top_reply(occupancy: DataFrame) -> DataFrame:
    ranked = rank_critical_stations(occupancy)
    return ranked.select(
        F.lit(TOP).alias("command"),
        F.col("alert_rank").alias("line"),
        *_station_reply_columns(),
    )


def _build_search_replies(searches: DataFrame, occupancy: DataFrame) -> DataFrame:
    """Build a reply for each search term from its best match: the shortest station name that contains it."""
    rank = F.struct(F.length("name").alias("name_length"), "station_id").alias("rank")
    names = occupancy.select(F.lower("name").alias("text"), rank)
    best_matches = find_best_matches(searches, names).select("term", "rank.station_id")
    return best_matches.join(occupancy, "station_id").select(
        "term", F.lit(1).alias("line"), *_station_reply_columns()
    )


def _station_reply_columns() -> list[Column]:
    reply = F.format_string(
        "📍 %s: %s vélos, %s places libres, occupation %s",
        *map(figure, ("name", BIKES, DOCKS)),
        format_percent("occupancy_pct"),
    )
    bikes = F.col(BIKES).cast("bigint").alias("bikes")
    return [F.col("station_id"), bikes, F.col("occupancy_pct"), reply.alias("reply")]
