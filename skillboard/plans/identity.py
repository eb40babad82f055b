"""Player identity resolution across nickname variants and name changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillboard.functions.text import folded
from skillboard.operators.components import connected_components
from skillboard.operators.grouping import arg_max
from skillboard.operators.joins import skew_join
from skillboard.plans.activity import player_months
from skillboard.plans.snapshots import filter_named_players
from skillboard.rules import DEFAULT_NICKNAME
from skillboard.sources.scratch import checkpoint_with_count

# Nicknames that match on all of these columns are treated as the same account.
_SIGNATURE_COLUMNS = (
    "dmg_done",
    "shots",
    "hits",
    "points",
    "kills",
    "assists",
    "deaths",
    "periodo",
)


def find_nickname_variants(snapshots: DataFrame) -> DataFrame:
    """Map nicknames differing only in case, whitespace or Unicode form to a canonical spelling."""
    nicknames, nickname_count = checkpoint_with_count(
        player_months(snapshots)
        .groupBy("nickname")
        .agg(F.sum("active_days").alias("snapshot_days"))
        .withColumn("folded", folded(F.col("nickname")))
    )
    variant_groups = (
        nicknames.filter(F.col("folded") != "")
        .groupBy("folded")
        .agg(
            arg_max("nickname", "snapshot_days").alias("main_nickname"),
            F.count("*").alias("spellings"),
        )
        .filter(F.col("spellings") > 1)
    )
    return skew_join(
        nicknames, variant_groups, ["folded"], row_count=nickname_count
    ).select("nickname", "folded", "main_nickname", "spellings", "snapshot_days")


def resolve_player_identities(snapshots: DataFrame, min_kills: int = 20) -> DataFrame:
    """Group nicknames into identities by matching totals, which an account keeps when renamed.

    Rows below `min_kills` are not matched because their totals often collide by chance. The
    default nickname is excluded because unrelated players share it.
    """
    named_snapshots = filter_named_players(snapshots).filter(
        ~F.col("nickname").isin("", DEFAULT_NICKNAME)
    )
    edges = _build_nickname_edges(named_snapshots.filter(F.col("kills") >= min_kills))
    last_dates = named_snapshots.groupBy("nickname").agg(
        F.max("fecha_proceso").alias("last_seen")
    )
    members, member_count = checkpoint_with_count(
        connected_components(edges)
        .toDF("nickname", "identity_name")
        .join(last_dates, "nickname")
    )
    identities = members.groupBy("identity_name").agg(
        F.count("*").alias("name_count"),
        arg_max("nickname", "last_seen").alias("latest_name"),
    )
    return skew_join(
        members, identities, ["identity_name"], row_count=member_count
    ).select("nickname", "identity_name", "name_count", "latest_name")


def _build_nickname_edges(snapshots: DataFrame) -> DataFrame:
    """Build an edge from each nickname to the smallest nickname with the same signature.

    This yields the same connected components as linking every pair.
    """
    signatures = snapshots.select("nickname", *_SIGNATURE_COLUMNS)
    hubs = (
        signatures.groupBy(*_SIGNATURE_COLUMNS)
        .agg(F.min("nickname").alias("hub"), F.max("nickname").alias("last_name"))
        .filter(F.col("hub") != F.col("last_name"))
    )
    return skew_join(signatures, hubs, _SIGNATURE_COLUMNS).select("nickname", "hub")
