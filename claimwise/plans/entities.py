"""Entity resolution: members that are one person, providers that share sites,
and provider names that are nearly the same."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.functions.text import normalize_text
from claimwise.operators.graph import connected_components, star_edges
from claimwise.operators.similarity import edit_distance_pairs
from claimwise.plans.silver import AuditState


def _components(nodes: DataFrame, edges: DataFrame, id_col: str, cluster_col: str, size_col: str) -> DataFrame:
    labels = connected_components(nodes.select(F.col(id_col).alias("id")), edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias(size_col))
    return labels.join(sizes, "component").select(
        F.col("id").alias(id_col), F.col("component").alias(cluster_col), size_col
    )


def member_entity_resolution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster member ids linked by a shared e-mail, or by equal normalised name and birth date.

    Links are transitive; ``cluster_id`` is the smallest MemberID of the
    cluster. Each shared value links its members to one hub member, so a
    common value adds one edge per member, not one per pair.
    """
    members = AuditState.from_dir(spark, base_dir).members.where(F.col("MemberID").isNotNull())
    keyed = members.select(
        "MemberID",
        F.lower(F.trim(F.col("Email"))).alias("_email"),
        normalize_text("Name").alias("_name"),
        "DOB",
    )
    edges = star_edges(keyed, "MemberID", ["_email"]).unionByName(
        star_edges(keyed, "MemberID", ["_name", "DOB"])
    )
    nodes = keyed.select("MemberID").distinct()
    return _components(nodes, edges, "MemberID", "cluster_id", "cluster_size")


def shared_address_provider_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Providers linked through shared normalised practice addresses, directly or by chains.

    Only groups of two or more providers are returned; ``group_id`` is the
    smallest ProviderID of the group.
    """
    addresses = AuditState.from_dir(spark, base_dir).addresses
    complete = addresses.where(
        F.col("ProviderID").isNotNull() & F.col("address").isNotNull()
        & F.col("city").isNotNull() & F.col("state").isNotNull()
    )
    keyed = complete.select(
        "ProviderID",
        normalize_text("address").alias("_a"),
        normalize_text("city").alias("_c"),
        normalize_text("state").alias("_s"),
    )
    edges = star_edges(keyed, "ProviderID", ["_a", "_c", "_s"])
    nodes = keyed.select("ProviderID").distinct()
    groups = _components(nodes, edges, "ProviderID", "group_id", "group_size")
    return groups.where(F.col("group_size") >= 2)


def fuzzy_provider_name_matches(
    spark: SparkSession, base_dir: str, max_distance: int = 2, min_length: int = 8
) -> DataFrame:
    """Pairs of distinct normalised provider names within edit distance 1 or 2."""
    providers = AuditState.from_dir(spark, base_dir).providers
    names = (
        providers.where(F.col("Name").isNotNull())
        .select("Name").distinct()
        .select(normalize_text("Name").alias("name"))
        .where(F.length("name") >= min_length)
    )
    pairs = edit_distance_pairs(names, "name", max_distance)
    return pairs.select(
        F.col("a").alias("name_a"), F.col("b").alias("name_b"), F.col("distance").cast("int")
    ).where(F.col("distance") >= 1)
