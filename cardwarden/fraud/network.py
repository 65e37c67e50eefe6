"""Graph-based fraud analysis over shared passports, phones and terminals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.bank import BankTables
from cardwarden.operators.graph import (
    connected_components,
    find_nearest_sources,
    propagate_scores,
)
from cardwarden.operators.joins import lookup_join


def client_groups(bank: BankTables) -> DataFrame:
    """Group clients into connected components linked by shared passports or phones.

    Each group uses its smallest client ID as ``group_id`` and has a count of blacklisted members.
    """
    components_df = connected_components(_identity_links(bank)).toDF(
        "client_id", "component"
    )
    members_df = lookup_join(
        bank.clients(with_listing=True), components_df, "client_id", "left"
    ).selectExpr("client_id", "blacklisted", "nvl(component, client_id) AS component")
    groups_df = members_df.groupBy("component").agg(
        F.min("client_id").alias("group_id"),
        F.count("*").alias("group_size"),
        F.count_if("blacklisted").alias("listed_members"),
    )
    return lookup_join(members_df, groups_df, "component").drop(
        "component", "blacklisted"
    )


def distance_to_blacklist(bank: BankTables) -> DataFrame:
    """Return each reachable client's hop count to the nearest blacklisted client.

    A hop is a shared passport or phone.
    """
    blacklisted_df = (
        bank.clients(with_listing=True)
        .where("blacklisted")
        .selectExpr("client_id AS node")
    )
    nearest_df = find_nearest_sources(_identity_links(bank), blacklisted_df)
    return nearest_df.toDF("client_id", "hops", "nearest_listed")


def compute_terminal_risk(
    bank: BankTables, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Propagate one unit of risk per blacklisted client through the client-terminal graph."""
    usage_counts_df = bank.transactions.groupBy("card_num", "terminal").count()
    edges_df = (
        bank.with_owner(usage_counts_df, with_listing=True)
        .groupBy(F.col("client_id").alias("node"), F.col("terminal").alias("link"))
        .agg(F.sum("count").alias("weight"), F.bool_or("blacklisted").alias("seed"))
    )
    return propagate_scores(edges_df, iterations, damping).toDF("terminal", "risk")


def _identity_links(bank: BankTables) -> DataFrame:
    link_expr = "explode(array('passport ' || passport_num, 'phone ' || phone)) AS link"
    return bank.clients().selectExpr("client_id AS node", link_expr)
