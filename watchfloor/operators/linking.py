"""Cluster IP addresses that are connected through shared usernames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from watchfloor.operators.components import find_connected_components
from watchfloor.operators.skew import skew_aware_join
from watchfloor.sources.scratch import materialize


def cluster_ips_by_username(events: DataFrame) -> DataFrame:
    """For each IP seen with a username, return its cluster's minimum IP, IP count and user count."""
    non_null = events.select("ip", "username").filter(
        "ip IS NOT NULL AND username IS NOT NULL"
    )
    pairs = materialize(non_null.distinct(), "pairs")
    # Linking a user's IPs to one anchor IP connects them without generating all pairwise edges.
    anchors = pairs.groupBy("username").agg(F.min("ip").alias("anchor"))
    edges = materialize(
        skew_aware_join(pairs, anchors, ["username"], spread_by="ip"), "tied"
    )
    labels = find_connected_components(
        edges.selectExpr("ip AS node", "anchor AS other")
    )

    # Count each user only at its anchor IP to avoid double counting within a cluster.
    members = materialize(
        edges.groupBy(col("ip").alias("node"))
        .agg(count_if(col("ip") == col("anchor")).alias("accounts"))
        .join(labels, "node", "left")
        .selectExpr("node AS ip", "coalesce(label, node) AS label", "accounts"),
        "members",
    )
    clusters = members.groupBy("label").agg(
        F.min("ip").alias("group_ip"),
        count("*").alias("group_ips"),
        F.sum("accounts").alias("group_users"),
    )
    return skew_aware_join(
        members.drop("accounts"), clusters, ["label"], spread_by="ip"
    ).drop("label")
