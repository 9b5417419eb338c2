"""Cluster classes of exact duplicates into near-duplicate groups using connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from watchfloor.operators.components import find_connected_components
from watchfloor.operators.skew import skew_aware_join
from watchfloor.sources.scratch import materialize


def find_duplicate_groups(
    classes: DataFrame, edges: DataFrame
) -> tuple[DataFrame, int]:
    """Return the classes whose group has more than one item, and the number of such classes.

    Each class of exact duplicates has a ``node`` id, a ``copies`` count and its ``first`` item;
    ``edges`` connects ``node`` to ``other``. In the result, ``first`` is the minimum over the whole
    connected component. Most items are singletons, which are excluded to avoid further shuffles.
    """
    members = materialize(
        classes.join(find_connected_components(edges), "node", "left")
        .filter("label IS NOT NULL OR copies > 1")
        .withColumn("label", coalesce("label", "node")),
        "groups",
    )
    count = members.count()
    representatives = members.groupBy("label").agg(F.min("first").alias("first"))
    grouped = skew_aware_join(
        members.drop("first"),
        representatives,
        ["label"],
        spread_by="node",
        table_rows=count,
    )
    return grouped.drop("label"), count
