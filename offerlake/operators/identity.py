"""Tracing one vacancy through renamings and repostings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, isnotnull, when

from offerlake.functions.text import digest
from offerlake.operators.graphs import connected_components
from offerlake.operators.merge import null_key_discriminator
from offerlake.operators.offers import filter_valid_offers
from offerlake.operators.skew import lookup
from offerlake.schema import OFFER_KEY
from offerlake.session import materialize


def build_identity_clusters(feed: DataFrame) -> DataFrame:
    """Cluster the accepted rows that are joined by chains of shared offer keys or shared, non-empty links.

    A cluster is named by its smallest `arrival_id`. The graph has a node per offer key, not per row, and
    edges only where a link has several keys, each to the link's first key. So it stays far smaller than
    the feed, however often a key or link repeats.
    """
    rows = materialize(
        filter_valid_offers(feed).select(
            "arrival_id",
            digest(*OFFER_KEY, null_key_discriminator(OFFER_KEY, ["arrival_id"])).alias(
                "node"
            ),
            when(col("link") != "", digest("link")).alias("link"),
            digest("title").alias("title"),
        )
    )
    uses = materialize(
        rows.groupBy("node", "title", "link").agg(
            F.min("arrival_id").alias("first_id"), count("*").alias("rows")
        )
    )
    linked = uses.filter(isnotnull("link")).select("link", col("node").alias("source"))
    shared = linked.groupBy("link").agg(
        F.min("source").alias("target"), count("*").alias("keys")
    )
    components = connected_components(
        lookup(linked, shared.filter(col("keys") > 1), ["link"])
    )

    nodes = materialize(
        uses.groupBy("node", "title")
        .agg(F.min("first_id").alias("first_id"), F.sum("rows").alias("rows"))
        .join(components, "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    totals = {
        "cluster_id": F.min("first_id"),
        "cluster_rows": F.sum("rows"),
        "cluster_titles": count_distinct("title"),
    }
    clusters = nodes.groupBy("component").agg(
        *[total.alias(name) for name, total in totals.items()]
    )
    described = lookup(
        nodes.select("node", "component"), clusters, ["component"]
    ).select("node", *totals)
    return lookup(rows.select("arrival_id", "node"), described, ["node"]).select(
        "arrival_id", *totals
    )
