"""Cluster offers into skill profiles using k-means on binary vectors of the most requested technologies."""

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnotnull,
    lit,
    map_from_arrays,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from offerlake.operators.demand import most_frequent_values
from offerlake.operators.offers import (
    with_pushdown_barrier,
    technology_names,
    parse_offers,
)
from offerlake.session import materialize

_TOP_TECHNOLOGIES_PER_CLUSTER = 5


class Profiles(NamedTuple):
    # (offer_id, known_skills, cluster_no, squared_distance) for each offer with an in-vocabulary technology.
    assignments: DataFrame
    # (cluster_no, total_offers, leading_technologies)
    clusters: DataFrame


def cluster_profiles(
    offers: DataFrame, num_clusters: int = 12, vocab_size: int = 100, seed: int = 1
) -> Profiles:
    """Cluster the offers and compute each offer's squared distance to its cluster centroid."""
    offer_skills = materialize(
        parse_offers(offers, "tech_stack").select(
            "offer_id", technology_names().alias("skills")
        )
    )
    vocabulary = most_frequent_values(
        offer_skills.select(explode("skills")), vocab_size
    )
    in_vocab_df = with_pushdown_barrier(
        offer_skills, skills=F.filter("skills", lambda name: name.isin(vocabulary))
    )
    in_vocab_df = in_vocab_df.filter(size("skills") > 0)
    # Deduplicate identical skill sets into one weighted point.
    points = materialize(in_vocab_df.groupBy("skills").agg(count("*").alias("offers")))

    num_clusters = min(num_clusters, points.count())
    if num_clusters > 1:
        vectorize = CountVectorizerModel.from_vocabulary(
            vocabulary, "skills", "features"
        ).transform
        k_means = KMeans(
            k=num_clusters,
            seed=seed,
            maxIter=15,
            tol=0.01,
            weightCol="offers",
            predictionCol="cluster_no",
        )
        model = k_means.fit(vectorize(points))
        points = model.transform(vectorize(points))
        in_vocab_df = model.transform(vectorize(in_vocab_df))
    else:
        points = points.withColumn("cluster_no", lit(0))
        in_vocab_df = in_vocab_df.withColumn("cluster_no", lit(0))

    centroids = materialize(_compute_centroids(points))
    # For a binary vector x, |x - mean|^2 = sum(x) - 2 * dot(x, mean) + |mean|^2.
    dot_product = aggregate(
        "skills", lit(0.0), lambda acc, name: acc + col("mean")[name]
    )
    squared_distance = greatest(
        size("skills") - 2 * dot_product + col("squared_norm"), lit(0.0)
    )
    assignments = in_vocab_df.join(broadcast(centroids), "cluster_no").select(
        "offer_id",
        size("skills").alias("known_skills"),
        "cluster_no",
        squared_distance.alias("squared_distance"),
    )
    return Profiles(
        assignments,
        centroids.select("cluster_no", "total_offers", "leading_technologies"),
    )


def _compute_centroids(points: DataFrame) -> DataFrame:
    """Return one row per cluster, with its centroid as a sparse `mean` map bounded by the vocabulary size."""
    entry = when(
        isnotnull("technology"),
        struct((-col("offers")).alias("rank"), "technology", "offers"),
    )
    shares = transform("entries", lambda item: item["offers"] / col("total_offers"))
    return (
        points.select(
            "cluster_no",
            "offers",
            explode(array_append("skills", lit(None))).alias("technology"),
        )
        .groupBy("cluster_no", "technology")
        .agg(F.sum("offers").alias("offers"))
        .groupBy("cluster_no")
        .agg(
            F.max("offers").alias("total_offers"),
            sort_array(collect_list(entry)).alias("entries"),
        )
        .select(
            "cluster_no",
            "total_offers",
            F.slice("entries.technology", 1, _TOP_TECHNOLOGIES_PER_CLUSTER).alias(
                "leading_technologies"
            ),
            map_from_arrays("entries.technology", shares).alias("mean"),
            aggregate(shares, lit(0.0), lambda acc, share: acc + share * share).alias(
                "squared_norm"
            ),
        )
    )
