"""Ridge regression on any number of binary features (`traits`), with one coefficient (`effect`) per feature.

The normal equations are solved by preconditioned conjugate gradient, with vectors stored as DataFrames. Frequent
features co-occur the most and would slow convergence, so a fixed-size dense block of them is solved directly and
used as the preconditioner. The block size only affects the number of iterations.

Observations are aggregated into the normal equations once. Iterations read only those aggregates.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    sort_array,
    stack,
    struct,
    when,
    zeroifnull,
)

from offerlake.operators.skew import lookup, get_top_n
from offerlake.session import materialize


class _GramMatrix(NamedTuple):
    """Pairwise feature co-occurrence counts, stored in three blocks."""

    # Pairs of frequent features, indexed by frequency rank.
    dense: np.ndarray
    # (trait, other, entries): pairs of one frequent and one rare feature, in both directions.
    mixed: DataFrame
    # (group, entries, trait): distinct sets of rare features. Expanding them to pairs could far exceed the input size.
    rare: DataFrame


def fit_effects(
    observations: DataFrame, penalty: float, tolerance: float, dense_traits: int = 2_000
) -> DataFrame:
    """Fit to rows with an array of distinct `traits` and a `target`, and return `(trait, entries, effect)`.

    A row's prediction is the sum of its features' coefficients. The fit minimizes the sum of squared errors plus
    `penalty` times the sum of squared coefficients. Each coefficient is within `tolerance` of the optimum.
    """
    groups = observations.groupBy("traits").agg(
        count("*").alias("entries"), F.sum("target").alias("target")
    )
    groups = materialize(groups.withColumn("group", monotonically_increasing_id()))
    group_features = groups.select(
        "group", "entries", "target", explode("traits").alias("trait")
    )
    totals = group_features.groupBy("trait").agg(
        F.sum("entries").alias("entries"), F.sum("target").alias("residual")
    )
    totals = materialize(totals)
    top_features = materialize(
        get_top_n(totals, dense_traits, [desc("entries"), "trait"]).select(
            "trait", "place"
        )
    )
    gram = _build_gram_matrix(group_features, top_features)
    preconditioner = np.linalg.inv(gram.dense + penalty * np.eye(len(gram.dense)))
    dense_direction = np.zeros(len(preconditioner))

    effect, residual, direction, matvec = map(
        col, ("effect", "residual", "direction", "image")
    )
    rare_preconditioned = when(isnull("place"), residual / (col("entries") + penalty))
    dense_residuals = sort_array(
        collect_list(when(isnotnull("place"), struct("place", residual)))
    )
    zeros = dict.fromkeys(["effect", "direction"], lit(0.0))
    state = totals.join(broadcast(top_features), "trait", "left").withColumns(zeros)
    prev_rho = float("inf")
    while True:
        squared_norm, rare_rho, residuals = state.agg(
            F.sum(residual**2),
            F.sum(residual * rare_preconditioned),
            dense_residuals["residual"],
        ).first()
        # All eigenvalues are at least `penalty`, so this bounds the error of every coefficient.
        if (squared_norm or 0) ** 0.5 <= tolerance * penalty:
            return state.select("trait", "entries", "effect")

        dense_preconditioned = preconditioner @ residuals
        rho = float(dense_preconditioned @ residuals) + (rare_rho or 0)
        beta = rho / prev_rho
        dense_direction = dense_preconditioned + beta * dense_direction
        dense_updates = pa.table(
            {
                "place": np.arange(len(dense_preconditioned)) + 1,
                "turned": dense_direction,
                "dense": gram.dense @ dense_direction,
            }
        )
        state = state.join(
            broadcast(observations.sparkSession.createDataFrame(dense_updates)),
            "place",
            "left",
        )
        next_direction = coalesce("turned", rare_preconditioned + beta * direction)
        state = materialize(
            state.withColumn("direction", next_direction).drop("turned")
        )
        state = state.join(
            _multiply_sparse_gram(gram, state.select("trait", direction)),
            "trait",
            "left",
        )
        full_matvec = zeroifnull("dense") + zeroifnull(matvec) + penalty * direction
        state = materialize(state.withColumn("image", full_matvec).drop("dense"))
        alpha = rho / state.agg(F.sum(direction * matvec)).first()[0]
        prev_rho = rho
        updates = {
            "effect": effect + alpha * direction,
            "residual": residual - alpha * matvec,
        }
        state = state.withColumns(updates).drop("image")


def _multiply_sparse_gram(gram: _GramMatrix, directions: DataFrame) -> DataFrame:
    """Multiply the Gram matrix, excluding its dense block, by materialized `directions` to get `(trait, image)`."""
    weighted = col("entries") * col("direction")
    mixed_products = lookup(gram.mixed, directions, ["trait"], is_stored=True).select(
        "other", weighted
    )
    return (
        lookup(gram.rare, directions, ["trait"], is_stored=True)
        .groupBy("group")
        .agg(F.sum(weighted).alias("total"), collect_list("trait").alias("traits"))
        .select(explode("traits").alias("trait"), "total")
        .union(mixed_products)
        .groupBy("trait")
        .agg(F.sum("total").alias("image"))
    )


def _build_gram_matrix(
    group_features: DataFrame, top_features: DataFrame
) -> _GramMatrix:
    entries = F.sum("entries").alias("entries")
    rare_features = sort_array(collect_list(when(isnull("place"), col("trait"))))
    groups = materialize(
        group_features.join(broadcast(top_features), "trait", "left")
        .groupBy("group", "entries")
        .agg(collect_list("place").alias("places"), rare_features.alias("rare"))
    )
    mixed = (
        groups.withColumn("other", explode("rare"))
        .withColumn("place", explode("places"))
        .groupBy("other", "place")
        .agg(entries)
        .join(broadcast(top_features), "place")
        .select(
            stack(lit(2), "trait", "other", "other", "trait").alias("trait", "other"),
            "entries",
        )
    )
    rare_sets = materialize(
        groups.groupBy("rare")
        .agg(entries)
        .withColumn("group", monotonically_increasing_id())
    )
    rare = rare_sets.select("group", "entries", explode("rare").alias("trait"))
    return _GramMatrix(_build_dense_gram(groups), materialize(mixed), rare)


def _build_dense_gram(groups: DataFrame) -> np.ndarray:
    upper_triangle = (
        groups.withColumn("row", explode("places"))
        .withColumn("column", explode("places"))
        .filter(col("row") <= col("column"))
        .groupBy(col("row") - 1, col("column") - 1)
        .agg(F.sum("entries"))
    )
    rows, columns, counts = (
        column.to_numpy() for column in upper_triangle.toArrow().columns
    )
    matrix = np.zeros((rows.max(initial=-1) + 1,) * 2)
    matrix[rows, columns] = matrix[columns, rows] = counts
    return matrix
