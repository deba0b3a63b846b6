"""Estimate how technology, seniority, category, city, work mode, contract and month affect pay, all else equal."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    concat,
    exp,
    log,
    split,
)

from offerlake.functions.text import add_prefix
from offerlake.functions.times import year_month
from offerlake.models.ridge import fit_effects
from offerlake.operators.offers import (
    filter_dated_offers,
    explode_salaries,
    technology_names,
    parse_offers,
)
from offerlake.session import materialize

_OFFER_FACTORS = ("experience", "category", "operating_mode", "location", "year_month")


def estimate_pay_factors(
    offers: DataFrame, currency: str = "PLN", penalty: float = 10
) -> DataFrame:
    """Return `(factor, factor_value, entries, multiplier)` for every observed factor value, however rare.

    Fits a ridge regression to the B2B and permanent salary entries of dated offers with positive pay in `currency`.
    Pay is modelled as the overall geometric mean times the multipliers of the entry's factor values. Regularization
    shrinks multipliers toward 1, so a value with about `penalty` entries retains half of its unregularized effect.
    """
    salaries = explode_salaries(
        filter_dated_offers(offers).withColumn("year_month", year_month("date_add")),
        *_OFFER_FACTORS,
        "tech_stack",
    )
    features = concat(
        *[
            add_prefix(name, array_compact(array(name)))
            for name in ("contract", *_OFFER_FACTORS)
        ],
        add_prefix("technology", technology_names()),
    )
    observations = parse_offers(
        salaries.filter((col("currency") == currency) & (col("midpoint") > 0))
    )
    observations = materialize(
        observations.select(features.alias("traits"), log("midpoint").alias("log_pay"))
    )
    mean_log_pay = observations.agg(avg("log_pay")).first()[0] or 0
    effects = fit_effects(
        observations.withColumn("target", col("log_pay") - mean_log_pay),
        penalty,
        tolerance=1e-4,
    )
    parts = split("trait", ":", 2)
    return effects.select(
        parts[0].alias("factor"),
        parts[1].alias("factor_value"),
        "entries",
        exp("effect").alias("multiplier"),
    )
