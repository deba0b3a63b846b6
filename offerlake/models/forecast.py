"""Forecast each technology's share of offers.

Monthly shares are fitted by weighted linear regression, giving more weight to recent and high-volume months.
The slope is then shrunk according to its signal-to-noise ratio, so rare technologies get a flat forecast while
common ones keep their trend. All technologies are fitted in a single aggregation.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    explode,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    try_divide,
    zeroifnull,
)

from offerlake.functions.times import format_month_index
from offerlake.models.holdout import HoldoutMetrics
from offerlake.operators.technologies import count_monthly_offers
from offerlake.session import materialize

_HALF_LIFE_MONTHS = 12


def forecast_shares(
    offers: DataFrame, first_month: str, months: int = 3, max_technologies: int = 50
) -> DataFrame:
    """Forecast `months` months from `first_month` (`YYYY-MM`) for the technologies most requested before it.

    Each row has the `forecast_share`, the `actual_share` (null if the month has no offers), and the `last_share`,
    observed in the month before the forecast starts.
    """
    start = date.fromisoformat(f"{first_month}-01")
    last_train_month = start.year * 12 + start.month - 2
    counts = materialize(
        count_monthly_offers(offers)
        .withColumn("x", col("month") - last_train_month)
        .drop("month")
    )
    x = col("x")
    offer_count = col("total_offers")
    is_market_total = isnull("technology")

    # Each past offer is a binary observation, so months in which a technology is absent need no zero-filled rows.
    weight = F.pow(lit(0.5), -x / _HALF_LIFE_MONTHS)
    moments = [
        F.sum(offer_count * weight**weight_power * x**x_power)
        for weight_power in (1, 2)
        for x_power in (0, 1, 2)
    ]
    w, wx, wxx, v, vx, vxx = [
        total or 0.0
        for total in counts.filter(is_market_total & (x <= 0)).agg(*moments).first()
    ]
    x_mean = wx / w if w else 0.0
    x_sum_squares = wxx - wx * x_mean
    noise_scale = vxx - 2 * vx * x_mean + v * x_mean**2

    level = F.sum(offer_count * weight) / (w or 1.0)
    covariance = F.sum(offer_count * weight * (x - x_mean))
    shrinkage = try_divide(
        covariance**2, covariance**2 + 2 * level * (1 - level) * noise_scale
    )
    slope = zeroifnull(covariance * shrinkage) * (
        1 / x_sum_squares if x_sum_squares > 1e-9 * w else 0.0
    )
    trends = (
        counts.filter(~is_market_total & (x <= 0))
        .groupBy("technology")
        .agg(
            F.sum(offer_count).alias("history"),
            level.alias("level"),
            slope.alias("slope"),
        )
        .orderBy(desc("history"), "technology")
        .limit(max_technologies)
    )

    market_totals = counts.filter(is_market_total & x.between(0, months)).select(
        "x", offer_count.alias("market")
    )
    prediction = col("level") + col("slope") * (x - x_mean)
    shares = materialize(
        trends.withColumn("x", explode(sequence(lit(0), lit(months))))
        .join(counts.filter(x.between(0, months)), ["technology", "x"], "left")
        .join(market_totals, "x", "left")
        .select(
            "technology",
            "x",
            (zeroifnull(offer_count) / col("market")).alias("actual_share"),
            least(greatest(prediction, lit(0.0)), lit(1.0)).alias("forecast_share"),
        )
    )
    last_shares = shares.filter(x == 0).select(
        "technology", col("actual_share").alias("last_share")
    )
    return (
        shares.filter(x > 0)
        .join(last_shares, "technology")
        .withColumn("year_month", format_month_index(x + last_train_month))
        .select(
            "technology", "year_month", "actual_share", "forecast_share", "last_share"
        )
    )


def quality(forecasts: DataFrame) -> HoldoutMetrics:
    """Compare the forecasts' mean absolute error with a naive baseline that repeats each technology's last share."""
    errors = [
        avg(F.abs(col(name) - col("actual_share")))
        for name in ("forecast_share", "last_share")
    ]
    return HoldoutMetrics(
        "mean absolute error", *forecasts.agg(count("actual_share"), *errors).first()
    )
