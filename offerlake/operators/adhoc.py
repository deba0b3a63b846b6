"""Ad hoc SQL queries over the offers."""

from pyspark.sql import DataFrame

from offerlake.functions.times import year_month
from offerlake.operators.offers import parse_offers

OFFERS_VIEW = "job_offers"


def run_sql(offers: DataFrame, statement: str, **parameters) -> DataFrame:
    """Run Spark SQL against the `job_offers` view of parsed offers, binding `:name` markers to `parameters`.

    Spark errors from an invalid statement propagate unchanged.
    """
    view = parse_offers(offers)
    if "year_month" not in view.columns:
        view = view.withColumn("year_month", year_month("date_add"))
    view.createOrReplaceTempView(OFFERS_VIEW)
    return offers.sparkSession.sql(statement, args=parameters or None)
