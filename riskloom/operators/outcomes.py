"""Client labels and case outcomes derived from past investigations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.dates import to_calendar_date
from riskloom.operators.joins import lookup


def client_labels(investigations: DataFrame) -> DataFrame:
    """Return one row per client with a decided investigation, labelled ``positive`` if any was confirmed."""
    decided = investigations.where(F.col("confirmed").isNotNull())
    return decided.groupBy("client_id").agg(F.bool_or("confirmed").alias("positive"))


def confirmed_clients(investigations: DataFrame) -> DataFrame:
    """Return the distinct client ids with confirmed misconduct."""
    return investigations.where("confirmed").select("client_id").distinct()


def with_later_outcome(cases: DataFrame, investigations: DataFrame) -> DataFrame:
    """Flag whether an investigation of each case's client was ``confirmed`` on or after the case's opening date.

    The flag is null if none was decided since then. Only each client's latest decision and confirmation dates
    are needed, which avoids a many-to-many join between cases and investigations.
    """
    closed_on = F.col("closed_on")
    opened_on = to_calendar_date("opened_at")
    latest_dates = investigations.groupBy("client_id").agg(
        F.max(F.when(F.col("confirmed").isNotNull(), closed_on)).alias("last_decided"),
        F.max(F.when(F.col("confirmed"), closed_on)).alias("last_confirmed"),
    )
    outcome = F.when(F.col("last_confirmed") >= opened_on, True).when(
        F.col("last_decided") >= opened_on, False
    )
    return (
        lookup(cases, latest_dates, ["client_id"])
        .withColumn("confirmed", outcome)
        .drop(*latest_dates.columns[1:])
    )
