"""Extract credit and fraud metrics from raw credit bureau JSON responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.session import bind_to_session, with_session_options
from riskloom.sources.schemas import BUREAU_RESPONSE_SCHEMA
from riskloom.sources.scratch import materialize


def _parse_responses(reports: DataFrame) -> DataFrame:
    """Parse each payload into ``reply`` using the declared schema, and record any validation error in ``problem``.

    A response is valid if it is a single complete JSON object whose score is a JSON integer.
    """
    # The parser ignores anything after the first value, so wrap the payload in an array followed by its hash.
    # A payload cannot contain its own hash, so the hash is the second element only if the payload is one value.
    payload_hash = F.sha2("payload", 256)
    envelope = F.try_parse_json(
        F.concat(F.lit("["), "payload", F.lit(',"'), payload_hash, F.lit('"]'))
    )

    def get_field(path: str, data_type: str = "variant") -> Column:
        return F.try_variant_get("envelope", path, data_type)

    is_valid_json = get_field("$[1]", "string").eqNullSafe(payload_hash)
    validation_error = (
        F.when(F.col("payload").isNull(), "missing")
        .when(~is_valid_json, "not_json")
        .when(
            ~F.schema_of_variant(get_field("$[0].score")).eqNullSafe("BIGINT"),
            "no_score",
        )
    )
    parsed_columns = {
        "problem": validation_error,
        "reply": get_field("$[0]", BUREAU_RESPONSE_SCHEMA),
    }
    return (
        reports.withColumn("envelope", envelope)
        .withColumns(parsed_columns)
        .drop("envelope")
    )


def _extract_metrics(responses: DataFrame) -> DataFrame:
    accounts, fraud_reports = (
        F.coalesce(f"reply.{name}", F.array()) for name in ("accounts", "fraud_reports")
    )
    balance = F.aggregate(
        F.array_compact(accounts["balance"]), F.lit(0).cast("bigint"), F.try_add
    )
    metrics = F.struct(
        F.col("reply.score").alias("credit_score"),
        F.size(accounts).alias("account_count"),
        balance.alias("total_balance"),
        F.size(F.filter(accounts, lambda account: account["days_late"] >= 90)).alias(
            "overdue_accounts"
        ),
        F.size(fraud_reports).alias("fraud_report_count"),
    )
    is_valid = F.col("problem").isNull()
    return responses.select(
        "report_id",
        "client_id",
        "fetched_at",
        F.when(is_valid, metrics).alias("figures"),
        "problem",
        F.when(~is_valid, F.col("payload")).alias("payload"),
    ).distinct()


def parse_reports(reports: DataFrame) -> DataFrame:
    """Parse, deduplicate and materialize reports: ``figures`` if valid, otherwise ``problem`` and the raw ``payload``.

    If a response has duplicate JSON keys, the last value is used.
    """
    lenient_reports = with_session_options(
        reports, {"spark.sql.variant.allowDuplicateKeys": "true"}
    )
    return bind_to_session(
        materialize(_extract_metrics(_parse_responses(lenient_reports))),
        reports.sparkSession,
    )


def with_latest_valid_report(clients: DataFrame, reports: DataFrame) -> DataFrame:
    """Return each client with the metrics from its latest valid report and its count of invalid reports."""
    is_valid = F.col("problem").isNull()
    report_summary = reports.groupBy("client_id").agg(
        F.max(F.when(is_valid, F.struct("fetched_at", "report_id", "figures"))).alias(
            "latest"
        ),
        F.count_if(~is_valid).alias("unusable_reports"),
    )
    return (
        clients.join(report_summary, "client_id", "left")
        .select("client_id", "latest.report_id", "latest.figures.*", "unusable_reports")
        .fillna(0, "unusable_reports")
    )
