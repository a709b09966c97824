"""Streams that ingest, score and aggregate incoming transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.dates import to_calendar_date, truncate_to_month, start_of_day
from riskloom.functions.flags import to_flag
from riskloom.functions.money import money_sum
from riskloom.models import anomaly
from riskloom.models.anomaly import TRANSACTION_SCORE_COLUMNS, AnomalyModel
from riskloom.models.features import TRANSACTION_FEATURES
from riskloom.operators import enrichment, rules
from riskloom.operators.activity import is_large
from riskloom.operators.intake import LANDED_COLUMNS
from riskloom.operators.joins import lookup
from riskloom.plans import views
from riskloom.settings import DEFAULTS, Settings
from riskloom.sources.deliveries import AppendTable, KeyedTable
from riskloom.sources.inputs import Inputs
from riskloom.sources.outputs import Outputs
from riskloom.sources.schemas import CORE_TABLES, COUNTRY_RATINGS, TRANSACTIONS
from riskloom.sources.scratch import materialize_if_needed
from riskloom.streaming.running import append_to_table, for_each_batch, without_repeats

# A transaction is late if it is posted more than this many days after its date.
LATE_AFTER_DAYS = 3

_DAILY_GROUP_KEYS = ["transaction_date", "destination_risk_level"]


def _read_deduplicated_transactions(inputs: Inputs, settings: Settings) -> DataFrame:
    """Read the typed transaction stream, deduplicate it and add the posting delay in days."""
    transactions = inputs.stream(TRANSACTIONS, settings.stream.files_per_batch).select(
        *LANDED_COLUMNS
    )
    delay_days = F.datediff(to_calendar_date("posted_at"), "transaction_date")
    return without_repeats(transactions, "transaction_id").withColumn(
        "delay_days", delay_days
    )


def stream_transaction_intake(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Ingest each transaction exactly once into a typed table partitioned by posting month."""
    transactions = _read_deduplicated_transactions(Inputs(spark, input_dir), settings)
    with_posted_month = transactions.withColumn(
        "posted_month", truncate_to_month("posted_at")
    )
    outputs = Outputs(spark, output_dir)
    landed = append_to_table(
        with_posted_month,
        outputs,
        "landed_transactions",
        settings.stream,
        ["posted_month"],
    )
    return landed.drop("posted_month")


def stream_tx_rule_alerts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Emit one alert per transaction that triggers a rule, enriched with the client's KYC and document status.

    Scoring runs first, so only alerts are held in deduplication state and joined to client details.
    """
    inputs = Inputs(spark, input_dir).require(*CORE_TABLES)
    outputs = Outputs(spark, output_dir)
    transactions = views.enrich_for_rules(
        inputs.stream(TRANSACTIONS, settings.stream.files_per_batch), inputs, settings
    )
    tx_columns = ["transaction_id", "client_id", "transaction_amount"]
    client_columns = ["kyc_status", "doc_verification_status"]
    risk_columns = [
        "destination_risk_level",
        "transaction_risk_score",
        "triggered_rules",
    ]
    alerts = (
        rules.score_transactions(transactions, settings.transaction_rules)
        .where(F.col("transaction_risk_score") > 0)
        .select(tx_columns + risk_columns)
        .transform(without_repeats, "transaction_id")
    )
    client_details = materialize_if_needed(
        views.load_client_details(inputs).select("client_id", *client_columns)
    )
    alerts_table = AppendTable(spark, outputs.path("tx_rule_alerts"))

    def write_batch(delivery_id: str, batch: DataFrame) -> None:
        # A left join cannot broadcast the batch, but this semi join can, which avoids shuffling all clients.
        batch_clients = client_details.join(
            batch.select("client_id").distinct(), "client_id", "left_semi"
        )
        alerts_table.append(
            delivery_id,
            lookup(batch, batch_clients, ["client_id"]).select(
                tx_columns + client_columns + risk_columns
            ),
        )

    for_each_batch(alerts, outputs, "tx_rule_alerts", settings.stream, write_batch)
    return alerts_table.read()


def stream_tx_model_scores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    model_dir: str | None = None,
) -> DataFrame:
    """Score incoming transactions with a saved anomaly model, using the score scale from training.

    Without ``model_dir``, the first run fits a model on transactions posted before the training cutoff, and
    later runs reuse that model.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    in_training = F.col("posted_at") < start_of_day(settings.training_cutoff)
    if model_dir is None:
        model_dir = outputs.path("models/stream_transaction_forest")
        if not AnomalyModel.is_saved(spark, model_dir):
            population = anomaly.build_transaction_population(
                views.load_rated_transactions(inputs).where(in_training)
            )
            AnomalyModel.fit(population, settings.transaction_forest, min_rows=2).save(
                spark, model_dir
            )
    model = AnomalyModel.load(spark, model_dir, TRANSACTION_FEATURES)
    transactions = inputs.stream(TRANSACTIONS, settings.stream.files_per_batch)
    scored = anomaly.score_transactions(
        enrichment.rate_destinations(transactions, inputs.read(COUNTRY_RATINGS)), model
    )
    scores = scored.select(
        "transaction_id", in_training.alias("in_training"), *TRANSACTION_SCORE_COLUMNS
    )
    return append_to_table(scores, outputs, "tx_model_scores", settings.stream)


def _aggregate_daily_totals(rows: DataFrame) -> DataFrame:
    """Sum counts and amounts by date and risk level. Rows may be single transactions or previous totals."""
    metric_columns = [name for name in rows.columns if name not in _DAILY_GROUP_KEYS]
    sums = (
        (money_sum if name.endswith("amount") else F.sum)(F.col(name)).alias(name)
        for name in metric_columns
    )
    return rows.groupBy(_DAILY_GROUP_KEYS).agg(*sums)


def stream_daily_risk_totals(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain daily totals per destination risk level, aggregating late postings separately.

    Late and undated transactions are also written to the ``set_aside_transactions`` table.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    ratings = inputs.read(COUNTRY_RATINGS)
    totals_table = KeyedTable(
        spark, outputs.path("daily_risk_totals"), _DAILY_GROUP_KEYS
    )
    quarantine_table = AppendTable(spark, outputs.path("set_aside_transactions"))
    is_late = F.col("delay_days") > LATE_AFTER_DAYS
    is_undated = F.col("transaction_date").isNull()
    metric_exprs = {
        "timely_count": to_flag(~is_late),
        "timely_amount": F.when(~is_late, F.col("transaction_amount")),
        "large_count": to_flag(~is_late & is_large()),
        "late_count": to_flag(is_late),
        "late_amount": F.when(is_late, F.col("transaction_amount")),
    }

    def write_batch(delivery_id: str, batch: DataFrame) -> None:
        reason = F.when(is_undated, "undated").otherwise("late")
        quarantine_table.append(
            delivery_id, batch.where(is_undated | is_late).withColumn("reason", reason)
        )
        rated = enrichment.rate_destinations(batch.where(~is_undated), ratings).fillna(
            "Unrated", "destination_risk_level"
        )
        totals_table.merge(
            delivery_id,
            rated.withColumns(metric_exprs).select(*_DAILY_GROUP_KEYS, *metric_exprs),
            _aggregate_daily_totals,
        )

    for_each_batch(
        _read_deduplicated_transactions(inputs, settings),
        outputs,
        "daily_risk_totals",
        settings.stream,
        write_batch,
    )
    return totals_table.read()
