"""End-to-end risk assessment pipeline: enrichment, rule scoring, model scoring and reporting."""

import hashlib
import json
import logging
import sys
from collections.abc import Callable
from functools import cache, partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from riskloom.models import anomaly
from riskloom.models.anomaly import ANOMALOUS, AnomalyModel
from riskloom.models.features import (
    TRANSACTION_FEATURES,
    Population,
    with_transaction_features,
)
from riskloom.operators import activity, reports, rules
from riskloom.plans import views
from riskloom.session import run_concurrently
from riskloom.settings import DEFAULTS, Settings
from riskloom.sources import files
from riskloom.sources.inputs import Inputs
from riskloom.sources.outputs import Outputs
from riskloom.sources.schemas import CORE_TABLES
from riskloom.sources.scratch import materialize, create_parameter_table

log = logging.getLogger(__name__)

CLIENT_MODEL = "models/client_forest"
TRANSACTION_MODEL = "models/transaction_forest"

_METRICS_SCHEMA = "dataset string, row_count bigint, client_count bigint, rule_hits bigint, model_hits bigint"

# Columns of the rule-scored transactions required by the transaction model and the suspicious transactions report.
_RULE_SCORED_COLUMNS = (
    "transaction_id",
    "client_id",
    "transaction_amount",
    "transaction_type",
    "destination_risk_level",
    "cross_border_to_high_risk",
    "transaction_risk_score",
    "triggered_rules",
)

_RULE_SCORE_COLUMNS = (
    "total_risk_score",
    "transaction_risk_score",
    "risk_score_from_business_rules",
    "transaction_score_from_business_rules",
)


def fit_and_score_clients(
    profiles: DataFrame, outputs: Outputs, settings: Settings
) -> DataFrame:
    """Fit and save the client anomaly model, and return the profiles with their anomaly scores."""
    model, scored = anomaly.fit_on_clients(profiles, settings.client_forest)
    model.save(outputs.spark, outputs.path(CLIENT_MODEL))
    return scored


def fit_transaction_model(
    rated_transactions: DataFrame, outputs: Outputs, settings: Settings
) -> AnomalyModel:
    """Fit and save the transaction anomaly model."""
    model = AnomalyModel.fit(
        anomaly.build_transaction_population(rated_transactions),
        settings.transaction_forest,
    )
    model.save(outputs.spark, outputs.path(TRANSACTION_MODEL))
    return model


def _show_preview(name: str, report: DataFrame, outputs: Outputs) -> None:
    """Print a report's first ten rows to stderr and write them to its ``_PREVIEW`` file."""
    preview_text = reports.preview(report).toArrow().to_pandas().to_string(index=False)
    print(f"Preview of {name}:\n{preview_text}", file=sys.stderr)
    files.write_text(outputs.spark, f"{outputs.path(name)}/_PREVIEW", preview_text)


def publish_client_report(outputs: Outputs) -> DataFrame:
    """Write the client risk CSV from the stored model and rule scores. Raises if either is missing."""
    report = reports.client_report(
        outputs.read("client_ml_scores"), outputs.read("client_rule_summary")
    )
    written_report = outputs.write_csv("client_risk_report", report)
    _show_preview("client_risk_report", written_report, outputs)
    return written_report


def publish_suspicious_list(
    outputs: Outputs,
    model_scores: str = "tx_ml_scores",
    rule_scores: str = "tx_rule_summary",
    same_run: bool = False,
) -> DataFrame:
    """Write the suspicious transactions CSV from the stored model and rule scores. Raises if either is missing.

    Args:
        same_run: Whether both datasets are known to cover the same transactions, which skips the consistency check.
    """
    scored = reports.join_transaction_scores(
        outputs.read(model_scores), outputs.read(rule_scores), same_run
    )
    observation = Observation()
    is_flagged = reports.needs_attention()
    counts = (
        F.count("*").alias("read"),
        F.count_if(is_flagged).alias("kept"),
        F.count_if(~is_flagged).alias("dropped"),
    )
    report = outputs.write_csv(
        "suspicious_transactions",
        reports.suspicious_list(scored.observe(observation, *counts)),
    )
    outputs.report_counts("suspicious_transactions", observation.get)
    _show_preview("suspicious_transactions", report, outputs)
    return report


def client_ml_scores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit and save the client anomaly model, and write each profile with its anomaly score, flag and band."""
    outputs = Outputs(spark, output_dir)
    profiles = outputs.write(
        "enriched_clients",
        views.build_client_profiles(Inputs(spark, input_dir), settings),
    )
    return outputs.write(
        "client_ml_scores", fit_and_score_clients(profiles, outputs, settings)
    )


def tx_ml_scores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit and save the transaction anomaly model, and write the enriched transactions labelled Normal or Suspicious."""
    inputs = Inputs(spark, input_dir).require(*CORE_TABLES)
    outputs = Outputs(spark, output_dir)
    enriched, model = run_concurrently(
        spark,
        lambda: views.enriched_transactions(inputs, settings),
        lambda: fit_transaction_model(
            views.load_rated_transactions(inputs), outputs, settings
        ),
    )
    return outputs.write("tx_ml_scores", anomaly.score_transactions(enriched, model))


def client_risk_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write a CSV report with each client's rule score and anomaly score."""
    outputs = Outputs(spark, output_dir)
    profiles = outputs.write(
        "enriched_clients",
        views.build_client_profiles(Inputs(spark, input_dir), settings),
    )
    run_concurrently(
        spark,
        lambda: outputs.write(
            "client_ml_scores", fit_and_score_clients(profiles, outputs, settings)
        ),
        lambda: outputs.write(
            "client_rule_summary", rules.client_summary(profiles, settings.client_rules)
        ),
    )
    return publish_client_report(outputs)


def suspicious_transactions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write a CSV report of the transactions flagged by the model or by any rule.

    The feed is parsed once into ``tx_rule_scores``, which also holds the model's input columns. The report
    needs no client attributes, so the model scores are written without them, as ``tx_ml_labels``.
    """
    outputs = Outputs(spark, output_dir)
    rule_scores = views.build_scored_transactions(
        Inputs(spark, input_dir), settings
    ).select(*_RULE_SCORED_COLUMNS)
    rule_scores = outputs.write("tx_rule_scores", rule_scores)
    model_scores = anomaly.score_transactions(
        rule_scores, fit_transaction_model(rule_scores, outputs, settings)
    )
    outputs.write("tx_ml_labels", model_scores.select(*reports.LISTED_MODEL_COLUMNS))
    return publish_suspicious_list(
        outputs, "tx_ml_labels", "tx_rule_scores", same_run=True
    )


def suspicious_filter_audit(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Audit the suspicious transaction filter: count kept rows, dropped rows and rule/model agreement by type."""
    scored = with_transaction_features(
        views.build_scored_transactions(Inputs(spark, input_dir), settings)
    )
    patterns = materialize(
        scored.groupBy(
            "transaction_type", "transaction_risk_score", *TRANSACTION_FEATURES
        ).count()
    )
    model = AnomalyModel.fit(
        Population(patterns, TRANSACTION_FEATURES, "count"), settings.transaction_forest
    )
    return reports.filter_audit(anomaly.label_patterns(patterns, model))


def _dataset_metrics(name: str, df: DataFrame) -> DataFrame:
    """Return one row with a dataset's row count, client count, and rule and model hits (null if not applicable)."""
    null_count = F.lit(None).cast("bigint")
    rule_score_col = next(
        (column for column in _RULE_SCORE_COLUMNS if column in df.columns), None
    )
    has_anomaly_flag = "ml_anomaly_flag" in df.columns
    count_clients = F.count_distinct if "transaction_id" in df.columns else F.count
    return df.agg(
        F.lit(name).alias("dataset"),
        F.count("*").alias("row_count"),
        count_clients("client_id").alias("client_count"),
        (F.count_if(F.col(rule_score_col) > 0) if rule_score_col else null_count).alias(
            "rule_hits"
        ),
        (
            F.count_if(F.col("ml_anomaly_flag") == ANOMALOUS)
            if has_anomaly_flag
            else null_count
        ).alias("model_hits"),
    )


class StageRunner:
    """Run stages and track their datasets, skipping those already completed for the run fingerprint (``stamp``)."""

    def __init__(self, outputs: Outputs, stamp: str) -> None:
        self.outputs = outputs
        self.stamp = stamp
        self.datasets: dict[str, DataFrame] = {}

    def stage(self, name: str, write_fn: Callable[[Outputs], DataFrame]) -> DataFrame:
        """Return the named dataset, calling ``write_fn`` to write it unless its completion marker exists."""
        marker_path = self._marker(name)
        if files.exists(self.outputs.spark, marker_path):
            log.info("%s is up to date", name)
            self.datasets[name] = self.outputs.read(name)
        else:
            log.info("Building %s", name)
            self.datasets[name] = write_fn(self.outputs)
            files.write_text(self.outputs.spark, marker_path, "")
        return self.datasets[name]

    def table(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Run a stage that writes the result of ``build_fn`` to the named table."""
        return self.stage(name, lambda outputs: outputs.write(name, build_fn()))

    def measures(self) -> DataFrame:
        """Return one row of metrics per dataset. Metrics are cached in the marker files to avoid repeated scans."""
        spark = self.outputs.spark
        names = sorted(self.datasets)
        metrics_json = {
            name: files.read_text(spark, self._marker(name)) for name in names
        }
        pending_metrics = [
            _dataset_metrics(name, self.datasets[name])
            for name in names
            if not metrics_json[name]
        ]
        for row in (
            reduce(DataFrame.unionByName, pending_metrics).collect()
            if pending_metrics
            else ()
        ):
            metrics_json[row.dataset] = json.dumps(row.asDict())
            files.write_text(
                spark, self._marker(row.dataset), metrics_json[row.dataset]
            )
        rows = [json.loads(payload) for payload in metrics_json.values()]
        return create_parameter_table(
            spark,
            {column: [row[column] for row in rows] for column in rows[0]},
            _METRICS_SCHEMA,
        )

    def _marker(self, name: str) -> str:
        return f"{self.outputs.path(name)}/_RUN_{self.stamp}"


def _assess_clients(
    runner: StageRunner, enriched: DataFrame, inputs: Inputs, settings: Settings
) -> None:
    get_metrics = cache(
        lambda: materialize(views.aggregate_client_metrics(enriched, settings))
    )
    profiles = runner.table(
        "enriched_clients",
        lambda: views.build_client_profiles(inputs, settings, get_metrics()),
    )
    builders = {
        "client_aggregates": lambda: get_metrics().select(
            "client_id", *activity.AGGREGATE_COLUMNS
        ),
        "client_rule_summary": lambda: rules.client_summary(
            profiles, settings.client_rules
        ),
        "client_ml_scores": lambda: fit_and_score_clients(
            profiles, runner.outputs, settings
        ),
    }
    run_concurrently(
        inputs.spark,
        *(partial(runner.table, name, build_fn) for name, build_fn in builders.items()),
    )
    runner.stage("client_risk_report", publish_client_report)


def _assess_transactions(
    runner: StageRunner, enriched: DataFrame, settings: Settings
) -> None:
    def fit_and_score() -> DataFrame:
        return anomaly.score_transactions(
            enriched, fit_transaction_model(enriched, runner.outputs, settings)
        )

    run_concurrently(
        enriched.sparkSession,
        partial(
            runner.table,
            "tx_rule_summary",
            lambda: rules.transaction_summary(enriched, settings.transaction_rules),
        ),
        partial(runner.table, "tx_ml_scores", fit_and_score),
    )
    runner.stage(
        "suspicious_transactions", partial(publish_suspicious_list, same_run=True)
    )


def assess(inputs: Inputs, outputs: Outputs, settings: Settings) -> StageRunner:
    """Write the seven stage datasets, both models and both reports.

    Each completed stage gets a marker file with a fingerprint of the input files and settings. A rerun
    skips stages whose marker matches, so an interrupted run resumes. Changing the inputs or settings,
    such as switching profiles, rebuilds everything.
    """
    run_key = (
        inputs.require(*CORE_TABLES).fingerprint(*CORE_TABLES),
        inputs.extract,
        settings,
        outputs.file_format,
    )
    if outputs.csv_compression:
        run_key += (outputs.csv_compression,)
    runner = StageRunner(
        outputs, hashlib.sha256(repr(run_key).encode()).hexdigest()[:16]
    )
    enriched = runner.table(
        "enriched_transactions", lambda: views.enriched_transactions(inputs, settings)
    )
    run_concurrently(
        inputs.spark,
        lambda: _assess_clients(runner, enriched, inputs, settings),
        lambda: _assess_transactions(runner, enriched, settings),
    )
    return runner


def risk_scoring_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the full assessment: write seven datasets, both models and both reports, and return dataset metrics.

    A rerun with the same inputs and settings skips completed stages.
    """
    return assess(
        Inputs(spark, input_dir), Outputs(spark, output_dir), settings
    ).measures()
