"""Jobs that run the decision panel on referred cases or all clients and record an audit trail."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.models.reliability import PanelModel
from riskloom.operators import decisions, reports, rules
from riskloom.operators.decisions import DECISION_COLUMNS
from riskloom.operators.outcomes import with_later_outcome
from riskloom.plans import views
from riskloom.plans.assessment import assess, fit_and_score_clients
from riskloom.settings import CORRECTED, DEFAULT, DEFAULTS, Settings
from riskloom.sources.inputs import Inputs
from riskloom.sources.outputs import Outputs
from riskloom.sources.schemas import INVESTIGATIONS, REVIEW_CASES

AUDIT_TRAIL_COLUMNS = ("agent_consensus", "reasoning", "votes", "decided_at")


def decide_with_audit_trail(
    cases_df: DataFrame, inputs: Inputs, settings: Settings
) -> DataFrame:
    """Decide cases using the active profile's policy and add an audit trail with the current timestamp."""
    return decisions.with_audit_trail(
        views.apply_decision_panel(cases_df, inputs, settings)
    )


def _build_client_verdicts(
    model_scores_df: DataFrame, inputs: Inputs, settings: Settings
) -> DataFrame:
    """Return the verdict and audit trail for each model-scored client profile."""
    scored_df = rules.score_clients(model_scores_df, settings.client_rules)
    decided_df = decide_with_audit_trail(
        decisions.cases_from_clients(scored_df, settings.is_corrected), inputs, settings
    )
    return decided_df.select(
        "client_id",
        *decisions.SCORE_FIELDS,
        *DECISION_COLUMNS,
        "combined_score",
        *AUDIT_TRAIL_COLUMNS
    )


def case_decisions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Decide each referred case and write the verdict with its votes, reasons and timestamp."""
    inputs = Inputs(spark, input_dir)
    decided_df = decide_with_audit_trail(inputs.read(REVIEW_CASES), inputs, settings)
    verdicts_df = decided_df.select(
        "case_id", "client_id", *DECISION_COLUMNS, *AUDIT_TRAIL_COLUMNS
    )
    return (
        Outputs(spark, output_dir)
        .write("case_decisions", verdicts_df)
        .drop(*AUDIT_TRAIL_COLUMNS)
    )


def case_vote_audit(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return one row per case and vote with its reason; the written table also includes evidence and a timestamp."""
    inputs = Inputs(spark, input_dir)
    votes_df = decisions.single_votes(
        decide_with_audit_trail(inputs.read(REVIEW_CASES), inputs, settings),
        "case_id",
        "decided_at",
    )
    return (
        Outputs(spark, output_dir)
        .write("case_vote_audit", votes_df)
        .drop("decided_at", "evidence")
    )


def case_decisions_corrected(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Decide cases with normalized scores and uncertain cases routed to review, alongside the default verdict."""
    inputs = Inputs(spark, input_dir)
    baseline_df = views.apply_decision_panel(
        inputs.read(REVIEW_CASES), inputs, settings.under(DEFAULT)
    )
    cases_df = baseline_df.withColumnRenamed("final_decision", "default_decision")
    corrected_df = views.apply_decision_panel(
        cases_df, inputs, settings.under(CORRECTED)
    )
    return corrected_df.select(
        "case_id", "combined_score", "final_decision", "default_decision"
    )


def client_decisions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score each client with the rules and model, and write the verdict with its votes, reasons and timestamp."""
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    profiles_df = outputs.write(
        "enriched_clients", views.build_client_profiles(inputs, settings)
    )
    verdicts_df = _build_client_verdicts(
        fit_and_score_clients(profiles_df, outputs, settings), inputs, settings
    )
    return outputs.write("client_decisions", verdicts_df).drop(
        "combined_score", *AUDIT_TRAIL_COLUMNS
    )


def corrected_assessment_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the end-to-end assessment with the corrected profile, including verdicts that can escalate a client.

    Each client is returned with its count of rule-triggering transactions and its verdict under
    the default profile. Outputs written under other profiles are never reused.
    """
    inputs = Inputs(spark, input_dir)
    corrected_settings = settings.under(CORRECTED)
    run = assess(inputs, Outputs(spark, output_dir), corrected_settings)
    model_scores_df = run.datasets["client_ml_scores"]
    suspicious_df = run.datasets["suspicious_transactions"]
    verdicts_df = run.table(
        "client_decisions",
        lambda: _build_client_verdicts(model_scores_df, inputs, corrected_settings),
    )
    baseline_df = _build_client_verdicts(
        model_scores_df, inputs, settings.under(DEFAULT)
    )
    score_cols = "risk_score_from_business_rules", "triggered_rules", "ml_risk_score"
    return (
        reports.with_rule_alerts(
            run.datasets["client_risk_report"].select("client_id", *score_cols),
            suspicious_df,
        )
        .join(
            verdicts_df.select("client_id", "combined_score", "final_decision"),
            "client_id",
        )
        .join(
            baseline_df.select(
                "client_id", F.col("final_decision").alias("default_decision")
            ),
            "client_id",
        )
    )


def _decide_cases_and_fit_model(
    inputs: Inputs, settings: Settings
) -> tuple[DataFrame, PanelModel]:
    decided_df = views.apply_decision_panel(inputs.read(REVIEW_CASES), inputs, settings)
    labeled_df = with_later_outcome(decided_df, inputs.read(INVESTIGATIONS))
    return decided_df, PanelModel.fit(
        labeled_df, [vote.agent for vote in settings.panel()]
    )


def reviewer_reliability(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each agent's true positive and false positive rates for detecting misconduct."""
    _, model = _decide_cases_and_fit_model(Inputs(spark, input_dir), settings)
    return model.describe(spark).where("votes_cast > 0")


def reliability_weighted_verdicts(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each case's misconduct probability and resulting verdict from reliability-weighted votes."""
    decided_df, model = _decide_cases_and_fit_model(Inputs(spark, input_dir), settings)
    return model.weigh(decided_df).select(
        "case_id", "final_decision", "misconduct_probability", "weighted_decision"
    )
