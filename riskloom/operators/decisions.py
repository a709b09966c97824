"""Case decisions: a panel of four agents votes on each case, and the votes determine the final decision.

Votes are column expressions, so the decision is a projection that needs no shuffle and supports streaming.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.catalog import Rule
from riskloom.functions.dates import from_micros
from riskloom.functions.flags import is_verified, concat_findings
from riskloom.operators.enrichment import exposure_flags, with_rating

APPROVE, REVIEW, ESCALATE, REJECT = DECISIONS = (
    "APPROVE",
    "REVIEW",
    "ESCALATE",
    "REJECT",
)
TALLY_COLUMNS = {decision: f"{decision.lower()}_votes" for decision in DECISIONS}
DECISION_COLUMNS = ("final_decision", "average_confidence", *TALLY_COLUMNS.values())

# Client fields required for a complete case, and metrics that default to 0 if their column is missing.
REQUIRED_FIELDS = ("client_id", "name", "country", "kyc_status", "email")
SCORE_FIELDS = ("ml_risk_score", "risk_score_from_business_rules")
PATTERN_FIELDS = (
    "cross_border_to_high_risk",
    "failed_tx_last_30_days",
    "large_tx_last_7_days",
)


@dataclass(frozen=True)
class Policy:
    """Score scaling, review and escalation settings for the panel.

    Attributes:
        full_rule_score: If set, the rule score that is normalized to 100 to match the model's scale.
        review_missing_scores: Whether a case with a missing score is sent to review rather than approved.
        review_lone_escalation: Whether a single vote to escalate sends the case to review.
        votes_to_escalate: The number of votes required to escalate a case. Any vote to reject takes precedence.
    """

    full_rule_score: float | None = None
    review_missing_scores: bool = False
    review_lone_escalation: bool = False
    votes_to_escalate: int = 2

    @classmethod
    def corrected(cls, client_rules: Sequence[Rule]) -> "Policy":
        """Create a policy with all three safeguards enabled, scaled to the total weight of the given rules."""
        return cls(math.fsum(rule.weight for rule in client_rules), True, True)


DEFAULT_POLICY = Policy()


@dataclass(frozen=True, eq=False)
class Vote:
    """The column expressions that define one agent's vote on a case.

    Attributes:
        decision: One of the four decisions, or null if the agent abstains.
        confidence: A value from 0 to 1, with at most two decimal places.
        evidence: The named input values of the vote, recorded for the audit trail.
    """

    agent: str
    decision: Column
    confidence: Column
    reasoning: Column
    evidence: Mapping[str, Column]


def _count_non_null(values: Sequence[Column]) -> Column:
    return sum(value.isNotNull().cast("int") for value in values)


def completeness_vote() -> Vote:
    """Build the validator vote: review incomplete cases, lowering confidence for each missing field."""
    findings = [
        F.when(F.isnull(name), f"Missing or null: {name}") for name in REQUIRED_FIELDS
    ]
    missing_count = _count_non_null(findings)
    return Vote(
        "validator_1",
        F.when(missing_count > 0, REVIEW).otherwise(APPROVE),
        (len(REQUIRED_FIELDS) - missing_count) / len(REQUIRED_FIELDS),
        concat_findings(findings, "; ", "All required fields present"),
        {"fields_checked": F.lit(", ".join(REQUIRED_FIELDS))},
    )


def combined_score(policy: Policy) -> Column:
    """Return the mean of the model score and the rule score, or null if either is null or NaN."""
    model_score, rule_score = (
        F.nanvl(F.col(name).cast("double"), F.lit(None)) for name in SCORE_FIELDS
    )
    if policy.full_rule_score:
        rescaled = 100 * rule_score / policy.full_rule_score
        rule_score = F.when(rescaled > 100, 100.0).otherwise(rescaled)
    return F.nanvl((model_score + rule_score) / 2, F.lit(None))


def risk_vote(policy: Policy) -> Vote:
    """Build the analyzer vote: escalate if ``combined_score`` exceeds 70, or review if it exceeds 50."""
    score = F.col("combined_score")
    needs_escalation = score > 70
    needs_review = F.coalesce(score > 50, F.lit(policy.review_missing_scores))
    formatted_score = F.replace(
        F.replace(F.format_number(score, 2), F.lit(",")), F.lit("∞"), F.lit("inf")
    )
    return Vote(
        "analyzer_1",
        F.when(needs_escalation, ESCALATE)
        .when(needs_review, REVIEW)
        .otherwise(APPROVE),
        F.when(needs_escalation, 0.95).when(needs_review, 0.8).otherwise(0.85),
        F.concat(
            F.lit("Combined risk score: "), F.coalesce(formatted_score, F.lit("nan"))
        ),
        {name: F.col(name) for name in (*SCORE_FIELDS, "combined_score")},
    )


def compliance_vote() -> Vote:
    """Build the compliance vote: reject clients who are unverified or live in a country rated High."""
    is_restricted = F.col("country_risk_level") == "High"
    is_unverified = ~is_verified()
    findings = [
        F.when(
            is_restricted,
            F.concat(F.lit("Client from restricted country: "), "country"),
        ),
        F.when(
            is_unverified,
            F.concat(
                F.lit("KYC status not verified: "),
                F.coalesce("kyc_status", F.lit("nan")),
            ),
        ),
    ]
    return Vote(
        "compliance_1",
        F.when(is_restricted | is_unverified, REJECT).otherwise(APPROVE),
        F.lit(0.9),
        concat_findings(findings, "; ", "Compliant"),
        {name: F.col(name) for name in ("country", "country_risk_level", "kyc_status")},
    )


def pattern_vote() -> Vote:
    """Build the investigator vote: review on one suspicious pattern, escalate on two or more."""
    high_risk_count, failed_count, large_count = map(F.col, PATTERN_FIELDS)
    findings = [
        F.when(
            high_risk_count > 0,
            "Cross-border transactions to high-risk countries detected",
        ),
        F.when(
            failed_count > 3,
            F.concat(F.lit("Multiple failed transactions: "), failed_count),
        ),
        F.when(
            large_count > 5,
            F.concat(
                F.lit("Unusual pattern: "),
                large_count,
                F.lit(" large transactions in 7 days"),
            ),
        ),
    ]
    anomaly_count = _count_non_null(findings)
    return Vote(
        "investigator_1",
        F.when(anomaly_count >= 2, ESCALATE)
        .when(anomaly_count == 1, REVIEW)
        .otherwise(APPROVE),
        F.lit(0.75),
        concat_findings(findings, "; ", "No suspicious patterns"),
        {name: F.col(name) for name in PATTERN_FIELDS}
        | {"anomalies_count": anomaly_count},
    )


def standard_panel(policy: Policy = DEFAULT_POLICY) -> list[Vote]:
    """Return the four votes in order. The investigator abstains if the analyzer and compliance both approve."""
    risk = risk_vote(policy)
    compliance = compliance_vote()
    patterns = pattern_vote()
    is_flagged = (risk.decision != APPROVE) | (compliance.decision != APPROVE)
    return [
        completeness_vote(),
        risk,
        compliance,
        replace(patterns, decision=F.when(is_flagged, patterns.decision)),
    ]


def _vote_arrays(votes: Sequence[Vote]) -> dict[str, Column]:
    """Build parallel arrays of ``votes`` structs and ``evidence`` maps, excluding abstentions."""

    def to_vote_struct(vote: Vote) -> Column:
        fields = {
            name: getattr(vote, name)
            for name in ("decision", "confidence", "reasoning")
        }
        return F.struct(
            F.lit(vote.agent).alias("agent"),
            *(field.alias(name) for name, field in fields.items()),
        )

    def to_evidence_map(vote: Vote) -> Column:
        values = (value.cast("string") for value in vote.evidence.values())
        return F.map_from_arrays(F.lit(list(vote.evidence)), F.array(*values)).cast(
            "map<string, string>"
        )

    return {
        name: F.array_compact(
            F.array(
                *(F.when(vote.decision.isNotNull(), convert(vote)) for vote in votes)
            )
        )
        for name, convert in (("votes", to_vote_struct), ("evidence", to_evidence_map))
    }


def _tally(votes: Sequence[Vote]) -> dict[str, Column]:
    decisions = [vote.decision for vote in votes]
    counts = {
        name: sum(decision.eqNullSafe(label).cast("int") for decision in decisions)
        for label, name in TALLY_COLUMNS.items()
    }
    # Sum confidences as whole hundredths so a mean such as 0.875 is rounded without floating-point error.
    hundredths = sum(
        F.when(vote.decision.isNotNull(), F.rint(vote.confidence * 100)).otherwise(0)
        for vote in votes
    )
    return counts | {
        "average_confidence": F.rint(
            F.try_divide(hundredths, _count_non_null(decisions))
        )
        / 100
    }


def _final_decision(policy: Policy) -> Column:
    vote_counts = {decision: F.col(name) for decision, name in TALLY_COLUMNS.items()}
    review_count = vote_counts[REVIEW] + (
        vote_counts[ESCALATE] if policy.review_lone_escalation else 0
    )
    return (
        F.when(vote_counts[REJECT] > 0, REJECT)
        .when(vote_counts[ESCALATE] >= policy.votes_to_escalate, ESCALATE)
        .when(review_count > 0, REVIEW)
        .otherwise(APPROVE)
    )


def _with_missing_columns(cases: DataFrame) -> DataFrame:
    defaults = dict.fromkeys(REQUIRED_FIELDS, F.lit(None).cast("string"))
    defaults |= dict.fromkeys(SCORE_FIELDS + PATTERN_FIELDS, F.lit(0))
    return cases.select(
        "*",
        *(
            value.alias(name)
            for name, value in defaults.items()
            if name not in cases.columns
        ),
    )


def decide(
    cases: DataFrame,
    ratings: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    panel: Sequence[Vote] | None = None,
) -> DataFrame:
    """Add ``combined_score``, the ``votes`` with their ``evidence`` and counts, and the ``final_decision``.

    Args:
        panel: The agents' votes. Defaults to :func:`standard_panel`.
    """
    votes_by_column = {
        f"decision_{index}": vote
        for index, vote in enumerate(panel or standard_panel(policy))
    }
    votes = [
        replace(vote, decision=F.col(name)) for name, vote in votes_by_column.items()
    ]
    return (
        with_rating(_with_missing_columns(cases), ratings, "country", "country")
        .withColumn("combined_score", combined_score(policy))
        .withColumns({name: vote.decision for name, vote in votes_by_column.items()})
        .withColumns(_vote_arrays(votes) | _tally(votes))
        .withColumn("final_decision", _final_decision(policy))
        .drop("country_risk_level", "country_aml_score", *votes_by_column)
    )


def with_audit_trail(decisions: DataFrame) -> DataFrame:
    """Add the vote count per decision, each agent's ``reasoning`` and the decision timestamp (UTC)."""
    vote_counts = F.map_from_arrays(
        F.lit(list(TALLY_COLUMNS)), F.array(*TALLY_COLUMNS.values())
    )
    return decisions.withColumns(
        {
            "agent_consensus": F.map_filter(vote_counts, lambda _, count: count > 0),
            "reasoning": F.transform(
                "votes",
                lambda vote: F.concat_ws(": ", vote["agent"], vote["reasoning"]),
            ),
            "decided_at": from_micros(F.unix_micros(F.current_timestamp())),
        }
    )


def single_votes(decisions: DataFrame, *columns: str) -> DataFrame:
    """Explode to one row per vote, numbered from 1, keeping the given case columns."""
    exploded = decisions.select(
        *columns, "evidence", F.posexplode_outer("votes").alias("seat", "vote")
    )
    index = F.col("seat")
    return exploded.select(
        *columns,
        (index + 1).alias("vote_no"),
        "vote.*",
        F.col("evidence")[index].alias("evidence"),
    )


def cases_from_clients(
    scored_profiles: DataFrame, time_limited: bool = False
) -> DataFrame:
    """Add the case fields to client profiles that already have a rule score and a model score."""
    fields = {
        "risk_score_from_business_rules": F.col("total_risk_score"),
        "cross_border_to_high_risk": F.col("high_risk_cross_border_count"),
        "failed_tx_last_30_days": exposure_flags()["failed_tx_last_30_days"],
    }
    if time_limited:
        fields |= {
            "failed_tx_last_30_days": F.col("failed_30"),
            "large_tx_last_7_days": F.col("large_7"),
        }
    return scored_profiles.withColumns(fields)
