"""Estimate each panel agent's reliability from all cases, including those never investigated.

Each case has a binary misconduct outcome. Given that outcome, agents are assumed to object independently,
each with its own detection rate and false alarm rate (Dawid and Skene, "Maximum likelihood
estimation of observer error-rates using the EM algorithm", 1979). An unknown outcome is treated as a
latent class and inferred from agreement between agents. Known outcomes anchor the two classes, which
matters when the agents use such different signals that agreement alone is uninformative.

Spark counts the cases per outcome and vote pattern. A panel of ``k`` agents has at most ``3**(k + 1)``
combinations (243 for the standard panel), and the model is fitted on these counts only.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.decisions import APPROVE, ESCALATE, REJECT, REVIEW
from riskloom.sources.scratch import create_parameter_table

_UNKNOWN = -1


def objects(agent: str) -> Column:
    """Return whether the agent's entry in ``votes`` is anything but an approval, or null if it abstained."""
    return (
        F.get(F.filter("votes", lambda vote: vote["agent"] == agent), 0)["decision"]
        != APPROVE
    )


@dataclass(frozen=True)
class PanelModel:
    """The estimated misconduct base rate, and each agent's vote counts, detection rate and false alarm rate."""

    agents: tuple[str, ...]
    base_rate: float
    votes_cast: np.ndarray
    objections: np.ndarray
    detection_rates: np.ndarray
    false_alarm_rates: np.ndarray

    @classmethod
    def fit(
        cls, decisions: DataFrame, agents: Sequence[str], tolerance: float = 1e-12
    ) -> "PanelModel":
        """Fit the model to all cases' ``votes`` by expectation-maximization. ``confirmed`` may be null in any or all rows.

        Laplace (add-one) smoothing keeps every rate strictly between 0 and 1.
        """
        group_keys = (
            F.coalesce(column.cast("int"), F.lit(_UNKNOWN))
            for column in (F.col("confirmed"), *map(objects, agents))
        )
        pattern_counts = np.array(
            sorted(decisions.groupBy(*group_keys).count().collect()), int
        ).reshape(-1, len(agents) + 2)
        outcomes = pattern_counts[:, 0]
        patterns = pattern_counts[:, 1:-1]
        case_counts = pattern_counts[:, -1]
        is_objection = patterns == 1
        is_approval = patterns == 0
        has_voted = patterns != _UNKNOWN
        log_label_mask = np.where([outcomes == 0, outcomes == 1], -np.inf, 0)
        misconduct_probs = np.where(
            outcomes == _UNKNOWN,
            is_objection.sum(axis=1) / np.maximum(has_voted.sum(axis=1), 1),
            outcomes,
        )
        best_log_posterior = -np.inf
        while True:
            weights = case_counts * np.array([misconduct_probs, 1 - misconduct_probs])
            class_priors = (weights.sum(axis=1, keepdims=True) + 1) / (
                case_counts.sum() + 2
            )
            rates = (weights @ is_objection + 1) / (weights @ has_voted + 2)
            log_joint = (
                np.log(class_priors)
                + np.log(rates) @ is_objection.T
                + np.log1p(-rates) @ is_approval.T
                + log_label_mask
            )
            log_evidence = np.logaddexp(*log_joint)
            log_posterior = (
                case_counts @ log_evidence
                + np.log(class_priors).sum()
                + np.log(rates * (1 - rates)).sum()
            )
            if log_posterior <= best_log_posterior + tolerance * case_counts.sum():
                return cls(
                    tuple(agents),
                    float(class_priors[0, 0]),
                    case_counts @ has_voted,
                    case_counts @ is_objection,
                    *rates,
                )
            misconduct_probs = np.exp(log_joint[0] - log_evidence)
            best_log_posterior = log_posterior

    @property
    def _weights(self) -> np.ndarray:
        """The contribution of each agent's objection and approval to a case's log-odds of misconduct."""
        tpr = self.detection_rates
        fpr = self.false_alarm_rates
        return np.log([tpr / fpr, (1 - tpr) / (1 - fpr)])

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return one row per agent with its vote counts, rates, and objection and approval weights."""
        counts = {"votes_cast": self.votes_cast, "objections": self.objections}
        metrics = {
            "detection_rate": self.detection_rates,
            "false_alarm_rate": self.false_alarm_rates,
        }
        metrics |= dict(zip(("objection_weight", "approval_weight"), self._weights))
        schema_fields = [
            "agent string",
            *(f"{name} bigint" for name in counts),
            *(f"{name} double" for name in metrics),
        ]
        return create_parameter_table(
            spark, {"agent": self.agents, **counts, **metrics}, ", ".join(schema_fields)
        )

    def weigh(self, decisions: DataFrame) -> DataFrame:
        """Add ``misconduct_probability``, computed from each case's votes alone, and ``weighted_decision``.

        Rejections and escalations are unchanged. The remaining cases go to review if their probability
        exceeds the mean over those cases, and are approved otherwise.
        """
        log_odds = F.lit(float(np.log(self.base_rate / (1 - self.base_rate))))
        for agent, objection_weight, approval_weight in zip(
            self.agents, *self._weights.tolist()
        ):
            log_odds += (
                F.when(objects(agent), objection_weight)
                .when(~objects(agent), approval_weight)
                .otherwise(0.0)
            )
        scored_df = decisions.withColumn(
            "misconduct_probability", 1 / (1 + F.exp(-log_odds))
        )
        decision = F.col("final_decision")
        probability = F.col("misconduct_probability").cast("decimal(13, 12)")
        is_binding = decision.isin(REJECT, ESCALATE)
        (mean_probability,) = (
            scored_df.where(~is_binding).agg(F.avg(probability)).first()
        )
        weighted_decision = (
            F.when(is_binding, decision)
            .when(probability > F.lit(mean_probability), REVIEW)
            .otherwise(APPROVE)
        )
        return scored_df.withColumn("weighted_decision", weighted_decision)
