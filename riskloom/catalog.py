"""Compliance rule catalog: the ``Rule`` dataclass and the default rules that apply unless overridden."""

import re
from dataclasses import dataclass, replace

import numpy as np

CLIENT = "client"
TRANSACTION = "transaction"

# In a user-supplied catalog, the prefix of a rule's name determines its scope.
SCOPE_PREFIXES = {CLIENT: "CLIENT RULE - ", TRANSACTION: "TRANSACTION RULE - "}

# Library-wide threshold in euros above which an amount counts as large.
LARGE_AMOUNT = 10_000

# Maps the unbounded count columns used by the default client rules to their time-windowed equivalents.
WINDOWED_COUNT_COLUMNS = {
    "failed_transaction_count": "failed_30",
    "large_tx_last_7_days": "large_7",
    "cross_border_count": "cross_border_90",
}


@dataclass(frozen=True)
class Rule:
    """A weighted SQL condition on one enriched client or transaction."""

    scope: str
    label: str
    condition: str
    weight: float
    active: bool = True

    @property
    def explanation(self) -> str:
        """How the rule is written in ``triggered_rules``, such as ``Unverified KYC(0.7)``."""
        return f"{self.label}({np.format_float_positional(self.weight, trim='0')})"

    def time_limited(self) -> "Rule":
        """Return a copy of the rule whose condition uses the time-windowed count columns."""
        windowed_condition = re.sub(
            r"'[^']*'|\w+",
            lambda match: WINDOWED_COUNT_COLUMNS.get(match[0].lower(), match[0]),
            self.condition,
        )
        return replace(self, condition=windowed_condition)


# Default rules with their labels and weights. Explanations list triggered rules in this order.
DEFAULT_RULES = (
    Rule(
        TRANSACTION,
        "High Transaction Amount",
        f"transaction_amount > {LARGE_AMOUNT}",
        0.8,
    ),
    Rule(
        TRANSACTION,
        "High-Risk Country (Origin)",
        "origin_risk_level = 'High'",
        0.9,
        active=False,
    ),
    Rule(
        TRANSACTION,
        "High-Risk Country (Destination)",
        "destination_risk_level = 'High'",
        0.9,
    ),
    Rule(
        CLIENT, "Unverified KYC", "kyc_status IS NULL OR kyc_status <> 'Verified'", 0.7
    ),
    Rule(CLIENT, "Multiple Failed Transactions", "failed_transaction_count > 3", 0.6),
    Rule(CLIENT, "Frequent Large Transactions", "large_tx_last_7_days > 5", 0.7),
    Rule(
        CLIENT,
        "Document Verification Failed",
        "doc_verification_status = 'Failed'",
        0.85,
    ),
    Rule(CLIENT, "Frequent cross-border transactions", "cross_border_count > 5", 0.6),
    Rule(
        CLIENT,
        "Transactions to high-risk countries",
        "high_risk_cross_border_count > 2",
        0.9,
    ),
    Rule(
        TRANSACTION,
        "Cross-Border to High-Risk Country",
        "cross_border_to_high_risk = 1",
        0.9,
    ),
    Rule(
        TRANSACTION,
        "Very large transaction by withdrawal",
        f"transaction_amount > {LARGE_AMOUNT} AND transaction_type = 'Withdrawal'",
        0.9,
        active=False,
    ),
)
