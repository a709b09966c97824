"""The choices that one run of a job depends on."""

from dataclasses import dataclass, replace
from datetime import date

from riskloom.catalog import CLIENT, DEFAULT_RULES, TRANSACTION, Rule
from riskloom.operators.decisions import DEFAULT_POLICY, Policy, Vote, standard_panel

PROFILES = DEFAULT, CORRECTED = "default", "corrected"


@dataclass(frozen=True)
class ForestSettings:
    """The shape of an isolation forest; ``contamination`` is the share of rows assumed anomalous."""

    contamination: float
    trees: int = 150
    sample_size: int = 256
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 < self.contamination <= 0.5:
            raise ValueError(
                f"contamination must lie in (0, 0.5], not {self.contamination}"
            )
        if self.trees < 1 or self.sample_size < 2:
            raise ValueError("a forest needs at least one tree and two rows per tree")


@dataclass(frozen=True)
class StreamSettings:
    """How a stream takes in its files.

    Attributes:
        files_per_batch: The most files that one micro-batch reads.
        interval: How often to look for new files, such as ``"1 minute"``. Without it, the stream
            works off the files that are there and then stops.
    """

    files_per_batch: int = 1_000
    interval: str | None = None


@dataclass(frozen=True)
class Settings:
    """Settings shared by the jobs. No score depends on the wall clock, so any run can be repeated.

    Attributes:
        as_of: The day of the extract; ages and recent activity are counted back from it.
        training_cutoff: Models that are saved for later scoring learn from what precedes this day.
        rules: The rule catalog behind every rule score.
        client_forest: The anomaly model for clients.
        transaction_forest: The anomaly model for transactions.
        stream: The pace of the streaming jobs.
        profile: Under ``corrected``, client rules count only the last 7, 30 and 90 days, the transaction
            rules that are off by default are in force, and the panel puts both scores on one scale and
            sends doubts to review. The anomaly models are the same under both profiles.
        extra_reviewers: Your own agents, which vote after the standard four wherever a job reaches verdicts.
        votes_to_escalate: So many votes to escalate make that the verdict, unless any vote rejects.
    """

    as_of: date = date(2025, 6, 30)
    training_cutoff: date = date(2025, 1, 1)
    rules: tuple[Rule, ...] = DEFAULT_RULES
    client_forest: ForestSettings = ForestSettings(contamination=0.2)
    transaction_forest: ForestSettings = ForestSettings(contamination=0.3)
    stream: StreamSettings = StreamSettings()
    profile: str = DEFAULT
    extra_reviewers: tuple[Vote, ...] = ()
    votes_to_escalate: int = DEFAULT_POLICY.votes_to_escalate

    def __post_init__(self) -> None:
        if self.votes_to_escalate < 1:
            raise ValueError(
                f"votes_to_escalate must be at least 1, not {self.votes_to_escalate}"
            )
        if self.profile not in PROFILES:
            raise ValueError(
                f"profile must be one of {', '.join(PROFILES)}, not {self.profile!r}"
            )

    @property
    def is_corrected(self) -> bool:
        """Whether the corrected profile applies."""
        return self.profile == CORRECTED

    @property
    def client_rules(self) -> list[Rule]:
        """The client rules in force."""
        in_force = (rule for rule in self.rules if rule.active and rule.scope == CLIENT)
        return [rule.time_limited() if self.is_corrected else rule for rule in in_force]

    @property
    def transaction_rules(self) -> list[Rule]:
        """The transaction rules in force."""
        return [
            rule
            for rule in self.rules
            if (rule.active or self.is_corrected) and rule.scope == TRANSACTION
        ]

    @property
    def policy(self) -> Policy:
        """How cautious the panel is."""
        by_profile = (
            Policy.corrected(self.client_rules) if self.is_corrected else DEFAULT_POLICY
        )
        return replace(by_profile, votes_to_escalate=self.votes_to_escalate)

    def panel(self) -> list[Vote]:
        """All agents' votes in order. It needs a running session."""
        return [*standard_panel(self.policy), *self.extra_reviewers]

    def under(self, profile: str) -> "Settings":
        """The same settings under another profile."""
        return replace(self, profile=profile)

    def with_all_rules_on(self) -> "Settings":
        """The same settings with every rule of the catalog in force."""
        return replace(
            self, rules=tuple(replace(rule, active=True) for rule in self.rules)
        )


DEFAULTS = Settings()
