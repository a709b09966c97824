"""Rule catalog validation and projection-only row scoring."""

import logging
import math
import operator
import re
from collections.abc import Mapping, Sequence
from contextlib import suppress
from functools import reduce
from itertools import batched

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegralType, NullType

from riskloom.catalog import CLIENT, SCOPE_PREFIXES, TRANSACTION, Rule
from riskloom.operators.joins import lookup
from riskloom.operators.projection import with_pushdown_barrier
from riskloom.session import bind_to_session, with_session_options
from riskloom.sources.scratch import materialize, create_parameter_table

log = logging.getLogger(__name__)

NO_RULE = "None"
SCORE_COLUMNS = {CLIENT: "total_risk_score", TRANSACTION: "transaction_risk_score"}

# Rules are inlined into the query plan, whose cost grows superlinearly with the rule count.
# Score the catalog in batches of this size, accumulating the score across batches.
_RULES_PER_PLAN = 250

# With ANSI mode off, division by zero or an invalid cast yields null instead of failing the job.
_ANSI_DISABLED_CONF = {"spark.sql.ansi.enabled": "false"}

# Allowlist of operators and literal keywords that a condition may use in addition to column names.
# Excluding SELECT and function calls prevents a catalog from executing code or reading other data.
_OPERATORS = frozenset(
    "and or not in is between like escape distinct from div case when then else end".split()
)
_UNITS = "year month week day hour minute second millisecond microsecond".split()
_LITERAL_WORDS = frozenset(
    [
        "null",
        "unknown",
        "true",
        "false",
        "date",
        "timestamp",
        "timestamp_ntz",
        "timestamp_ltz",
        "interval",
        "to",
    ]
    + [unit + suffix for unit in _UNITS for suffix in ("", "s")]
)
_TOKENS = re.compile(
    r"""(?P<text>'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")
      | (?P<number>(?:\d+\.?\d*|\.\d+)(?:e[+-]?\d+)?(?:bd|[lsydf])?(?!\w))
      | `?(?P<word>\w+)`?(?P<call>\s*\()?
      | (?P<comment>--|/\*)
      | (?P<division>/)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)


def referenced_columns(condition: str) -> set[str]:
    """Return the identifiers in a condition that must resolve to columns.

    Function calls and comment markers are included with their punctuation, so they never match a column.
    """
    identifiers = set()
    for token in _TOKENS.finditer(condition.lower()):
        if token["comment"] or token["call"] and token["word"] not in _OPERATORS:
            identifiers.add(token[0])
        elif token["word"] and token["word"] not in _OPERATORS | _LITERAL_WORDS:
            identifiers.add(token["word"])
    return identifiers


def _unknown_identifiers(condition: str, columns: Sequence[str]) -> list[str]:
    return sorted(referenced_columns(condition) - {name.lower() for name in columns})


def _validate_condition(condition: str | None, df: DataFrame) -> str | None:
    """Return an error message, or None if the condition is a valid row-level predicate on ``df``. Reads no data."""
    if condition is None:
        return "it has no condition"
    if missing := _unknown_identifiers(condition, df.columns):
        return f"there is no column {', '.join(missing)}"
    try:
        # Parse both forms: the bare one rejects unbalanced parentheses, the wrapped one a trailing alias.
        result_type = (
            df.select(F.expr(f"({condition})"), F.expr(condition)).schema[0].dataType
        )
    except AnalysisException as error:
        return f"its condition is not valid SQL ({error.getCondition()})"
    return (
        None
        if isinstance(result_type, (BooleanType, NullType))
        else "its condition is not true or false"
    )


def has_required_columns(rules: Sequence[Rule], df: DataFrame) -> bool:
    """Return whether ``df`` has every column referenced by the rules."""
    columns = df.columns
    return not any(_unknown_identifiers(rule.condition, columns) for rule in rules)


def check_catalog(
    catalog: DataFrame, dfs_by_scope: Mapping[str, DataFrame]
) -> DataFrame:
    """Add ``scope``, ``label`` and ``state`` to a catalog table, logging a warning for each invalid condition.

    Args:
        dfs_by_scope: Maps each scope to validate to a DataFrame with the columns its rules may reference.
            Rules in other scopes are excluded from the result.
    """
    name = F.col("rule_name")
    scopes = [
        F.when(name.startswith(prefix), scope)
        for scope, prefix in SCOPE_PREFIXES.items()
    ]
    labels = [
        F.when(name.startswith(prefix), F.substr(name, F.lit(len(prefix) + 1)))
        for prefix in SCOPE_PREFIXES.values()
    ]
    scoped = catalog.withColumns(
        {"scope": F.coalesce(*scopes), "label": F.coalesce(*labels, name)}
    )
    exclusion_reason = (
        F.when(F.col("scope").isNull(), "no_scope")
        .when(~F.col("active").eqNullSafe(True), "inactive")
        .when(
            F.col("risk_weight").isNull() | ~(F.abs("risk_weight") < math.inf),
            "no_weight",
        )
    )
    scoped = scoped.where(F.col("scope").isNull() | F.col("scope").isin(*dfs_by_scope))
    non_ansi_dfs = {
        scope: with_session_options(df, _ANSI_DISABLED_CONF)
        for scope, df in dfs_by_scope.items()
    }
    invalid_ids = set()
    for rule in scoped.where(exclusion_reason.isNull()).toLocalIterator():
        if error := _validate_condition(rule.rule_condition, non_ansi_dfs[rule.scope]):
            log.warning("Skipping rule %s (%s): %s", rule.rule_id, rule.label, error)
            invalid_ids.add(rule.rule_id)
    invalid_rules = create_parameter_table(
        catalog.sparkSession, {"rule_id": list(invalid_ids)}, "rule_id bigint"
    )
    validated = lookup(
        scoped, invalid_rules.withColumn("state", F.lit("bad_condition")), ["rule_id"]
    )
    return validated.withColumn(
        "state", F.coalesce(exclusion_reason, "state", F.lit("usable"))
    )


def usable_rules(
    catalog: DataFrame, dfs_by_scope: Mapping[str, DataFrame]
) -> tuple[Rule, ...]:
    """Return the rules that :func:`check_catalog` marks as usable, ordered by rule ID."""
    usable = (
        check_catalog(catalog, dfs_by_scope).where(F.col("state") == "usable").collect()
    )
    sorted_rules = sorted(usable, key=lambda rule: rule.rule_id)
    return tuple(
        Rule(rule.scope, rule.label, rule.rule_condition, rule.risk_weight)
        for rule in sorted_rules
    )


def _without_overflow(condition: str, df: DataFrame) -> str:
    """Rewrite a condition to cast integers to decimals, so overflow yields null instead of wrapping around.

    Integers are left uncast only where decimals are not allowed, such as when adding days to a date.
    Dividends are promoted to double, as in ``/`` between integers, because decimal division would round.
    """
    if not re.search(r"[-+*]", _TOKENS.sub("", condition)):
        return condition
    integer_cols = {
        field.name.lower()
        for field in df.schema
        if isinstance(field.dataType, IntegralType)
    }

    def widen_token(token: re.Match, cast_literals: bool) -> str:
        if token["division"]:
            return " * 1D /"
        is_integer = (
            (token["word"] or "").lower() in integer_cols
            or cast_literals
            and token[0].isdigit()
        )
        return (
            f" CAST({token[0]} AS DECIMAL({max(19, len(token['number'] or ''))})) "
            if is_integer
            else token[0]
        )

    for cast_literals in (True, False):
        rewritten = _TOKENS.sub(
            lambda token: widen_token(token, cast_literals), condition
        )
        with suppress(AnalysisException):
            df.select(F.expr(rewritten))
            return rewritten
    return condition


def _evaluate_rule(rule: Rule, df: DataFrame) -> Column:
    """Return the rule's predicate. If it references a missing column, log a warning and return a false literal."""
    if missing := _unknown_identifiers(rule.condition, df.columns):
        log.warning(
            "Skipping rule %s: there is no column %s", rule.label, ", ".join(missing)
        )
        return F.lit(False)
    return F.expr(f"({_without_overflow(rule.condition, df)}) IS TRUE")


def with_hits(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``hits``, an array with one element per rule: 1 if its condition is true, 0 if false or null."""
    non_ansi_df = with_session_options(df, _ANSI_DISABLED_CONF)
    hits = F.array(*(_evaluate_rule(rule, non_ansi_df) for rule in rules)).cast(
        "array<int>"
    )
    return bind_to_session(non_ansi_df.withColumn("hits", hits), df.sparkSession)


def _chunked_sum(terms: list[Column]) -> Column:
    """Sum terms from left to right in chunks to limit expression tree depth."""
    while len(terms) > 1:
        terms = [
            reduce(operator.add, terms[start : start + 32])
            for start in range(0, len(terms), 32)
        ]
    return terms[0] if terms else F.lit(0.0)


def score(df: DataFrame, rules: Sequence[Rule], score_col: str) -> DataFrame:
    """Add the total weight of triggered rules as ``score_col``, plus ``rule_count`` and ``triggered_rules``."""
    scored = non_ansi_df = with_session_options(df, _ANSI_DISABLED_CONF)
    weights, counts, explanations = [], [], []
    triggered_or_null = F.when(F.col("triggered_rules") != "", F.col("triggered_rules"))
    for batch_index, rule_batch in enumerate(
        list(batched(rules, _RULES_PER_PLAN)) or [()]
    ):
        if batch_index:
            accumulated_cols = score_col, "rule_count", "triggered_rules"
            scored = (
                with_pushdown_barrier(scored, *accumulated_cols)
                if scored.isStreaming
                else materialize(scored)
            )
            weights = [F.col(score_col)]
            counts = [F.col("rule_count")]
            explanations = [triggered_or_null]
        for rule in rule_batch:
            is_triggered = _evaluate_rule(rule, non_ansi_df)
            weights.append(F.when(is_triggered, float(rule.weight)).otherwise(0.0))
            counts.append(is_triggered.cast("int"))
            explanations.append(F.when(is_triggered, rule.explanation))
        scored = scored.withColumns(
            {
                score_col: _chunked_sum(weights),
                "rule_count": _chunked_sum(counts).cast("int"),
                "triggered_rules": F.concat_ws(", ", *explanations),
            }
        )
    return bind_to_session(
        scored.withColumn("triggered_rules", triggered_or_null.otherwise(NO_RULE)),
        df.sparkSession,
    )


def score_clients(profiles: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``total_risk_score`` and its explanation to client profiles."""
    return score(profiles, rules, SCORE_COLUMNS[CLIENT])


def score_transactions(transactions: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``transaction_risk_score`` and its explanation to rated or enriched transactions."""
    return score(transactions, rules, SCORE_COLUMNS[TRANSACTION])


def client_summary(profiles: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Score each client against the rules and select the published columns."""
    return score_clients(profiles, rules).select(
        "client_id",
        "name",
        "country",
        "kyc_status",
        "total_risk_score",
        "triggered_rules",
    )


def transaction_summary(transactions: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Score each transaction row against the rules and select the published columns."""
    return score_transactions(transactions, rules).select(
        "transaction_id",
        "client_id",
        "transaction_amount",
        "origin_country",
        "destination_country",
        "transaction_date",
        "transaction_risk_score",
        "triggered_rules",
    )
