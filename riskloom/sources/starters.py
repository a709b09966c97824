"""Starter tables to write to an input folder and customize."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.catalog import SCOPE_PREFIXES, DEFAULT_RULES
from riskloom.sources.schemas import COMPLIANCE_RULES, COUNTRY_RATINGS

# Sample (country, risk level, AML score) rows for trying out the jobs. These are not real assessments.
SAMPLE_RATINGS = (
    ("USA", "Low", 95),
    ("UK", "Low", 92),
    ("Germany", "Low", 94),
    ("Switzerland", "Medium", 80),
    ("Nigeria", "High", 45),
    ("Russia", "High", 50),
    ("China", "Medium", 65),
    ("UAE", "Medium", 75),
    ("Canada", "Low", 93),
    ("Australia", "Low", 91),
)


def sample_country_ratings(spark: SparkSession) -> DataFrame:
    """Return a sample ``country_ratings`` table of ten countries. No job uses it as a fallback."""
    return spark.createDataFrame(SAMPLE_RATINGS, COUNTRY_RATINGS.ddl)


def default_rule_catalog(spark: SparkSession) -> DataFrame:
    """Return the default rules as a ``compliance_rules`` table."""
    rows = [
        (
            rule_id,
            SCOPE_PREFIXES[rule.scope] + rule.label,
            None,
            rule.condition,
            rule.weight,
            rule.active,
        )
        for rule_id, rule in enumerate(DEFAULT_RULES, start=1)
    ]
    return spark.createDataFrame(rows, COMPLIANCE_RULES.ddl)
