"""Build a training mix from raw documents: toxicity filtering, deduplication, decontamination and source balancing.

Each stage takes the previous stage's output and the directory of the other input tables. Its result is
materialized as Parquet on shared storage, so losing an executor never recomputes an earlier stage.

Stages only filter rows. The first four preserve the input schema, require only ``doc_id`` and ``text``,
and pass nulls and texts of any length through unchanged. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm.decontamination import decontaminate
from riskloom.llm.exact_dedup import mark_exact_duplicates
from riskloom.llm.near_dedup import mark_near_duplicates
from riskloom.llm.queries import read_table, sample_training_mix
from riskloom.llm.rows import filter_preserving_columns
from riskloom.llm.toxicity import fit_toxicity_model
from riskloom.sources.scratch import release, short_lived


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score 0.5 or higher on a toxicity model trained on ``labels``.

    Null and empty texts are kept, as are all rows if there are no labels. Duplicate rows get the same outcome.
    """
    model = fit_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return filter_preserving_columns(
        docs, lambda df: model.score(df).where("NOT is_toxic")
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that match up to whitespace, keeping the smallest id. Null text is treated as empty.

    Exactly one row per group is kept, even with duplicate rows or ids; null ids sort last.
    """
    return filter_preserving_columns(
        docs, lambda df: mark_exact_duplicates(df).where("kept")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate clusters of texts linked by at least 80% shingle similarity, keeping the smallest id.

    Exactly one row per cluster is kept, even with duplicate rows or ids; null ids sort last.
    Texts with no words are always kept.
    """
    return filter_preserving_columns(
        docs, lambda df: mark_near_duplicates(df).where("kept")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` n-gram, since the surrounding text may leak the answer.

    Null and empty texts are kept. Rows are evaluated independently, so duplicates get the same outcome
    and no tie-breaking is needed.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    return filter_preserving_columns(
        docs, lambda df: decontaminate(df, benchmark).where("NOT contaminated")
    )


def draw_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mix by ``source``, ``lang`` and ``topic``, deriving ``topic`` if it is missing.

    Adds or overwrites ``n_tokens``, ``probability``, ``selected`` and ``unmet_targets``. Texts with no
    words are never sampled. Duplicate rows each count and are sampled together. A row whose random
    value equals its sampling probability is excluded.
    """
    return sample_training_mix(docs).where("selected")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("mixing", draw_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the training mix."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with short_lived(spark) as persist:
            stage_output = persist(stage(spark, docs, sf_dir))
        release(docs)
        docs = stage_output
    return docs
