"""Jobs that run each corpus operator on a directory of tables with production parameters.

The directory contains ``documents.parquet`` (doc_id, text, lang, source), ``labels.parquet`` (doc_id, quality,
toxic) and ``benchmark.parquet`` (item_id, text). All jobs except the source audit and the benchmark search
return one row per document. If an operator rewrites the text, the job returns a digest of the result so that
runs can be compared cheaply.
"""

import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.decontamination import decontaminate
from riskloom.llm.divergence import profile_sources
from riskloom.llm.exact_dedup import mark_exact_duplicates
from riskloom.llm.language import fit_language_model
from riskloom.llm.lexical_search import build_index
from riskloom.llm.licenses import scan_licenses
from riskloom.llm.minhash import SimilarityConfig
from riskloom.llm.mixing import NestedTarget, mix_to_targets, word_count
from riskloom.llm.near_dedup import mark_near_duplicates
from riskloom.llm.piece_model import PieceModel
from riskloom.llm.piece_tokenizer import PieceTokenizer
from riskloom.llm.quality import fit_quality_model
from riskloom.llm.rows import collapse_whitespace, text_or_empty
from riskloom.llm.substring_dedup import remove_repeated_windows
from riskloom.llm.suffix_dedup import remove_repeated_strings
from riskloom.llm.topics import with_topics
from riskloom.llm.toxicity import fit_toxicity_model

# The training mix weights sources equally, boosts small languages and topics, and samples 40% of the tokens.
MIX_TARGETS = {"topic": 0.5, "lang": 0.7, "source": 0.0}
MIX_SHARE = 0.4
TOPICS = 8

JUNK, ABUSIVE, SOUND = range(3)

PIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the input directory."""
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def get_reference_sql(name: str) -> str:
    """Return the reference DuckDB SQL for the named job, used to validate its output on small datasets."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def sample_training_mix(docs: DataFrame) -> DataFrame:
    """Sample documents for the standard training mix, inferring topics first if there is no ``topic`` column."""
    if "topic" in map(str.lower, docs.columns):
        return mix_to_targets(docs, MIX_TARGETS, MIX_SHARE)
    nested_targets = MIX_TARGETS | {"topic": NestedTarget("lang", MIX_TARGETS["topic"])}
    docs_with_topics = with_topics(docs.withColumn("n_tokens", word_count()), TOPICS)
    return mix_to_targets(
        docs_with_topics, nested_targets, MIX_SHARE, tokens=F.col("n_tokens")
    )


def _in_fold(n_folds: int, fold: int) -> Column:
    """Check whether a document is in the given holdout fold. Documents with a null id belong to no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def benchmark_contamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matching items."""
    results = decontaminate(
        read_table(spark, input_dir, "documents"),
        read_table(spark, input_dir, "benchmark"),
    )
    return results.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents to measure accuracy."""
    docs = read_table(spark, input_dir, "documents")
    held_out = _in_fold(3, 1)
    predictions = fit_language_model(docs.where(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's toxicity probability and contributing words, holding out 20% of the labels."""
    docs = read_table(spark, input_dir, "documents")
    held_out = _in_fold(5, 0)
    scored = fit_toxicity_model(
        docs, read_table(spark, input_dir, "labels").where(~held_out)
    ).score(docs)
    predicted = F.col("is_toxic").cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted,
        "n_hits",
        "n_quoted",
        "hit_words",
    )


def quality_grades(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each document's expected grade and select those likely to grade above junk.

    The labels map to three grades: 0 for junk, 1 for well-formed but toxic text, and 2 for clean text.
    20% of the labels are held out.
    """
    docs = read_table(spark, input_dir, "documents")
    held_out = _in_fold(5, 0)
    well_formed_grade = F.when(F.col("toxic") == 1, ABUSIVE).when(
        F.col("toxic") == 0, SOUND
    )
    grade = F.when(F.col("quality") == 0, JUNK).when(
        F.col("quality") == 1, well_formed_grade
    )
    ratings = (
        read_table(spark, input_dir, "labels")
        .where(~held_out)
        .select("doc_id", grade.alias("grade"))
    )
    graded = fit_quality_model(docs, ratings).grade(docs, least_grade=ABUSIVE)
    return graded.select(
        "doc_id",
        held_out.alias("held_out"),
        "expected_grade",
        "tail_probability",
        "selected",
    )


def exact_copies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group exact duplicates after whitespace normalization and mark one document per group to keep."""
    docs = read_table(spark, input_dir, "documents")
    marked = mark_exact_duplicates(
        docs.withColumn(
            "text_sha256", F.sha2(collapse_whitespace(text_or_empty()), 256)
        )
    )
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_copies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group near-duplicates at 85% similarity on five-word shingles and mark one document per group to keep."""
    marked = mark_near_duplicates(
        read_table(spark, input_dir, "documents"), SimilarityConfig(percent=85)
    )
    return marked.select("doc_id", "n_shingles", "component_id", "kept")


def repeated_strings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove every 200-byte substring that is duplicated in the corpus and report the removals per document."""
    return remove_repeated_strings(read_table(spark, input_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def license_notices(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the licenses detected in each document, with the position and similarity of each notice."""
    return scan_licenses(read_table(spark, input_dir, "documents")).select(
        "doc_id", "licenses", "license_matches"
    )


def repeated_windows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove all but the first occurrence of each 20-word window and report the removals per document."""
    deduplicated = remove_repeated_windows(read_table(spark, input_dir, "documents"))
    normalized_text = F.trim(collapse_whitespace(F.col("kept_text")))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's sampling probability, selection flag and unmet targets for the training mix."""
    mixed = sample_training_mix(read_table(spark, input_dir, "documents"))
    return mixed.select(
        "doc_id",
        "source",
        "lang",
        "topic",
        "n_tokens",
        "probability",
        "selected",
        "unmet_targets",
    )


def piece_round_trips(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of its token ids and decoded text.

    Args:
        tokenizer_dir: The directory containing the model file. Defaults to the ``TOKENIZER_DIR``
            environment variable.
    """
    tokenizer = PieceTokenizer(
        PieceModel.load(
            f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{PIECE_MODEL_FILE}"
        )
    )
    return tokenizer.decode(
        tokenizer.encode(read_table(spark, input_dir, "documents"))
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2(F.btrim(F.to_json("token_ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def source_divergences(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return pairwise source divergences (``pair``) and the top ten distinctive terms (``term``) per language and source."""
    profiles = profile_sources(read_table(spark, input_dir, "documents"))
    pairs = profiles.divergences().select(
        "lang", "source", F.lit("pair"), "peer", "divergence", "rank"
    )
    terms = profiles.distinctive_terms().select(
        "lang", "source", F.lit("term"), "term", "contribution", "rank"
    )
    return pairs.union(terms).toDF("lang", "source", "part", "item", "value", "rank")


def benchmark_search(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top ten documents per benchmark item, which are the most likely to contain paraphrased leaks."""
    items = read_table(spark, input_dir, "benchmark")
    return build_index(
        read_table(spark, input_dir, "documents"), only_for=items
    ).search(items)
