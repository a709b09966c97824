"""Topic assignment for an unlabeled corpus by clustering on vocabulary, without Python UDFs."""

from pyspark.ml.clustering import BisectingKMeans
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.rows import get_unused_column_name, text_or_empty
from riskloom.sources.scratch import materialize_with_count

# Shorter words are excluded because most are common to all texts.
_LONG_WORD_PATTERN = r"\p{L}{8,}"
_NUM_FEATURES = 1_024


def with_topics(
    docs: DataFrame, topics: int = 8, max_iter: int = 8, seed: int = 0
) -> DataFrame:
    """Cluster all documents with bisecting k-means on hashed sets of words with at least eight letters.

    Each split is initialized from its cluster's centroid and runs for ``max_iter`` iterations, so a poor
    initial sample cannot merge two well-separated topics. Different languages share few words, so topics
    are mostly monolingual. Documents are materialized with their vectors to avoid tokenizing them twice.

    Returns:
        The documents with a ``topic`` label such as ``topic0``, overwriting any existing column with that
        name. The label is null for texts without a long word, including null and empty texts. Identical
        texts get the same topic, ties go to the first topic, and duplicate rows each contribute to the fit.
    """
    prefixes = "words", "hashed", "vector", "has_words", "cluster"
    words_col, hashed_col, vector_col, has_words_col, cluster_col = (
        get_unused_column_name(docs, prefix) for prefix in prefixes
    )
    tokenized_docs = docs.withColumn(
        words_col, F.regexp_extract_all(text_or_empty(), F.lit(_LONG_WORD_PATTERN), 0)
    )
    hashed_docs = HashingTF(
        numFeatures=_NUM_FEATURES, binary=True, inputCol=words_col, outputCol=hashed_col
    ).transform(tokenized_docs)
    vectors = (
        Normalizer(inputCol=hashed_col, outputCol=vector_col)
        .transform(hashed_docs)
        .withColumn(has_words_col, F.size(words_col) > 0)
    )
    featurized_docs, num_with_words = materialize_with_count(
        vectors.drop(words_col, hashed_col), F.col(has_words_col)
    )
    if num_with_words:
        kmeans = BisectingKMeans(
            featuresCol=vector_col,
            predictionCol=cluster_col,
            k=topics,
            maxIter=max_iter,
            seed=seed,
        )
        featurized_docs = kmeans.fit(
            featurized_docs.where(has_words_col).select(vector_col)
        ).transform(featurized_docs)
    topic = F.when(
        F.col(has_words_col),
        F.concat(F.lit("topic"), cluster_col if num_with_words else F.lit(0)),
    )
    return featurized_docs.withColumn("topic", topic).drop(
        vector_col, has_words_col, cluster_col
    )
