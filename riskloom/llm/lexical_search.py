"""Batch BM25 search over a corpus, scored with exact integer arithmetic.

Query evaluation is pipelined over a term-partitioned index (Moffat, Webber, Zobel and Baeza-Yates, "A pipelined
architecture for distributed text query evaluation", 2007). Each term is assigned to one stage. A *bundle* is a
batch of search items (queries) whose sparse score accumulators pass from stage to stage. Each stage cogroups
them with the postings for its terms and adds those terms' scores. Rare terms are processed first to keep the
accumulators sparse during shuffles; the final stage handles the common terms and emits only the top documents.

Posting lists are split by document *shard*, so each group holds one bundle's accumulators for one shard,
regardless of how common a term is. Accumulators are never pruned.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.arrays import sizes_to_offsets, sizes_to_group_ids, concat_ranges
from riskloom.llm.rows import text_bytes
from riskloom.llm.texts import ALPHANUMERIC, WordSpans, chunks
from riskloom.operators.joins import lookup
from riskloom.sources.scratch import materialize, release

# Approximate text size per shard. The document count is capped so shard-local indices fit in 16 bits.
SHARD_BYTES = 8 << 20
_SHARD_DOCS = 1 << 16

# Average number of items per bundle.
BUNDLE_ITEMS = 256

# Maximum document frequency for each stage, as a fraction of the corpus. A final stage handles the remaining terms.
TERM_TIER_THRESHOLDS = (1 / 512, 1 / 64, 1 / 8)

# Postings and accumulators are serialized as packed records with shard-local document indices.
_POSTING_DTYPE = np.dtype([("doc", "<u2"), ("count", "<u4")])
_ACCUMULATOR_DTYPE = np.dtype([("doc", "<u2"), ("score", "<i8")])

_INDEX_SCHEMA = "shard bigint, term binary, docs bigint, postings binary, doc_ids array<bigint>, lengths array<bigint>"
_GROUP_KEYS = ["shard", "bundle"]

_LengthNorm = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class BM25:
    """BM25 parameters, stored as integers so that scores are exact.

    Attributes:
        k1_tenths: Term frequency saturation ``k1``, in tenths. Higher values saturate more slowly.
        b_percent: Length normalization ``b``, in percent. Higher values penalize long documents more.
    """

    k1_tenths: int = 8
    b_percent: int = 90

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1_tenths must not be negative, and b_percent must lie in [0, 100]"
            )

    def damping(self, lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
        """Return each document's length norm, ``k1 * (1 - b + b * length / avg_length)``, in thousandths."""
        # Use Python integers because the product can overflow 64 bits on a large corpus.
        scaled_lengths = (
            self.b_percent * n_docs * lengths.astype(object) // n_terms
        ).astype(np.int64)
        return self.k1_tenths * (100 - self.b_percent + scaled_lengths)


def _pack_records(dtype: np.dtype, *fields: np.ndarray) -> bytes:
    return np.rec.fromarrays(fields, dtype).tobytes()


def _index_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per term and one document metadata row (null term) for each shard that has terms."""
    shard, int_list = TaskContext.get().partitionId() << 32, pa.list_(pa.int64())
    types = {
        "term": pa.binary(),
        "docs": pa.int64(),
        "postings": pa.binary(),
        "doc_ids": int_list,
        "lengths": int_list,
    }

    def build_batch(n_rows: int, **arrays: pa.Array) -> pa.RecordBatch:
        return pa.record_batch(
            {"shard": np.full(n_rows, shard)}
            | {name: pa.nulls(n_rows, types[name]) for name in types}
            | arrays
        )

    for batch_slice in (
        batch.slice(start, _SHARD_DOCS)
        for batch in batches
        for start in range(0, len(batch), _SHARD_DOCS)
    ):
        for texts in chunks(batch_slice["text"], bytes.lower, shard_bytes):
            if not len(words := WordSpans(texts, ALPHANUMERIC)):
                continue
            vocabulary, term_ids, docs, term_freqs = words.postings()
            doc_freqs = np.bincount(term_ids)
            buffers = (sizes_to_offsets(doc_freqs) * _POSTING_DTYPE.itemsize).astype(
                np.int32
            ), _pack_records(_POSTING_DTYPE, docs, term_freqs)
            postings = pa.Array.from_buffers(
                pa.binary(), len(doc_freqs), [None, *map(pa.py_buffer, buffers)]
            )
            yield build_batch(
                len(doc_freqs), term=vocabulary, docs=doc_freqs, postings=postings
            )
            doc_ids = pa.ListArray.from_arrays(
                [0, len(texts)], batch_slice["doc_id"][texts.rows]
            )
            yield build_batch(
                1, doc_ids=doc_ids, lengths=pa.array([words.counts], int_list)
            )
            shard += 1


def extract_item_terms(items: DataFrame) -> DataFrame:
    """Tokenize each item's ``text`` and return the distinct (``item_id``, ``term``) pairs."""

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in chunks(batch["text"], bytes.lower):
                vocabulary, term_ids, item_indices, _ = WordSpans(
                    texts, ALPHANUMERIC
                ).postings()
                yield pa.record_batch(
                    [
                        batch["item_id"][texts.rows].take(item_indices),
                        vocabulary.take(term_ids),
                    ],
                    batch.schema,
                )

    texts = items.select("item_id", text_bytes().alias("text"))
    return (
        texts.mapInArrow(tokenize_batches, texts.schema)
        .toDF("item_id", "term")
        .distinct()
    )


def _accumulate_scores(
    damping: _LengthNorm, carried: pa.Table, owned: pa.Table
) -> Iterator[tuple[object, np.ndarray]]:
    """Yield each item's scores for one shard, adding this stage's terms (``owned``) to prior scores (``carried``)."""
    length_norms = damping(owned["lengths"].drop_null()[0].values.to_numpy())
    owned = owned.filter(owned["weight"].is_valid())
    postings = np.frombuffer(b"".join(owned["postings"].to_pylist()), _POSTING_DTYPE)
    doc_freqs = owned["docs"].to_numpy()
    docs = postings["doc"].astype(np.intp)
    term_freqs = postings["count"].astype(np.int64)
    offsets = sizes_to_offsets(doc_freqs)
    term_scores = owned["weight"].to_numpy()[sizes_to_group_ids(doc_freqs)] * (
        1_000_000_000 * term_freqs // (1_000 * term_freqs + length_norms[docs])
    )
    prior_scores = dict(
        zip(carried["item_id"].to_pylist(), carried["accumulators"].to_pylist())
    )
    terms_by_item = {item_id: [] for item_id in prior_scores}
    for term_id, item_ids in enumerate(owned["item_ids"].to_pylist()):
        for item_id in item_ids:
            terms_by_item.setdefault(item_id, []).append(term_id)
    for item_id, term_ids in terms_by_item.items():
        scores = np.zeros(len(length_norms), np.int64)
        accumulators = np.frombuffer(prior_scores.get(item_id, b""), _ACCUMULATOR_DTYPE)
        scores[accumulators["doc"]] = accumulators["score"]
        posting_indices = concat_ranges(offsets[term_ids], doc_freqs[term_ids])
        np.add.at(scores, docs[posting_indices], term_scores[posting_indices])
        yield item_id, scores


def _emit_partial_scores(
    damping: _LengthNorm, carried: pa.Table, owned: pa.Table
) -> pa.Table:
    """Score an intermediate stage and return each item's nonzero accumulators."""
    item_ids, packed = [], []
    for item_id, scores in _accumulate_scores(damping, carried, owned):
        item_ids.append(item_id)
        packed.append(
            _pack_records(
                _ACCUMULATOR_DTYPE, docs := np.flatnonzero(scores), scores[docs]
            )
        )
    return pa.table(
        {
            "item_id": pa.array(item_ids, carried["item_id"].type),
            "accumulators": pa.array(packed, "binary"),
        }
    )


def _select_top_docs(
    damping: _LengthNorm, top: int, carried: pa.Table, owned: pa.Table
) -> pa.Table:
    """Score the final stage and return each item's top documents within the shard."""
    doc_ids = owned["doc_ids"].drop_null()[0].values
    item_ids = []
    hits = [np.empty((2, 0), np.int64)]
    id_ranks = pc.rank(doc_ids).to_numpy()
    for item_id, scores in _accumulate_scores(damping, carried, owned):
        cutoff_index = max(len(scores) - top, 0)
        docs = np.flatnonzero(
            scores >= max(np.partition(scores, cutoff_index)[cutoff_index], 1)
        )
        docs = docs[np.lexsort((id_ranks[docs], -scores[docs]))[:top]]
        item_ids += [item_id] * len(docs)
        hits.append([docs, scores[docs]])
    docs, scores = np.concatenate(hits, axis=1)
    item_ids = pa.array(item_ids, carried["item_id"].type)
    return pa.table(
        {"item_id": item_ids, "doc_id": doc_ids.take(docs), "score": scores}
    )


def _run_scoring_stage(
    carried: DataFrame,
    owned: DataFrame,
    score_fn: Callable[..., pa.Table],
    columns: str,
) -> DataFrame:
    """Cogroup the accumulators with one stage's postings by shard and bundle, then apply ``score_fn``."""

    def score_group(
        key: tuple[pa.Scalar, ...], carried: pa.Table, owned: pa.Table
    ) -> pa.Table:
        scored = score_fn(carried, owned)
        return pa.table(
            [*(pa.repeat(value, len(scored)) for value in key), *scored.columns],
            [*_GROUP_KEYS, *scored.column_names],
        )

    schema = f"shard bigint, bundle bigint, item_id {carried.schema['item_id'].dataType.simpleString()}, {columns}"
    return (
        carried.groupBy(_GROUP_KEYS)
        .cogroup(owned.groupBy(_GROUP_KEYS))
        .applyInArrow(score_group, schema)
    )


@dataclass(frozen=True)
class SearchIndex:
    """A materialized inverted index.

    Attributes:
        entries: Packed postings per shard and term, plus one document metadata row per shard.
        n_docs: Number of documents with at least one term.
        n_terms: Total number of term occurrences in those documents.
    """

    entries: DataFrame
    n_docs: int
    n_terms: int

    def _routes(self, item_terms: DataFrame, n_bundles: int) -> DataFrame:
        """Return the querying ``item_ids``, IDF ``weight`` and stage (``owner``) for each term and ``bundle``."""
        matched_entries = lookup(
            self.entries,
            materialize(item_terms.select("term").distinct()),
            ["term"],
            "left_semi",
        )
        doc_freq = F.sum("docs")
        idf = F.floor(
            1_000 * F.log((2.0 * self.n_docs + 2) / (2 * doc_freq + 1))
        ).alias("weight")
        stage = sum(
            (doc_freq > threshold * self.n_docs).cast("int")
            for threshold in TERM_TIER_THRESHOLDS
        ).alias("owner")
        bundled = item_terms.groupBy(
            "term", F.pmod(F.xxhash64("item_id"), F.lit(n_bundles)).alias("bundle")
        )
        # Wrap the id in a struct so collect_list does not drop a null id.
        bundled = bundled.agg(
            F.collect_list(F.struct("item_id"))["item_id"].alias("item_ids")
        )
        return materialize(
            bundled.join(
                matched_entries.groupBy("term").agg(idf, stage).where("weight > 0"),
                "term",
            )
        )

    def search(
        self, items: DataFrame, top: int = 10, scoring: BM25 = BM25()
    ) -> DataFrame:
        """Return each item's ``top`` documents as ``item_id``, ``rank`` (1-based), ``doc_id`` and ``score``.

        Scores are BM25 over the item's distinct terms, scaled by 1e9 and without the constant factor
        ``k1 + 1``. Only positive scores are returned, so items and documents with null or empty text never match.
        Ties are broken by ascending ``doc_id``, nulls last. Duplicate documents are ranked separately.

        Args:
            items: Any number of queries with ``item_id`` and ``text``; other columns are ignored. Rows with
                the same id, including null, are treated as one item with the union of their terms.
        """
        if top < 1:
            raise ValueError(f"top must be at least 1, not {top}")
        item_terms = materialize(extract_item_terms(items))
        n_bundles = max(
            1, math.ceil(item_terms.select("item_id").distinct().count() / BUNDLE_ITEMS)
        )
        routes = self._routes(item_terms, n_bundles)
        release(item_terms)
        all_bundles = F.explode(
            F.sequence(F.lit(0), F.lit(n_bundles - 1).cast("bigint"))
        ).alias("bundle")
        shard_metadata = self.entries.where(F.col("term").isNull()).select(
            "shard", all_bundles, "doc_ids", "lengths"
        )

        def get_stage_entries(stage: int) -> DataFrame:
            postings = lookup(
                self.entries, routes.where(F.col("owner") == stage), ["term"], "inner"
            )
            postings = postings.select(
                *_GROUP_KEYS, "docs", "postings", "weight", "item_ids"
            )
            return postings.unionByName(shard_metadata, allowMissingColumns=True)

        damping = partial(scoring.damping, n_docs=self.n_docs, n_terms=self.n_terms)
        null_columns = [
            F.lit(None).cast(dtype) for dtype in ("bigint", "bigint", "binary")
        ]
        partial_scores = (
            items.select(*null_columns, "item_id")
            .toDF(*_GROUP_KEYS, "accumulators", "item_id")
            .where(F.lit(False))
        )
        for stage in range(len(TERM_TIER_THRESHOLDS)):
            stage_entries = get_stage_entries(stage).drop("doc_ids")
            partial_scores = _run_scoring_stage(
                partial_scores,
                stage_entries,
                partial(_emit_partial_scores, damping),
                "accumulators binary",
            )
        final_score_fn = partial(_select_top_docs, damping, top)
        top_per_shard = _run_scoring_stage(
            partial_scores,
            get_stage_entries(len(TERM_TIER_THRESHOLDS)),
            final_score_fn,
            "doc_id bigint, score bigint",
        )
        rank = F.row_number().over(
            Window.partitionBy("item_id").orderBy(
                F.desc("score"), F.asc_nulls_last("doc_id")
            )
        )
        return top_per_shard.select(
            "item_id", rank.alias("rank"), "doc_id", "score"
        ).where(F.col("rank") <= top)


def build_index(
    docs: DataFrame, only_for: DataFrame | None = None, shard_bytes: int = SHARD_BYTES
) -> SearchIndex:
    """Build an inverted index over the full text of each document, without shuffling the text.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Each row is a
    separate document regardless of its id, and only ``doc_id`` and ``text`` are read. Empty input produces
    an index that returns no results.

    Args:
        only_for: The search items, if known in advance. Postings for other terms are not stored, but those
            terms still count toward document lengths, so results for these items are unchanged.
        shard_bytes: Approximate amount of text a task indexes at a time. Does not affect results.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), text_bytes().alias("text"))
    entries = texts.mapInArrow(
        lambda batches: _index_shards(batches, shard_bytes), _INDEX_SCHEMA
    )
    if only_for is not None:
        query_terms = materialize(
            extract_item_terms(only_for)
            .select("term", F.lit(True).alias("is_wanted"))
            .distinct()
        )
        # Each term has one small row per shard, so hot key detection is not worth a second pass over the texts.
        entries = (
            lookup(entries, query_terms, ["term"], hot=[])
            .where("is_wanted OR term IS NULL")
            .drop("is_wanted")
        )
    nonempty_doc_count = F.array_size(F.array_remove("lengths", 0))
    term_count = F.aggregate(
        "lengths", F.lit(0).cast("bigint"), lambda total, length: total + length
    )
    entries = materialize(entries)
    n_docs, n_terms = entries.agg(F.sum(nonempty_doc_count), F.sum(term_count)).first()
    return SearchIndex(entries, n_docs or 0, n_terms or 0)
