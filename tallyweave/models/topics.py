"""File clustering and topic modeling on ``postings``: materialized rows of ``file_path``, ``word`` and its count ``n``.

Feature hashing (Weinberger et al., 2009) maps each file to a sparse vector with a fixed number of slots (hash
buckets). Model size is therefore independent of corpus, vocabulary and file size, and the vocabulary is never
collected to the driver. Each iteration is one pass over all vectors, and fitting runs until convergence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.models.seeding import fit_kmeans_auto_init
from tallyweave.operators.nearest import nearest
from tallyweave.operators.ordering import top_k
from tallyweave.operators.sizing import (
    limit_split_size,
    estimate_shuffle_tasks,
    repartition_small_scan,
)
from tallyweave.operators.skew import join_by_frequency
from tallyweave.operators.statistics import sum_over_batches
from tallyweave.session import session_settings
from tallyweave.workspace import materialize

SLOTS = 1 << 14

_SPARE_DIRECTIONS = 6

# A block of this many entries stays in the CPU cache while its files' topic mixtures are inferred.
_BLOCK_ENTRIES = 1 << 16

# A vector can have one entry per slot, so a row limit alone would not keep batches small.
_BATCH_BYTES = 2 << 20

# In-memory vectors are several times the size of the stored postings.
_VECTOR_GROWTH = 4

# Convergence thresholds for, respectively, the relative gain in the top singular values, the gain in mean
# log-likelihood, and the change in a file's topic mixture.
_DIRECTION_TOLERANCE = 0.005
_TOPIC_TOLERANCE = 0.002
_MIX_TOLERANCE = 0.005

# Smoothing pseudo-counts that keep every file-topic and topic-word probability nonzero.
_TOPIC_PRIOR = 0.1
_WORD_PRIOR = 0.01


@dataclass(frozen=True)
class _SparseBlock:
    """A sparse files-by-slots matrix with one row of ``slots`` and ``values`` per file, padded with zero values."""

    slots: np.ndarray
    values: np.ndarray

    def per_file(self, by_slot: np.ndarray) -> np.ndarray:
        """Multiply this matrix by a slots-by-k matrix."""
        return _weighted_sums(self.values, by_slot[self.slots])

    def per_slot(self, by_file: np.ndarray, n_slots: int) -> np.ndarray:
        """Multiply the transpose of this matrix by a files-by-k matrix."""
        products = ((self.values * column[:, None]).ravel() for column in by_file.T)
        return np.array(
            [np.bincount(self.slots.ravel(), product, n_slots) for product in products]
        ).T

    def with_unit_rows(self) -> _SparseBlock:
        return replace(
            self,
            values=self.values / np.linalg.norm(self.values, axis=1, keepdims=True),
        )


def _weighted_sums(weights: np.ndarray, entry_vectors: np.ndarray) -> np.ndarray:
    """Return the weighted sum of the length-k entry vectors for each file."""
    return (weights[:, None, :] @ entry_vectors)[:, 0]


def _blocks(
    slots: pa.ListArray, values: pa.ListArray
) -> Iterator[tuple[np.ndarray, _SparseBlock]]:
    """Bucket non-empty vectors by length into small blocks, yielding each block's row indices and the block."""
    lengths = np.asarray(slots.value_lengths())
    starts = np.cumsum(lengths) - lengths
    remaining = np.argsort(-lengths, kind="stable")
    flat_slots = np.asarray(slots.flatten())
    flat_values = np.asarray(values.flatten())
    while len(remaining):
        offsets = np.arange(lengths[remaining[0]])
        row_indices, remaining = np.split(
            remaining, [max(1, _BLOCK_ENTRIES // len(offsets))]
        )
        mask = offsets < lengths[row_indices, None]
        entry_indices = starts[row_indices, None] + offsets * mask
        yield row_indices, _SparseBlock(
            flat_slots[entry_indices].astype(np.intp), flat_values[entry_indices] * mask
        )


@contextmanager
def _use_small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit the input split size and Arrow batch size for jobs run within this context."""
    with limit_split_size(spark), session_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": _BATCH_BYTES}
    ):
        yield


def _sum_by_file(parts: DataFrame, n_slots: int) -> DataFrame:
    """Sum the entries or partial vectors of each file within a batch. Input sorted by file yields one row per file."""
    path_type = parts.schema["file_path"].dataType.simpleString()
    schema = f"file_path {path_type}, n_words bigint, slots array<int>, counts array<double>, damped array<double>"

    def aggregate(
        paths: pa.Array, n_words: pa.Array, slots: pa.ListArray, *values: pa.ListArray
    ) -> list[pa.Array]:
        files = paths.dictionary_encode(null_encoding="encode")
        file_ids = np.asarray(files.indices, dtype=np.int64)
        keys = np.repeat(file_ids, slots.value_lengths()) * n_slots + np.asarray(
            slots.flatten()
        )
        keys, inverse = np.unique(keys, return_inverse=True)
        offsets = np.searchsorted(keys, np.arange(len(files.dictionary) + 1) * n_slots)
        flat_columns = (keys % n_slots).astype(np.int32), *(
            np.bincount(inverse, column.flatten()) for column in values
        )
        list_columns = (
            pa.ListArray.from_arrays(offsets, column) for column in flat_columns
        )
        return [
            files.dictionary,
            pa.array(np.bincount(file_ids, n_words).astype(np.int64)),
            *list_columns,
        ]

    def to_list_array(column: pa.Array) -> pa.ListArray:
        if pa.types.is_list(column.type):
            return column.cast(pa.list_(column.type.value_type))
        return pa.ListArray.from_arrays(np.arange(len(column) + 1), column)

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        carryover = None
        for batch in filter(len, batches):
            columns = [*batch.columns[:2], *map(to_list_array, batch.columns[2:])]
            if carryover is not None:
                columns = map(pa.concat_arrays, zip(carryover.columns, columns))
            aggregated = pa.record_batch(aggregate(*columns), names=batch.schema.names)
            # Carry the last file over, since its rows may continue in the next batch.
            carryover = aggregated.take([len(aggregated) - 1])
            yield aggregated.slice(0, len(aggregated) - 1)
        if carryover is not None:
            yield carryover

    return parts.mapInArrow(aggregate_batches, schema)


class _FileVectors:
    """Hashed TF-IDF vectors: each file's ``slots``, with weighted raw (``counts``) and log-scaled (``damped``) counts.

    The IDF weight is adjusted to be low both for words in nearly all files, which are uninformative, and for words
    in only a few, which are mostly noise. Weights are never zero.
    """

    def __init__(self, postings: DataFrame, n_slots: int):
        self.n_slots = n_slots
        n_files = postings.select("file_path").distinct().count()
        doc_freq = F.count("*")
        weight = (F.log((n_files + 1) / doc_freq) * doc_freq / (doc_freq + 3)).alias(
            "weight"
        )
        word_stats = postings.groupBy("word").agg(
            weight, F.sum("n").alias("n_word"), doc_freq.alias("n_files")
        )
        self.words = materialize(
            word_stats.withColumn(
                "slot", F.pmod(F.xxhash64("word"), F.lit(n_slots)).cast("int")
            )
        )

        vector_exprs = (
            "slot AS slots",
            "n * weight AS counts",
            "(1 + ln(n)) * weight AS damped",
        )
        weighted = join_by_frequency(
            postings.select("file_path", "word", "n"), self.words, "word", "n_files"
        )
        partial_vectors = _sum_by_file(
            weighted.selectExpr("file_path", "bigint(n) AS n_words", *vector_exprs),
            n_slots,
        )
        by_file = partial_vectors.repartition(
            estimate_shuffle_tasks(postings, _VECTOR_GROWTH), "file_path"
        )
        self.table = repartition_small_scan(
            materialize(
                _sum_by_file(by_file.sortWithinPartitions("file_path"), n_slots)
            )
        )

    def sum(
        self,
        values: str,
        statistic: Callable[[_SparseBlock], np.ndarray],
        shape: tuple[int, int],
    ) -> np.ndarray:
        """Sum ``statistic`` over all files, using the column named by ``values`` as the vector values."""

        def sum_batch(batch: pa.RecordBatch) -> np.ndarray:
            return sum(statistic(block) for _, block in _blocks(*batch.columns))

        return sum_over_batches(self.table.select("slots", values), sum_batch, shape)


def _map_sparse_vectors(
    func: Callable[[_SparseBlock], np.ndarray],
    slots: Column | str,
    values: Column | str,
) -> Column:
    """Apply ``func`` to blocks of sparse vectors and return each vector's result row as an array column."""

    @F.arrow_udf("array<double>")
    def transform_batch(slots: pa.Array, values: pa.Array) -> pa.Array:
        row_indices, block_results = zip(
            *((indices, func(block)) for indices, block in _blocks(slots, values))
        )
        result = np.vstack(block_results)[np.argsort(np.concatenate(row_indices))]
        return pa.ListArray.from_arrays(
            np.arange(len(result) + 1) * result.shape[1], result.ravel()
        )

    return transform_batch(slots, values)


def _fit_clusters(
    vectors: _FileVectors, k: int, seed: int
) -> Callable[[_SparseBlock], np.ndarray]:
    """Fit k-means and return a function that assigns a cluster to each file in a block of ``damped`` counts.

    Raw word vectors are all nearly equidistant, so files are first projected onto the top ``k`` singular vectors of
    their matrix, found by power iteration, and k-means runs on the projections.
    """
    basis = np.linalg.qr(
        np.random.default_rng(seed).normal(
            size=(vectors.n_slots, k + _SPARE_DIRECTIONS)
        )
    )[0]

    def multiply_by_gram(block: _SparseBlock) -> np.ndarray:
        normalized = block.with_unit_rows()
        return normalized.per_slot(normalized.per_file(basis), len(basis))

    prev_sum, top_k_sum = -1.0, 0.0
    while top_k_sum - prev_sum > _DIRECTION_TOLERANCE * top_k_sum:
        basis, singular_values, _ = np.linalg.svd(
            vectors.sum("damped", multiply_by_gram, basis.shape), full_matrices=False
        )
        prev_sum = top_k_sum
        top_k_sum = singular_values[:k].sum()

    def project(block: _SparseBlock) -> np.ndarray:
        projected = block.with_unit_rows().per_file(basis[:, :k])
        return projected / np.maximum(
            np.linalg.norm(projected, axis=1, keepdims=True), 1e-12
        )

    points = vectors.table.select(
        _map_sparse_vectors(project, "slots", "damped").alias("point")
    )
    centers = fit_kmeans_auto_init(points, k, "point", seed, tolerance=0.01).centers
    return lambda block: nearest(project(block), centers)[0]


def cluster_files(
    postings: DataFrame, k: int, n_slots: int = SLOTS, seed: int = 0
) -> DataFrame:
    """Cluster files by word counts alone, returning each file's ``n_words`` and ``cluster`` (0 to ``k - 1``)."""
    with _use_small_batches(postings.sparkSession):
        vectors = _FileVectors(postings, n_slots)
        cluster = F.lit(0)
        if not postings.isEmpty():
            assign = _fit_clusters(vectors, k, seed)
            cluster = _map_sparse_vectors(
                lambda block: assign(block)[:, None].astype(float), "slots", "damped"
            )[0]
        return materialize(
            vectors.table.select(
                "file_path", "n_words", cluster.cast("int").alias("cluster")
            )
        )


def fit_topic_model(
    postings: DataFrame,
    k: int,
    words_per_topic: int = 10,
    n_slots: int = SLOTS,
    seed: int = 0,
) -> DataFrame:
    """Return one row per file and ``topic``, with the topic's ``share`` of the file and its ``top_words``.

    Fits probabilistic latent semantic analysis (Hofmann, 1999) to the weighted counts by expectation-maximization.
    Each topic is initialized from a cluster of files, so the fit converges in a few passes and is reproducible.
    """

    def infer_mixtures(block: _SparseBlock) -> np.ndarray:
        return _infer_topic_mixtures(block.values, topics.take(block.slots, axis=0))

    with _use_small_batches(postings.sparkSession):
        vectors = _FileVectors(postings, n_slots)
        topics = (
            np.ones((n_slots, k))
            if postings.isEmpty()
            else _fit_topics(vectors, k, seed)
        )
        top_words = _get_top_words(vectors.words, topics, words_per_topic)
        mixtures = materialize(
            vectors.table.select(
                "file_path",
                _map_sparse_vectors(infer_mixtures, "slots", "counts").alias("shares"),
            )
        )
    file_topics = mixtures.select(
        "file_path", F.posexplode("shares").alias("topic", "share")
    )
    return file_topics.withColumn("top_words", F.lit(top_words)[F.col("topic")])


def _get_top_words(words: DataFrame, topics: np.ndarray, n: int) -> list[str]:
    """Return each topic's top ``n`` words, ranked by weighted count in excess of a uniform split across topics."""
    excess = topics / topics.sum(axis=1, keepdims=True) - 1 / topics.shape[1]
    scores = _map_sparse_vectors(
        lambda block: block.per_file(excess),
        F.array("slot"),
        F.expr("array(n_word * weight)"),
    )
    scored = words.select("word", F.posexplode(scores).alias("topic", "merit"))
    top_rows = sorted(
        top_k(scored, [F.desc("merit"), "word"], n, ["topic"])
        .select("rank", "topic", "word")
        .collect()
    )
    return [
        " ".join(row.word for row in top_rows if row.topic == topic)
        for topic in range(topics.shape[1])
    ]


def _fit_topics(vectors: _FileVectors, k: int, seed: int) -> np.ndarray:
    """Fit topics by EM and return a slots-by-``k`` matrix with one topic distribution per column."""
    n_slots = vectors.n_slots
    assign = _fit_clusters(vectors, k, seed)

    def run_e_step(block: _SparseBlock) -> np.ndarray:
        """Return each slot's expected count per topic, with its log-likelihood as the last column."""
        topic_probs = topics.take(block.slots, axis=0)
        mixtures = _infer_topic_mixtures(block.values, topic_probs)
        slot_probs = _compute_slot_probabilities(mixtures, topic_probs)
        expected_counts = topics * replace(
            block, values=block.values / slot_probs
        ).per_slot(mixtures, n_slots)
        log_terms = block.values * np.log(slot_probs)
        return np.column_stack(
            [
                expected_counts,
                np.bincount(block.slots.ravel(), log_terms.ravel(), n_slots),
            ]
        )

    counts = vectors.sum(
        "damped",
        lambda block: block.per_slot(np.eye(k)[assign(block)], n_slots),
        (n_slots, k),
    )
    gain, log_likelihood = np.inf, -np.inf
    while True:
        topics = (counts + _WORD_PRIOR) / (counts + _WORD_PRIOR).sum(axis=0)
        if not gain > _TOPIC_TOLERANCE:
            return topics
        counts, log_terms = np.hsplit(
            vectors.sum("counts", run_e_step, (n_slots, k + 1)), [k]
        )
        gain = log_terms.sum() / counts.sum() - log_likelihood
        log_likelihood = log_terms.sum() / counts.sum()


def _compute_slot_probabilities(
    mixtures: np.ndarray, topic_probs: np.ndarray
) -> np.ndarray:
    """Return the probability of each entry's slot, marginalizing ``topic_probs`` over its file's topic mixture."""
    return (topic_probs @ mixtures[:, :, None])[:, :, 0]


def _infer_topic_mixtures(counts: np.ndarray, topic_probs: np.ndarray) -> np.ndarray:
    """Infer each file's topic mixture with the topics held fixed. Each file stops updating once it has converged."""
    n_files, _, k = topic_probs.shape
    mixtures = np.full((n_files, k), 1 / k)
    file_ids = np.arange(n_files)
    active = np.ones(n_files, bool)
    while len(file_ids):
        previous = mixtures[file_ids]
        weights = (
            previous
            * _weighted_sums(
                counts / _compute_slot_probabilities(previous, topic_probs), topic_probs
            )
            + _TOPIC_PRIOR
        )
        updated = weights / weights.sum(axis=1, keepdims=True)
        mixtures[file_ids[active]] = updated[active]
        active &= np.abs(updated - previous).max(axis=1) > _MIX_TOLERANCE
        # Dropping converged files copies the remaining ones, so it only pays off once at least half have converged.
        if 2 * active.sum() <= len(file_ids):
            file_ids = file_ids[active]
            counts = counts[active]
            topic_probs = topic_probs[active]
            active = active[active]
    return mixtures
