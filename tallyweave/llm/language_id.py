"""Word-level and document-level language identification with a conditional random field.

A word's features are its prefixes, suffixes, character n-grams and membership in each language's lexicon.
Learned transitions link neighbouring words, so a word shared by several languages is labelled from its context,
while real code-switching is still detected.

Words are scored in chunks whose size shrinks as the number of languages grows. A task therefore needs 1 MB per
language for the model, at most 200 MB per chunk, and at most 12 bytes per byte of prose in its longest text.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.llm.batches import (
    WordBatch,
    annotate,
    lengths_to_offsets,
    decode_code_points,
    to_list_array,
    flatten_to_bytes,
    offsets_to_segment_ids,
    split_words,
)
from tallyweave.llm.chains import forward_backward, decode_labels_in_chunks
from tallyweave.llm.columns import get_unique_column_name
from tallyweave.operators.ordering import top_k
from tallyweave.sources.tables import create_local_df
from tallyweave.workspace import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_HASH_BITS = 17
_LONGEST_NGRAM = 3
_LONGEST_AFFIX = 4
_LEXICON_WORDS = 200

# Per-chunk limits on the number of scores (words times languages) and on the characters featurized at once.
_CHUNK_SCORES = 3 << 19
_CHUNK_LETTERS = 1 << 19

# A training passage is 120 characters, extended to the end of the last word.
_PASSAGE = r"(?s).{1,120}\S{0,40}"
_LETTER = r"\p{L}"
_PASSAGES_PER_DOCUMENT = 6
_PASSAGES_PER_CHAIN = 4
_PASSAGES_PER_STEP = 400
_STEPS = 80
_LEARNING_RATE = 0.15
_TRANSITION_LEARNING_RATE = 0.5

# Sparse features in coordinate format: parallel arrays of vocabulary indices and feature indices.
Features = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` has a row of feature weights per language; ``transitions[a, b]`` scores ``b`` following ``a``."""

    languages: Sequence[str]
    lexicons: Sequence[Sequence[str]]
    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, vocab_size: int, features: Iterable[Features]) -> np.ndarray:
        """Compute the score of each language for each vocabulary entry."""
        scores = np.zeros((len(self.languages), vocab_size))
        for vocab_ids, feature_ids in features:
            for language_scores, weights in zip(scores, self.weights):
                language_scores += np.bincount(
                    vocab_ids, weights[feature_ids], vocab_size
                )
        return scores

    def read(self, words: WordBatch) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield, chunk by chunk, the probability of each language at each word, given the word's entire text."""

        def score_chunk(start: int, stop: int) -> np.ndarray:
            encoded = pa.array(words.entries[start:stop]).dictionary_encode()
            features = _extract_features(
                words.vocabulary.take(encoded.dictionary), self.lexicons
            )
            return self.scores(len(encoded.dictionary), features).take(
                encoded.indices.to_numpy(), axis=1
            )

        return decode_labels_in_chunks(
            score_chunk,
            self.transitions,
            words.bounds,
            _CHUNK_SCORES // len(self.languages),
        )


def fit_language_model(
    documents: DataFrame,
    max_passages: int = 16_000,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Train on a sample of at most ``max_passages`` passages, of about twenty words each, from labelled documents.

    The sample is stratified equally by language, taking a few passages from anywhere in each language's distinct
    texts with the lowest hashes. Every language with a usable text is therefore learned, regardless of partitioning.
    Passages are randomly concatenated into code-switched chains, in which each word has the label of its document.

    Texts and passages are deduplicated. Rows with a null label, null text or no letters are ignored, and a model
    with no training data always predicts ``und``. Raises ``ValueError`` if the number of distinct labels exceeds
    ``MAX_LANGUAGES`` or ``max_passages``.
    """
    sample = _sample_passages(documents, max_passages, text_column, label_column)
    languages = sorted(pc.unique(sample["language"]).to_pylist()) or [UNDETERMINED]
    labels = pc.index_in(sample["language"], pa.array(languages)).to_numpy()
    lexicons = [
        _get_frequent_words(sample["passage"].filter(labels == label))
        for label in range(len(languages))
    ]
    n = len(languages)
    model = LanguageModel(
        languages, lexicons, np.zeros((n, 2**_HASH_BITS + n)), np.zeros((n, n))
    )
    if len(sample):
        _train(model, sample["passage"], labels)
    return model


def identify_languages(
    documents: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add the predicted language of each document, without a shuffle.

    ``lang_pred`` is the language with the largest expected share of the words, with ties broken by name, and
    ``score`` is that share. ``n_switches`` counts how often the most likely language changes between adjacent
    words. A text that is null or has no letters gets ``und``, 0 and 0.
    """
    schema = "lang_pred string, score double, n_switches bigint"
    return annotate(
        documents, text_column, partial(_predict_text_languages, model), schema
    )


def label_words(
    documents: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``word_labels``: each lowercased ``word`` with its most likely ``lang`` and ``probability``, in order.

    The array is empty for a text that is null or has no letters.
    """
    schema = (
        "word_labels array<struct<word: string, lang: string, probability: double>>"
    )
    return annotate(
        documents, text_column, partial(_predict_word_labels, model), schema
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return, unchanged, the rows whose language is in ``languages`` and covers at least ``min_score`` of the words.

    Defaults to all of the model's languages. Texts that are null or have no letters are always dropped.
    """
    allowed_languages = [
        name
        for name in (model.languages if languages is None else languages)
        if name != UNDETERMINED
    ]
    flag_column = get_unique_column_name(documents, "_accepted")

    def flag_matches(texts: pa.Array) -> pa.StructArray:
        predictions = _predict_text_languages(model, texts)
        is_allowed = pc.is_in(
            predictions.field("lang_pred"), pa.array(allowed_languages, pa.string())
        )
        meets_threshold = pc.greater_equal(predictions.field("score"), min_score)
        return pa.StructArray.from_arrays(
            [pc.and_(is_allowed, meets_threshold)], [flag_column]
        )

    return (
        annotate(documents, text_column, flag_matches, f"{flag_column} boolean")
        .filter(flag_column)
        .drop(flag_column)
    )


def _predict_text_languages(model: LanguageModel, texts: pa.Array) -> pa.StructArray:
    words = split_words(texts, "L")
    text_ids = offsets_to_segment_ids(words.bounds)
    n_words = np.diff(words.bounds)
    expected_counts = np.zeros((len(model.languages), len(texts)))
    word_labels = np.empty(len(text_ids), np.int16)
    for chunk, probabilities in model.read(words):
        expected_counts += [
            np.bincount(text_ids[chunk], row, len(texts)) for row in probabilities
        ]
        word_labels[chunk] = probabilities.argmax(axis=0)
    predictions = np.where(
        n_words > 0,
        np.array(model.languages, object)[expected_counts.argmax(axis=0)],
        UNDETERMINED,
    )
    scores = np.where(
        predictions != UNDETERMINED,
        (expected_counts.max(axis=0) / np.maximum(n_words, 1)).clip(0, 1),
        0.0,
    )
    is_switch = (word_labels[1:] != word_labels[:-1]) & (text_ids[1:] == text_ids[:-1])
    columns = [
        pa.array(predictions, pa.string()),
        scores,
        np.bincount(text_ids[1:][is_switch], minlength=len(texts)),
    ]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "n_switches"])


def _predict_word_labels(model: LanguageModel, texts: pa.Array) -> pa.StructArray:
    words = split_words(texts, "L")
    label_ids = np.empty(len(words.entries), np.int16)
    confidences = np.empty(len(words.entries))
    for chunk, probabilities in model.read(words):
        label_ids[chunk], confidences[chunk] = probabilities.argmax(
            axis=0
        ), probabilities.max(axis=0)
    tokens = words.vocabulary.cast(pa.string()).take(words.entries)
    columns = [tokens, pa.array(model.languages).take(label_ids), confidences]
    labels = pa.StructArray.from_arrays(columns, ["word", "lang", "probability"])
    return pa.StructArray.from_arrays(
        [to_list_array(labels, words.bounds)], ["word_labels"]
    )


def _extract_features(
    vocabulary: pa.Array, lexicons: Sequence[Sequence[str]]
) -> Iterator[Features]:
    """Yield sparse features. N-grams and affixes hash into the leading weight columns; each lexicon has its own."""
    code_points = decode_code_points(flatten_to_bytes(vocabulary)[0])
    offsets = lengths_to_offsets(pc.utf8_length(vocabulary).to_numpy())
    for start in range(0, len(code_points), _CHUNK_LETTERS):
        positions = np.arange(start, min(start + _CHUNK_LETTERS, len(code_points)))
        vocab_ids = offsets_to_segment_ids(offsets.clip(start, positions[-1] + 1))
        is_word_start = positions == offsets[vocab_ids]
        n_remaining = offsets[vocab_ids + 1] - positions
        ngram_hashes = np.zeros(len(positions), np.uint64)
        for n in range(1, _LONGEST_AFFIX + 1):
            ngram_hashes = (
                ngram_hashes + code_points.take(positions + n - 1, mode="clip")
            ) * 0xD6E8FEB86659FD93
            type_masks = [
                is_word_start & (n_remaining >= n),
                n_remaining == n,
                (n_remaining >= n) & (n <= _LONGEST_NGRAM),
            ]
            for feature_type, indices in enumerate(map(np.flatnonzero, type_masks), 1):
                yield vocab_ids[indices], (
                    ((ngram_hashes[indices] + feature_type) * 0x9E3779B97F4A7C15)
                    >> (64 - _HASH_BITS)
                ).view(np.int64)
    for label, lexicon in enumerate(lexicons):
        matched_ids = np.flatnonzero(
            pc.is_in(vocabulary, pa.array(lexicon, vocabulary.type))
        )
        yield matched_ids, np.full(len(matched_ids), 2**_HASH_BITS + label)


def _sample_passages(
    documents: DataFrame, max_passages: int, text_column: str, label_column: str
) -> pa.Table:
    """Return a stratified sample of ``language`` and ``passage`` rows in a deterministic pseudorandom order."""
    labelled = (
        documents.select(F.col(label_column).cast("string"), text_column)
        .toDF("language", "text")
        .dropna()
    )
    hashed = labelled.withColumn("draw", F.xxhash64("text"))
    has_letter = F.col("text").rlike(_LETTER)
    text_hashes = materialize(
        hashed.filter(has_letter).select("language", "draw").distinct()
    )
    language_counts = (
        text_hashes.groupBy("language").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(language_counts) > min(MAX_LANGUAGES, max_passages):
        raise ValueError(
            f"{label_column} has more than {min(MAX_LANGUAGES, max_passages)} values"
        )
    per_language = max_passages // max(1, len(language_counts))
    per_document = min(per_language, _PASSAGES_PER_DOCUMENT)
    n_texts = max(1, per_language // _PASSAGES_PER_DOCUMENT)
    # Hashes are uniform, so prefiltering to an oversized range almost certainly keeps each language's lowest hashes.
    counts_df = F.broadcast(
        create_local_df(
            documents.sparkSession, language_counts, "language string, n bigint"
        )
    )
    candidates = text_hashes.join(counts_df, "language").filter(
        (F.col("draw") / 2.0**64 + 0.5) * F.col("n") <= 2 * n_texts + 50
    )
    lowest_hashes = F.broadcast(top_k(candidates, ["draw"], n_texts, ["language"]))
    sampled_texts = hashed.join(lowest_hashes, ["language", "draw"], "left_semi")

    passages = F.regexp_extract_all(F.make_valid_utf8("text"), F.lit(_PASSAGE), 0)
    valid_passages = F.array_distinct(
        F.filter(passages, lambda text: text.rlike(_LETTER))
    )
    hashed_passages = F.transform(
        valid_passages,
        lambda text: F.struct(F.xxhash64(text).alias("draw"), text.alias("passage")),
    )
    sample = sampled_texts.select(
        "language", F.inline(F.slice(F.sort_array(hashed_passages), 1, per_document))
    ).distinct()
    return sample.orderBy("draw", "language").limit(max_passages).drop("draw").toArrow()


def _get_frequent_words(passages: pa.ChunkedArray) -> list[str]:
    words = split_words(passages, "L")
    word_counts = pa.Table.from_struct_array(
        words.vocabulary.take(words.entries).value_counts()
    )
    repeated = word_counts.filter(pc.greater(word_counts["counts"], 1))
    ranked = repeated.sort_by([("counts", "descending"), ("values", "ascending")])
    return ranked["values"][:_LEXICON_WORDS].to_pylist()


def _train(model: LanguageModel, passages: pa.ChunkedArray, labels: np.ndarray) -> None:
    """Train the model in place, maximizing the labels' conditional likelihood with AdaGrad (Duchi et al., 2011)."""
    batches = []
    for start in range(0, len(passages), _PASSAGES_PER_STEP):
        words = split_words(passages[start : start + _PASSAGES_PER_STEP], "L")
        features = map(
            np.concatenate, zip(*_extract_features(words.vocabulary, model.lexicons))
        )
        batches.append(
            (words, *features, labels[start + offsets_to_segment_ids(words.bounds)])
        )

    weight_accumulator = np.ones_like(model.weights)
    transition_accumulator = np.ones_like(model.transitions)
    for step in range(max(_STEPS, len(batches))):
        words, vocab_ids, feature_ids, word_labels = batches[step % len(batches)]
        chain_offsets = np.append(words.bounds[::_PASSAGES_PER_CHAIN], words.bounds[-1])
        scores = model.scores(len(words.vocabulary), [(vocab_ids, feature_ids)]).take(
            words.entries, axis=1
        )
        beliefs = forward_backward(scores, model.transitions, chain_offsets)

        one_hot = np.eye(len(model.languages))[:, word_labels]
        residuals = [
            np.bincount(words.entries, row, len(words.vocabulary))
            for row in one_hot - beliefs.labels()
        ]
        gradient = np.array(
            [
                np.bincount(feature_ids, row[vocab_ids], model.weights.shape[1])
                for row in residuals
            ]
        )
        _adagrad_step(model.weights, gradient, weight_accumulator, _LEARNING_RATE)

        next_indices = np.flatnonzero(~beliefs.opens_chain)
        gradient = (
            one_hot[:, next_indices - 1] @ one_hot[:, next_indices].T
            - beliefs.label_pairs()
        )
        _adagrad_step(
            model.transitions,
            gradient,
            transition_accumulator,
            _TRANSITION_LEARNING_RATE,
        )


def _adagrad_step(
    values: np.ndarray,
    gradient: np.ndarray,
    accumulator: np.ndarray,
    learning_rate: float,
) -> None:
    accumulator += gradient**2
    values += learning_rate * gradient / np.sqrt(accumulator)
