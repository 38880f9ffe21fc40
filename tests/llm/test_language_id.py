import itertools
import re
import tracemalloc
from dataclasses import replace
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyweave.llm import language_id
from tallyweave.llm.chains import forward_backward, decode_labels_in_chunks
from tallyweave.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language,
    label_words,
)
from tallyweave.llm.queries import document_languages, read_table
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    generate_text,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support import assert_rows, data_dir, get_executed_plan, rows_of


@pytest.fixture(scope="module")
def model(awkward):
    return fit_language_model(with_conflicting_columns(awkward))


def test_forward_backward_matches_brute_force_marginals():
    rng = np.random.default_rng(1)
    emissions = rng.normal(size=(3, 7))
    transitions = rng.normal(size=(3, 3))
    label_weights = np.zeros((3, 7))
    pair_weights = np.zeros((3, 3))
    for path in itertools.product(range(3), repeat=7):
        steps = [(path[i - 1], path[i]) for i in range(1, 7) if i != 4]
        weight = np.exp(
            emissions[path, range(7)].sum() + sum(transitions[step] for step in steps)
        )
        label_weights[path, range(7)] += weight
        np.add.at(pair_weights, tuple(zip(*steps)), weight)

    marginals = forward_backward(emissions, transitions, np.array([0, 4, 4, 7]))
    assert marginals.labels() == pytest.approx(
        label_weights / label_weights[:, 0].sum()
    )
    assert marginals.label_pairs() == pytest.approx(
        pair_weights / label_weights[:, 0].sum()
    )


def test_evidence_propagates_across_long_chain():
    emissions = np.zeros((2, 1000))
    emissions[0, 400] = 100
    marginals = forward_backward(
        emissions, np.log([[0.999, 0.001], [0.001, 0.999]]), np.array([0, 1000])
    )
    assert marginals.labels()[0] == pytest.approx(
        0.5 + 0.5 * 0.998 ** np.abs(np.arange(1000) - 400)
    )


@pytest.mark.parametrize("chunk_words", [1, 7, 100, 5000])
def test_chunked_decoding_matches_full_chain_marginals(chunk_words):
    rng = np.random.default_rng(2)
    emissions = rng.normal(size=(3, 400))
    transitions = 6 * np.eye(3) + rng.normal(size=(3, 3))
    offsets = np.array([0, 0, 7, 100, 100, 350, 400])
    chunks = decode_labels_in_chunks(
        lambda start, stop: emissions[:, start:stop].copy(),
        transitions,
        offsets,
        chunk_words,
    )
    expected = forward_backward(emissions, transitions, offsets).labels()
    assert np.hstack([marginals for _, marginals in chunks]) == pytest.approx(expected)


def make_reference_classifier(model):
    """Return a function that computes a text's language, score and switch count using textbook forward-backward."""
    transition_potentials = np.exp(model.transitions)

    def hash_feature(feature_type, ngram):
        hashed = 0
        for char in ngram:
            hashed = (hashed + ord(char)) * 0xD6E8FEB86659FD93
        return (hashed + feature_type) * 0x9E3779B97F4A7C15 % 2**64 >> 47

    @cache
    def compute_potential(word):
        affix_lengths = range(1, min(4, len(word)) + 1)
        features = [hash_feature(1, word[:n]) for n in affix_lengths] + [
            hash_feature(2, word[-n:]) for n in affix_lengths
        ]
        features += [
            hash_feature(3, word[i : i + n])
            for n in (1, 2, 3)
            for i in range(len(word) - n + 1)
        ]
        features += [
            2**17 + label
            for label, lexicon in enumerate(model.lexicons)
            if word in lexicon
        ]
        scores = model.weights[:, features].sum(axis=1)
        return np.exp(scores - scores.max())

    def iter_messages(potentials, matrix):
        message = np.ones(len(matrix))
        for potential in potentials:
            yield message
            message = matrix @ (message * potential) / (message @ potential)

    def classify(text):
        potentials = [
            compute_potential(word) for word in re.findall(r"[^\W\d_]+", text.lower())
        ]
        if not potentials:
            return "und", 0.0, 0
        joint = (
            np.array([*iter_messages(potentials, transition_potentials.T)])
            * potentials
            * [*iter_messages(potentials[::-1], transition_potentials)][::-1]
        )
        mean_probs = (joint / joint.sum(axis=1, keepdims=True)).mean(axis=0)
        return (
            model.languages[mean_probs.argmax()],
            float(mean_probs.max()),
            np.count_nonzero(np.diff(joint.argmax(axis=1))),
        )

    return classify


def test_query_matches_reference_classifier(spark, monkeypatch):
    monkeypatch.setattr(language_id, "_CHUNK_SCORES", 4000)
    held_out = F.expr("crc32(string(doc_id)) % 3 = 1")
    documents = read_table(spark, data_dir("sf0.001"), "documents")
    classify = make_reference_classifier(
        fit_language_model(documents.filter(~held_out))
    )
    expected = [
        (*row, *classify(text))
        for *row, text in documents.select("doc_id", held_out, "text").collect()
    ]
    assert_rows(document_languages(spark, data_dir("sf0.001")), expected)


def test_model_is_unchanged_by_a_million_null_non_alphabetic_or_duplicate_rows(
    spark, awkward
):
    existing_row = awkward.filter("doc_id = 1").first()
    noise_text = F.array(F.lit(None), F.lit("404"), F.lit(existing_row.text))[
        F.expr("int(least(id % 10, 1 + id % 10 div 9))")
    ]
    noise_df = spark.range(1_000_000).select(
        noise_text.alias("text"), F.lit(existing_row.lang).alias("lang")
    )
    combined_df = awkward.unionByName(noise_df, allowMissingColumns=True)
    baseline_model, noisy_model = (
        fit_language_model(df, max_passages=120) for df in (awkward, combined_df)
    )
    assert (
        noisy_model.languages == ["de", "en", "ru"]
        and (noisy_model.weights == baseline_model.weights).all()
    )


def test_learns_single_document_language_despite_class_imbalance(spark):
    majority_df = spark.range(50_000).selectExpr(
        "id", "'the text ' || id AS text", "'en' AS lang"
    )
    minority_df = make_texts_df(
        spark, [f"{'12 ' * 900} {generate_text(1, 9, 'ru')}"]
    ).withColumn("lang", F.lit("ru"))
    assert fit_language_model(
        majority_df.union(minority_df), max_passages=10
    ).languages == ["en", "ru"]


def test_breaks_language_ties_alphabetically(spark, model):
    uniform_model = replace(
        model, weights=0 * model.weights, transitions=0 * model.transitions
    )
    assert_rows(
        identify_languages(make_texts_df(spark, ["a b"]), uniform_model),
        [(0, "a b", "de", 1 / 3, 0)],
    )


@pytest.mark.parametrize(
    "n_languages, unit, n_bytes", [(100, "{} ", 1e6), (3, "{} ", 2e7), (3, "ст", 1e7)]
)
def test_memory_is_bounded_without_truncating_text(model, n_languages, unit, n_bytes):
    n_extra = n_languages - len(model.languages)
    padded_model = language_id.LanguageModel(
        [*model.languages, *(f"x{i}" for i in range(n_extra))],
        [*model.lexicons, *[[]] * n_extra],
        np.pad(model.weights, (0, n_extra), constant_values=-1),
        np.pad(model.transitions, (0, n_extra)),
    )
    unit = unit.format(generate_text(1, 5000, "ru"))
    texts = pa.array(
        [f"{unit * int(n_bytes / len(unit.encode()))} {generate_text(2, 20, 'de')}"]
    )
    tracemalloc.start()
    (prediction,) = language_id._predict_text_languages(padded_model, texts).to_pylist()
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert prediction["n_switches"] == 1 and peak < 200e6 + 12 * n_bytes


def test_labels_each_word_of_code_switched_text(spark, model):
    languages = ["en", "de", "ru", "en"]
    mixed_df = make_texts_df(
        spark,
        [
            " ".join(
                generate_text(900 + n, 10, lang) for n, lang in enumerate(languages)
            ),
            None,
        ],
    )
    mixed_row, null_row = identify_languages(
        label_words(mixed_df, model), model
    ).collect()
    assert [word.lang for word in mixed_row.word_labels] == [
        lang for lang in languages for _ in range(10)
    ]
    assert (mixed_row.lang_pred, mixed_row.n_switches, mixed_row.score) == (
        "en",
        3,
        pytest.approx(0.5, abs=0.05),
    )
    assert null_row.word_labels == []


def test_model_favors_same_language_transitions(model):
    assert model.languages == ["de", "en", "ru"]
    assert model.transitions.argmax(axis=1).tolist() == [0, 1, 2]
    assert "the" in model.lexicons[1]


def test_handles_edge_case_rows(awkward, model, tiny_batches):
    predictions_df = identify_languages(with_conflicting_columns(awkward), model)
    assert_conflicting_columns_preserved(predictions_df, "score", "lang_pred")
    for row in predictions_df.collect():
        if any(char.isalpha() for char in row.text or ""):
            assert row.lang_pred in model.languages and 0 < row.score <= 1
            assert row.lang in (None, row.lang_pred) or row.n_chars < 10
        else:
            assert (row.lang_pred, row.score, row.n_switches) == ("und", 0, 0)


def test_filter_drops_excluded_undetermined_and_mixed_languages_in_one_pass(
    spark, model
):
    mixed_text = " ".join(generate_text(1, 10, lang) for lang in model.languages)
    texts_df = with_conflicting_columns(
        make_texts_df(
            spark,
            [
                generate_text(901),
                generate_text(902, lang="de"),
                "123",
                None,
                mixed_text,
            ],
        )
    )
    filtered_df = filter_by_language(texts_df, model)
    assert (
        filtered_df.columns == texts_df.columns
        and get_executed_plan(filtered_df).count("ArrowEvalPython") == 1
    )
    assert rows_of(filtered_df.select("doc_id")) == [(0,), (1,)]
    assert rows_of(filter_by_language(texts_df, model, ["de"]).select("doc_id")) == [
        (1,)
    ]


def test_model_does_not_depend_on_partitioning(awkward, model):
    assert (fit_language_model(awkward.repartition(5)).weights == model.weights).all()


def test_model_fitted_without_labels_predicts_undetermined(awkward):
    empty_model = fit_language_model(awkward.withColumn("lang", F.lit(None)))
    assert rows_of(
        identify_languages(awkward, empty_model).select("lang_pred", "score").distinct()
    ) == [("und", 0.0)]


def test_held_out_accuracy_without_label_leakage(spark, tmp_path):
    documents = read_table(spark, data_dir("sf0.01"), "documents")
    masked_df = documents.withColumn(
        "lang", F.expr("if(crc32(string(doc_id)) % 3 = 1, 'hidden', lang)")
    )
    masked_df.write.parquet(str(tmp_path / "documents.parquet"))
    rows = (
        document_languages(spark, str(tmp_path))
        .join(documents.select("doc_id", "lang"), "doc_id")
        .collect()
    )
    assert len(rows) == documents.count() and "hidden" not in {
        row.lang_pred for row in rows
    }
    assert np.mean([row.lang == row.lang_pred for row in rows if row.held_out]) > 0.98
