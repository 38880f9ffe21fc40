import unicodedata
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyweave.llm.quality_model import (
    STATISTICS,
    fit_quality_model,
    fit_rules,
    fit_lasso_logistic,
    score_quality,
)
from tallyweave.llm.quality_rules import THRESHOLDS, Threshold, apply_quality_rules
from tallyweave.llm.queries import quality_scores, quality_verdicts, read_table
from tallyweave.llm.queries_sql import QUALITY_VERDICTS
from tallyweave.llm.text_statistics import STOP_WORDS, Ratio
from tests.llm.support import (
    split_on_ascii_whitespace,
    assert_conflicting_columns_preserved,
    make_edge_case_rows,
    generate_text,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support import (
    assert_matches_sql,
    assert_rows,
    data_dir,
    get_executed_plan,
    rows_of,
)


def compute_base_counts(text):
    words = split_on_ascii_whitespace(text)
    lines = [
        line for line in (text or "").split("\n") if split_on_ascii_whitespace(line)
    ]
    starts_by_ngram = {}
    for start in range(len(words) - 7):
        starts_by_ngram.setdefault(tuple(words[start : start + 8]), []).append(start)
    repeated_positions = {
        start + offset
        for starts in starts_by_ngram.values()
        if len(starts) > 1
        for start in starts
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def compute_all_counts(text):
    words = split_on_ascii_whitespace(text)
    category_counts = Counter(
        map(unicodedata.category, "".join(split_on_ascii_whitespace(text)))
    )
    lines = [
        line_words
        for line in (text or "").split("\n")
        if (line_words := split_on_ascii_whitespace(line))
    ]
    return dict(
        zip(
            ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"],
            compute_base_counts(text),
        )
    ) | {
        "n_echo_words": sum(
            word == prev_word for word, prev_word in zip(words[1:], words)
        ),
        "n_stop_words": sum(word.lower() in STOP_WORDS for word in words),
        "n_capitals": category_counts["Lu"],
        "n_non_letters": sum(
            n for category, n in category_counts.items() if category[0] not in "LM"
        ),
        "n_lines": len(lines),
        "n_bullet_lines": sum(
            len(line) > 1 and line[0] in ("-", "*", "•") for line in lines
        ),
        "n_ellipsis_lines": sum(line[-1].endswith(("...", "…")) for line in lines),
    }


def evaluate_ratio(ratio, counts):
    return counts[ratio.numerator] / max(1, counts.get(ratio.denominator, 1))


def reference_score(model, text):
    counts = compute_all_counts(text)

    def matches_rule(rule):
        return all(
            (evaluate_ratio(condition.statistic, counts) > condition.threshold)
            == condition.above
            for condition in rule
        )

    log_odds = model.intercept + sum(
        weight for rule, weight in model.weights.items() if matches_rule(rule)
    )
    return float(1 / (1 + np.exp(-log_odds)))


def test_quality_verdicts_match_python_reference(spark, awkward_dir):
    def compute_expected_verdict(doc_id, text, *_):
        counts = compute_all_counts(text)
        failed_rules = [
            rule.name
            for rule in THRESHOLDS
            if not rule.at_least <= evaluate_ratio(rule.ratio, counts) <= rule.at_most
        ]
        base_failed = (
            counts["n_words"] < 20
            or 100 * counts["n_repeat_words"] > 30 * counts["n_words"]
        )
        return (
            doc_id,
            *compute_base_counts(text),
            base_failed,
            not failed_rules and not base_failed,
            ",".join(failed_rules),
        )

    for input_dir in (awkward_dir, data_dir("sf0.001")):
        rows = read_table(spark, input_dir, "documents").collect()
        assert_rows(
            quality_verdicts(spark, input_dir),
            [compute_expected_verdict(*row) for row in rows],
        )


def test_quality_scores_match_python_reference(spark):
    documents, labels = (
        read_table(spark, data_dir("sf0.001"), name) for name in ("documents", "labels")
    )
    model = fit_quality_model(documents, labels.filter("crc32(string(doc_id)) % 5 > 0"))
    expected = []
    for doc_id, text, *_ in documents.collect():
        score = reference_score(model, text)
        expected.append(
            (doc_id, zlib.crc32(b"%d" % doc_id) % 5 == 0, score, int(score >= 0.3))
        )
    assert model.weights
    assert_rows(quality_scores(spark, data_dir("sf0.001")), expected)


def test_edge_case_counts_match_brute_force_in_single_projection(awkward):
    verdicts = apply_quality_rules(with_conflicting_columns(awkward))
    assert_conflicting_columns_preserved(verdicts, "kept", "n_words")
    assert not any(
        operator in get_executed_plan(verdicts)
        for operator in ("Python", "Exchange", "Generate")
    )
    counts = verdicts.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert_rows(
        counts,
        [(row[0], *compute_base_counts(row[1])) for row in make_edge_case_rows()],
    )


def test_ngrams_differing_only_in_the_middle_are_not_repeats(spark):
    texts = [
        "a b 1 2 3 4 c d a b 1 2 x 4 c d",
        "a b 1 2 3 4 c d a b 1 2 x 4 c d a b 1 2 3 4 c d",
    ]
    assert_rows(
        apply_quality_rules(make_texts_df(spark, texts)).select(
            "doc_id", "n_repeat_words"
        ),
        [(0, 0), (1, 16)],
    )


def test_verdicts_match_sql(spark):
    assert_matches_sql(
        quality_verdicts(spark, data_dir("sf0.01")),
        data_dir("sf0.01"),
        QUALITY_VERDICTS,
    )


def test_each_rule_flags_only_its_target_defect(spark):
    # The low-quality texts are synthetic.
    clean = generate_text(1, 80)
    words = clean.split()
    cases = [
        (clean, []),
        (generate_text(1, 20), []),
        (generate_text(1, 19), ["too_short"]),
        (f"{clean} {'x' * 900}", ["word_length"]),
        (f"{clean}{'#' * 8}", []),
        (f"{clean}{'#' * 9}", ["symbols"]),
        (clean.upper(), ["capitals"]),
        (f"{clean} {'7' * 300}", ["non_letters"]),
        (generate_text(1, 80, "ru"), ["few_stop_words"]),
        (" ".join(words[:68] + words[:12]), []),
        (" ".join(words[:67] + words[:12]), ["repeated_words"]),
        (clean + "\nagain" * 5, ["repeated_lines"]),
        ("- " + clean.replace("\n", "\n • "), ["bullet_lines"]),
        (clean.replace(".", "... "), ["ellipsis_lines"]),
    ]
    verdicts = apply_quality_rules(
        make_texts_df(spark, [text for text, _ in cases])
    ).collect()
    assert [(row.failed_rules, row.kept) for row in verdicts] == [
        (failed_rules, not failed_rules) for _, failed_rules in cases
    ]


def test_custom_thresholds_compute_only_required_counts(spark):
    thresholds = [Threshold("filler", Ratio("n_stop_words", "n_lines"), at_most=1)]
    verdicts = apply_quality_rules(
        make_texts_df(spark, ["Um um", "um\nthe"]), thresholds, stop_words=["um"]
    )
    assert rows_of(verdicts.drop("text")) == [
        (0, 2, 1, ["filler"], False),
        (1, 1, 2, [], True),
    ]
    with pytest.raises(ValueError, match="unknown"):
        Ratio("n_sentences")


def test_lasso_converges_and_drops_irrelevant_features():
    rng = np.random.default_rng(2)
    features = rng.random((12, 2000)) < 0.4
    labels = 1.0 * (
        rng.random(2000) < 1 / (1 + np.exp(1 - 3.0 * features[0] + 2.0 * features[1]))
    )
    intercept, *weights = fit_lasso_logistic(features, labels, 0.02)
    gradient = (
        features
        @ (1 / (1 + np.exp(-intercept - np.array(weights) @ features)) - labels)
        / 2000
    )
    assert np.sign(weights).tolist() == [1, -1] + [0] * 10
    assert (
        gradient[:2] == pytest.approx([-0.02, 0.02], abs=1e-4)
        and np.abs(gradient[2:]).max() <= 0.02
    )


def test_rules_capture_feature_interaction():
    a, b, noise = np.random.default_rng(3).random((3, 3000))
    _, weights = fit_rules(
        dict(zip(STATISTICS, (a, b, noise))),
        1.0 * ((a > 0.5) & (b <= 0.3)),
        20,
        3,
        0.001,
    )
    top_rule = {
        (condition.statistic, condition.above, round(condition.threshold, 1))
        for condition in next(iter(weights))
    }
    assert (
        top_rule == {(STATISTICS[0], True, 0.5), (STATISTICS[1], False, 0.3)}
        and len(weights) < 6
    )


def test_compiled_rules_match_python_reference_on_edge_cases(
    spark, awkward, awkward_dir
):
    labels = read_table(spark, awkward_dir, "labels")
    model = fit_quality_model(with_conflicting_columns(awkward), labels)
    assert model.weights and model == fit_quality_model(
        awkward.repartition(5), labels.union(labels)
    )

    scored = score_quality(with_conflicting_columns(awkward), model)
    assert_conflicting_columns_preserved(scored, "score")
    assert not any(
        operator in get_executed_plan(scored) for operator in ("Python", "Exchange")
    )
    for text, score in scored.select("text", "score").collect():
        assert score == pytest.approx(reference_score(model, text))


@pytest.mark.parametrize(
    ("kept", "low", "high"), [("false", 0.5, 0.5), ("quality = 1", 0.9, 1)]
)
def test_empty_or_single_class_labels_produce_constant_score(
    spark, awkward, awkward_dir, kept, low, high
):
    model = fit_quality_model(
        awkward, read_table(spark, awkward_dir, "labels").filter(kept)
    )
    ((score,),) = rows_of(score_quality(awkward, model).select("score").distinct())
    assert low <= score <= high


def test_held_out_accuracy_is_unaffected_by_flipped_held_out_labels(spark, tmp_path):
    documents, labels = (
        read_table(spark, data_dir("sf0.01"), name) for name in ("documents", "labels")
    )
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    flipped_labels = labels.withColumn(
        "quality", F.expr("if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    )
    flipped_labels.write.parquet(str(tmp_path / "labels.parquet"))

    scores = rows_of(quality_scores(spark, str(tmp_path)))
    assert len(scores) == documents.count() and scores == rows_of(
        quality_scores(spark, data_dir("sf0.01"))
    )
    true_labels = {row.doc_id: row.quality for row in labels.collect()}
    for label in (0, 1):
        predictions = [
            prediction
            for doc_id, held_out, _, prediction in scores
            if held_out and true_labels.get(doc_id) == label
        ]
        assert predictions.count(label) / len(predictions) > 0.85


def test_clean_text_much_longer_than_training_examples_scores_high(spark):
    documents, labels = (
        read_table(spark, data_dir("sf0.01"), name) for name in ("documents", "labels")
    )
    clean_texts = rows_of(
        documents.join(labels, "doc_id")
        .filter("quality = 1 AND lang = 'en'")
        .select("text")
        .distinct()
    )
    long_text_df = make_texts_df(spark, ["\n".join(text for (text,) in clean_texts)])
    verdict = apply_quality_rules(
        score_quality(long_text_df, fit_quality_model(documents, labels))
    ).first()
    assert verdict.n_words > 50_000 and verdict.kept and verdict.score > 0.9
