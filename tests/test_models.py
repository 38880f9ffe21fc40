"""Tests for ML models, including evaluation on held-out data. The small inputs are synthetic."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyweave.models import files, topics
from tallyweave.models.mixture import fit_mixture
from tallyweave.models.scores import fit_score_model
from tallyweave.models.seeding import compare_cluster_counts, fit_kmeans_auto_init
from tallyweave.models.topics import cluster_files
from tallyweave.operators.words import WordRules, count_words
from tallyweave.plans import (
    cells,
    cells_sql,
    friends,
    friends_sql,
    points,
    points_sql,
    words,
    words_sql,
)
from tallyweave.session import session_settings
from tallyweave.settings import FREQUENT_KEY_BYTES
from tallyweave.sources.tables import create_local_df
from tallyweave.workspace import materialize
from tests.support import assert_rows, counting_rows, data_dir, run_sql, rows_of

POSTINGS_SCHEMA = "file_path string, word string, n bigint"


def purity(assignments: dict[str, int]) -> float:
    """Return cluster purity: the fraction of labelled files whose folder is the most common one in their cluster."""
    pdf = pd.DataFrame(
        [(path.split("/")[0], group) for path, group in assignments.items()],
        columns=["folder", "group"],
    )
    pdf = pdf[pdf.folder != words.UNFILED]
    return pd.crosstab(pdf.group, pdf.folder).max(axis=1).sum() / len(pdf)


def mean_log_density(sample: np.ndarray, components: list[tuple]) -> float:
    log_terms = []
    for weight, mean, covariance in components:
        offsets = sample - mean
        sq_mahalanobis = (offsets @ np.linalg.inv(covariance) * offsets).sum(axis=1)
        log_terms.append(
            np.log(weight / (2 * np.pi * np.sqrt(np.linalg.det(covariance))))
            - sq_mahalanobis / 2
        )
    return np.logaddexp.reduce(log_terms).mean()


def test_file_clusters_align_with_folder_labels(spark):
    folder = data_dir("sf0.1")
    clusters_df = words.file_clusters(spark, folder)
    word_counts = run_sql(
        folder,
        f"SELECT file_path, count(*) FROM ({words_sql.WORD_OCCURRENCES}) GROUP BY ALL",
    )
    assert_rows(clusters_df.drop("cluster"), word_counts)
    assignments = {path: cluster for path, _, cluster in rows_of(clusters_df)}
    assert set(assignments.values()) <= set(range(6))
    assert purity(assignments) >= 0.7


def test_clustering_separates_files_that_differ_only_in_rare_words(spark):
    word_sql = (
        "if(place <= 4500, 'common' || place, 'rare' || id % 2 || '-' || place) AS word"
    )
    positions_df = spark.range(12).selectExpr(
        "id", "explode(sequence(1, 4600)) AS place"
    )
    clusters = rows_of(
        cluster_files(
            positions_df.selectExpr("string(id) AS file_path", word_sql, "1L AS n"), k=2
        )
    )
    assert {(int(path) % 2, cluster) for path, _, cluster in clusters} in (
        {(0, 0), (1, 1)},
        {(0, 1), (1, 0)},
    )


def test_topics_align_with_folder_labels(spark):
    topics_pdf = words.corpus_topics(spark, data_dir("sf0.1")).toPandas()
    assert topics_pdf.groupby("file_path").share.sum().to_numpy() == pytest.approx(1)
    assert topics_pdf.top_words.nunique() == 6
    dominant_topics_pdf = topics_pdf.loc[topics_pdf.groupby("file_path").share.idxmax()]
    assert (
        purity(dict(zip(dominant_topics_pdf.file_path, dominant_topics_pdf.topic)))
        >= 0.7
    )


def test_file_vectors_are_built_without_shuffling_every_posting(spark):
    text_sql = "array_join(transform(sequence(0, 99), i -> 'w' || char(97 + i div 10) || char(97 + i % 10)), ' ')"
    lines_df = materialize(
        spark.range(200).selectExpr(
            "string(id) AS file_path", f"{text_sql} AS line_text"
        )
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
    ), counting_rows(spark) as row_counts:
        vectors = topics._FileVectors(
            materialize(count_words(lines_df, WordRules(), by=["file_path"])),
            topics.SLOTS,
        )
    assert_rows(vectors.table.groupBy("n_words").count(), [(100, 200)])
    assert row_counts["shuffled"] < 200 * 100 / 4


def test_file_vectors_aggregate_frequent_and_rare_words_across_batches(spark):
    rows = [
        (path, f"w{i}", 1 + i % 3)
        for path, size in [("a", 40), ("b", 9), (None, 20)]
        for i in range(size)
    ]
    postings_df = create_local_df(spark, rows, POSTINGS_SCHEMA)
    with session_settings(
        spark,
        {
            FREQUENT_KEY_BYTES.key: 700,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 2,
        },
    ):
        vectors = topics._FileVectors(postings_df, 8)
    agg_exprs = F.expr("sum(n * weight)"), F.expr("sum((1 + ln(n)) * weight)")
    expected_df = (
        postings_df.join(vectors.words, "word")
        .groupBy("file_path", "slot")
        .agg(*agg_exprs)
    )
    assert_rows(
        vectors.table.selectExpr(
            "file_path", "inline(arrays_zip(slots, counts, damped))"
        ),
        rows_of(expected_df),
    )


def test_long_vectors_are_sent_to_python_in_small_batches(spark, monkeypatch):
    original_blocks = topics._blocks

    def blocks_with_size_limit(slots, values):
        if len(slots.flatten()) > 250_000:
            raise MemoryError(f"a batch of {len(slots.flatten())} entries")
        return original_blocks(slots, values)

    monkeypatch.setattr(topics, "_blocks", blocks_with_size_limit)
    positions_df = spark.range(800).selectExpr(
        "id", "explode(sequence(1, 2000)) AS place"
    )
    postings_df = materialize(
        positions_df.selectExpr(
            "string(id) AS file_path", "id % 2 || '-' || place AS word", "1L AS n"
        )
    )
    clusters = rows_of(cluster_files(postings_df, k=2))
    assert {(int(path) % 2, cluster) for path, _, cluster in clusters} in (
        {(0, 0), (1, 1)},
        {(0, 1), (1, 0)},
    )


def test_folder_model_classifies_held_out_files(spark):
    folder = data_dir("sf0.1")
    rows = rows_of(words.file_folder_model(spark, folder))
    held_out_sql = f"""
        SELECT file_path FROM corpus_lines WHERE file_path IN (SELECT file_path FROM ({words_sql.WORD_OCCURRENCES}))
        GROUP BY ALL HAVING file_path LIKE 'inbox/%' OR min(arrived_at) >= DATE '2025-03-24'"""
    assert [row[:1] for row in rows] == sorted(run_sql(folder, held_out_sql))
    assert (
        np.mean(
            [
                actual == predicted
                for _, actual, predicted in rows
                if actual != words.UNFILED
            ]
        )
        >= 0.8
    )


def test_label_prediction_falls_back_for_unseen_words_or_empty_training_set(spark):
    rows = [
        ("1", "ship", 3, "sea"),
        ("2", "hill", 1, "land"),
        ("3", "hill", 2, "land"),
        ("3", "ship", 1, "land"),
    ]
    training_df = create_local_df(spark, rows, f"{POSTINGS_SCHEMA}, label string")
    unlabelled_df = create_local_df(
        spark, [("a", "ship", 4), ("a", "new", 9), ("b", "new", 1)], POSTINGS_SCHEMA
    )
    assert_rows(
        files.predict_labels(training_df, unlabelled_df), [("a", "sea"), ("b", "land")]
    )
    assert_rows(
        files.predict_labels(training_df.limit(0), unlabelled_df),
        [("a", None), ("b", None)],
    )


def test_link_prediction_ranks_future_edges_high(spark):
    folder = data_dir("sf0.01")
    scores_df = friends.friend_link_model(spark, folder)
    expected_sql = f"""
        WITH early AS (SELECT * FROM ({friends_sql.EDGES}) WHERE listed_at < DATE '2025-03-24')
        SELECT a.person, b.person, count(*) FROM early a JOIN early b USING (friend)
        WHERE a.person <> b.person AND (a.person, b.person) NOT IN (SELECT (person, friend) FROM early) GROUP BY ALL"""
    assert_rows(scores_df.drop("score"), run_sql(folder, expected_sql))

    edges = set(run_sql(folder, f"SELECT person, friend FROM ({friends_sql.EDGES})"))
    scores_pdf = scores_df.toPandas()
    is_positive = np.array(
        [pair in edges for pair in zip(scores_pdf.person, scores_pdf.candidate)]
    )
    roc_auc = (
        scores_pdf.score.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2
    ) / (~is_positive).sum()
    assert is_positive.sum() >= 100 and scores_pdf.score.between(0, 1).all()
    assert roc_auc >= 0.8


def test_english_score_model_beats_mean_baseline(spark):
    folder = data_dir("sf0.1")
    predictions_df = cells.english_score_model(spark, folder)
    expected_sql = f"""
        SELECT row_key, if(english <= 100, english, NULL), row_key[-1] IN ('0', '5')
        FROM ({cells_sql.CELLS_TO_RECORDS}) WHERE chinese <= 100 AND math <= 100 AND physics <= 100"""
    assert_rows(predictions_df.drop("predicted"), run_sql(folder, expected_sql))

    labelled_pdf = predictions_df.toPandas().dropna()
    test_pdf = labelled_pdf[labelled_pdf.held_out]
    training_mean = labelled_pdf[~labelled_pdf.held_out].english.mean()
    error, baseline_error = (
        np.linalg.norm(test_pdf.english - pred)
        for pred in (test_pdf.predicted, training_mean)
    )
    assert error <= 0.7 * baseline_error


def test_score_model_handles_collinear_features_and_clips_predictions(spark):
    df = create_local_df(
        spark,
        [(10, 10, 5, 20), (20, 20, 5, 40), (90, 90, 5, None)],
        "a int, b int, c int, y int",
    )
    assert_rows(
        df.select(fit_score_model(df, ["a", "b", "c"], "y")),
        [(20.0,), (40.0,), (100.0,)],
    )


def test_mixture_has_higher_log_likelihood_than_single_gaussian(spark, folder):
    sample = np.array(run_sql(folder, f"SELECT x, y FROM ({points_sql.POINTS})"))
    rows = rows_of(points.point_mixture(spark, folder))
    components = [
        (weight, (x, y), np.array([[xx, xy], [xy, yy]]))
        for _, weight, x, y, xx, yy, xy in rows
    ]
    assert [row[0] for row in sorted(rows, key=lambda row: row[2:4])] == list(range(9))
    assert sum(weight for weight, _, _ in components) == pytest.approx(1)
    assert all(
        np.linalg.eigvalsh(covariance).min() > 0 for _, _, covariance in components
    )
    single_gaussian = [(1, sample.mean(axis=0), np.cov(sample.T, bias=True))]
    assert (
        mean_log_density(sample, components)
        >= mean_log_density(sample, single_gaussian) + 0.5
    )


def test_recommended_k_matches_number_of_well_separated_clusters(spark):
    corners = np.repeat([[0, 0], [0, 100], [100, 0], [100, 100]], 60, axis=0)
    sample = corners + np.random.default_rng(0).normal(size=corners.shape)
    rows = rows_of(
        compare_cluster_counts(
            create_local_df(spark, sample.tolist(), "x double, y double"), range(2, 8)
        )
    )
    within_cluster_sse = 60 * sample.reshape(4, 60, 2).var(axis=1).sum()
    assert [(k, cost) for k, cost, _, recommended in rows if recommended] == [
        (4, pytest.approx(within_cluster_sse))
    ]


def test_exactly_one_k_is_recommended_for_edge_case_points(spark, odd_dir):
    k_values, costs, _, recommended = zip(
        *rows_of(points.kmeans_choose_k(spark, odd_dir))
    )
    assert k_values == tuple(range(3, 22, 3)) and sum(recommended) == 1
    assert list(costs) == sorted(costs, reverse=True)


def test_auto_init_is_independent_of_partitioning(spark):
    df = create_local_df(
        spark,
        np.random.default_rng(1).uniform(0, 20, (5000, 2)).tolist(),
        "x double, y double",
    )
    first, second = (
        fit_kmeans_auto_init(df.repartition(n_partitions), 7) for n_partitions in (3, 7)
    )
    assert (
        first.sizes.tolist() == second.sizes.tolist()
        and first.centers == pytest.approx(second.centers)
    )


def test_point_models_handle_all_duplicate_points(spark):
    duplicates_df = spark.range(50).select(F.lit(3.0).alias("x"), F.lit(4.0).alias("y"))
    assert np.isfinite(rows_of(fit_mixture(duplicates_df, 3))).all()
    assert Counter(fit_kmeans_auto_init(duplicates_df, 3).sizes.tolist()) == {
        50: 1,
        0: 2,
    }


@pytest.mark.parametrize(
    "query",
    [
        words.file_clusters,
        words.corpus_topics,
        words.file_folder_model,
        friends.friend_link_model,
        cells.english_score_model,
    ],
)
def test_models_handle_edge_case_and_empty_tables(
    spark, hot, odd_dir, empty_dir, query
):
    edge_case_df = query(spark, odd_dir)
    empty_df = query(spark, empty_dir)
    rows = rows_of(edge_case_df)
    assert rows and all(row[-1] is not None for row in rows)
    assert empty_df.dtypes == edge_case_df.dtypes and not rows_of(empty_df)
