"""Text file classification. Inputs are postings: rows of ``file_path``, ``word`` and its count ``n``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.operators.skew import salted_join
from tallyweave.workspace import materialize


def predict_labels(training: DataFrame, unlabelled: DataFrame) -> DataFrame:
    """Return each unlabelled file's ``predicted`` label, using multinomial naive Bayes on postings with a ``label``.

    A word's probability given a label is the average of its relative frequency in that label and in the whole
    corpus (Jelinek-Mercer smoothing). With additive smoothing, the long tail of rare words would push every file to
    the largest class. The model is a DataFrame with one row per observed word and label pair, so it covers the full
    vocabulary and is never collected to the driver.

    A file with no known words gets the most common label, or null if the training set is empty.
    """
    label_counts = materialize(
        training.groupBy("label").agg(
            F.sum("n").alias("n_label"), F.count_distinct("file_path").alias("n_files")
        )
    )
    pair_counts = materialize(
        training.groupBy("word", "label").agg(F.sum("n").alias("n_seen"))
    )
    word_counts = pair_counts.groupBy("word").agg(F.sum("n_seen").alias("n_word"))
    counts = salted_join(
        salted_join(pair_counts, label_counts, ["label"]),
        word_counts,
        ["word"],
        like=pair_counts,
    )
    lift = (
        F.col("n_seen")
        / F.col("n_label")
        / F.col("n_word")
        * label_counts.agg(F.sum("n_label")).scalar()
    )
    model = counts.select("word", "label", "n_files", F.log1p(lift).alias("evidence"))

    scores = (
        salted_join(
            unlabelled.select("file_path", "word", "n"), model, ["word"], "left"
        )
        .groupBy("file_path", "label")
        .agg(
            (F.ln(F.max("n_files")) + F.sum(F.col("n") * F.col("evidence"))).alias(
                "score"
            )
        )
    )
    best_labels = scores.groupBy("file_path").agg(
        F.expr("max(struct(score, label)).label AS best")
    )
    most_common_label = label_counts.agg(
        F.expr("min(struct(-n_files, label)).label")
    ).scalar()
    return best_labels.select(
        "file_path", F.coalesce("best", most_common_label).alias("predicted")
    )
