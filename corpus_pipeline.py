"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except the
last preserve their input columns, including any extra ones. Empty input produces empty output at every stage.

Usage: ``python corpus_pipeline.py TABLES OUTPUT``, or pass the same arguments to ``spark-submit``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.llm.language_id import fit_language_model, filter_by_language
from tallyweave.llm.mixing import mix_sources
from tallyweave.llm.packing import pack_documents
from tallyweave.llm.queries import load_packing_vocabulary, read_documents
from tallyweave.llm.simhash import drop_near_duplicates
from tallyweave.llm.substring_dedup import remove_duplicate_substrings
from tallyweave.session import build_session
from tallyweave.sources.files import validate_output_path
from tallyweave.workspace import IterationCheckpoints, temporary_steps


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with at least half their text in one of the languages learned from the ``lang`` labels.

    Rows whose text is null or contains no letters are dropped. Rows with a null label are scored like any other.
    """
    return filter_by_language(docs, fit_language_model(docs), min_score=0.5)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate repeated rows, exact duplicates and near-duplicates, keeping one row (lowest id) per group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 50 or more bytes that also occur in a document with a lower id, and drop rows left empty.

    ``n_chars`` is recomputed if the column is present.
    """
    deduped_df = remove_duplicate_substrings(docs, length=50).filter(
        F.col("text") != ""
    )
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source (including null) by the square root of its size.

    Upsampled copies of a document keep its id.
    """
    return mix_sources(docs, exponent=0.5, details=False)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into sequences of at most 2,048 tokens. Returns one row per sequence."""
    return pack_documents(docs, load_packing_vocabulary(), capacity=2048).withColumn(
        "doc_ids", F.col("pieces.doc_id")
    )


STAGES = [
    ("language_id", filter_language),
    ("simhash_near_dedup", remove_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("mix_sources", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is checkpointed to shared storage and released once the next checkpoint is written.
    Intermediate results materialized within a stage are cleaned up when that stage finishes.
    """
    docs = read_documents(spark, sf_dir)
    checkpoints = IterationCheckpoints()
    for _, stage in STAGES:
        with temporary_steps(spark):
            docs = checkpoints.store(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new Parquet folder for the sequences")
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    validate_output_path(spark, args.output, overwrite=False)
    run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
