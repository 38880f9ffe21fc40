"""Predefined queries that run each operator over a full table from a directory of Parquet tables.

``documents`` has ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``. ``labels`` has ``doc_id`` and ``quality``.
``pages`` has ``page_id``, ``url`` and ``html``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.llm.language_id import fit_language_model, identify_languages
from tallyweave.llm.licenses import scan_licenses
from tallyweave.llm.mixing import mix_sources
from tallyweave.llm.packing import pack_documents, unpack_sequences
from tallyweave.llm.quality_model import fit_quality_model, score_quality
from tallyweave.llm.quality_rules import apply_quality_rules
from tallyweave.llm.simhash import find_near_duplicate_groups
from tallyweave.llm.substring_dedup import find_duplicate_substrings
from tallyweave.llm.token_files import TokenStore
from tallyweave.llm.tokenizing import Vocabulary
from tallyweave.llm.warc import read_archives, write_archives
from tallyweave.operators.sizing import repartition_small_scan
from tallyweave.sources.files import escape_glob
from tallyweave.workspace import new_scratch_path

QUALITY_SCORE_THRESHOLD = 0.3
BASE_RULES = ["too_short", "repeated_words"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents. A small single-file scan is repartitioned across cores, with a deterministic row order."""
    scan = read_table(spark, data_dir, "documents")
    repartitioned = repartition_small_scan(scan)
    return (
        scan
        if repartitioned is scan
        else repartitioned.sortWithinPartitions("doc_id", "text")
    )


def load_packing_vocabulary() -> Vocabulary:
    return Vocabulary.load("word_bpe_49k.json", end_id=1)


def _in_fold(fold: int, n_folds: int) -> Column:
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document. One third are excluded from training and flagged ``held_out``."""
    held_out = _in_fold(1, 3)
    model = fit_language_model(
        read_table(spark, data_dir, "documents").filter(~held_out)
    )
    predictions = identify_languages(read_documents(spark, data_dir), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "n_switches"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch, with each source's share of the text proportional to the square root of its size."""
    return mix_sources(read_table(spark, data_dir, "documents"), exponent=0.5)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the lowest id in its connected component of near duplicates."""
    groups = find_near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents tightly into 2,048-token sequences and return each piece's position and token id checksum."""
    pieces = unpack_sequences(
        pack_documents(
            read_documents(spark, data_dir),
            load_packing_vocabulary(),
            capacity=2048,
            max_slack=32,
        )
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per license match, with the matched text. A document with no match gets a row of nulls."""
    matches = scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id", F.inline_outer("licenses")
    )
    return matches.withColumnsRenamed({"start": "span_start", "end": "span_end"})


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's substrings of 50+ bytes that duplicate an earlier document, and hash the remainder."""
    return find_duplicate_substrings(
        read_table(spark, data_dir, "documents"), length=50
    ).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        "n_removed",
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document. The labels of the ``held_out`` fifth are excluded from training."""
    documents = read_documents(spark, data_dir)
    held_out = _in_fold(0, 5)
    model = fit_quality_model(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (
        (F.col("score") >= QUALITY_SCORE_THRESHOLD).cast("int").alias("predicted")
    )
    return score_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the quality rules each document fails. ``base_failed`` flags those that are too short or too repetitive."""
    evaluated = apply_quality_rules(read_documents(spark, data_dir))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    base_failed = F.arrays_overlap("failed_rules", F.lit(BASE_RULES)).alias(
        "base_failed"
    )
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return evaluated.select("doc_id", *count_columns, base_failed, "kept", failed_rules)


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids to a store, and read back each document's position, length and checksum."""
    store = TokenStore(spark, new_scratch_path(spark, "tokens"))
    store.write(
        read_table(spark, data_dir, "documents"),
        Vocabulary.load("byte_bpe_50k.json", end_id=2),
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC in 8 KB segments, and read back each record's type and full payload size and digest."""
    archive_path = new_scratch_path(spark, "archives")
    write_archives(
        repartition_small_scan(read_table(spark, data_dir, "pages")),
        archive_path,
        segment_bytes=8192,
        chunk_bytes=4096,
    )
    payload_columns = F.length("payload").cast("bigint").alias("payload_bytes"), F.sha1(
        "payload"
    ).alias("payload_digest")
    return read_archives(spark, archive_path).select(
        "page_id", *payload_columns, "record_type", "refers_to"
    )
