"""Word count jobs. Each job writes its result, raises if any step fails, and returns the rows it wrote.

An existing output directory is rejected before any work starts, unless ``overwrite`` is set.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.operators import words
from tallyweave.operators.sizing import limit_split_size
from tallyweave.operators.word_reports import evenness, build_inverted_index
from tallyweave.operators.word_sketches import build_daily_vocabulary_sketches
from tallyweave.operators.words import WordRules
from tallyweave.sources import word_files
from tallyweave.sources.batch_table import BatchTable
from tallyweave.sources.files import (
    Paths,
    normalize_paths,
    validate_output_path,
    escape_glob,
)
from tallyweave.sources.tables import write_table
from tallyweave.sources.text import filter_valid, quarantine, read_lines, write_lines
from tallyweave.workspace import materialize


def word_count(
    spark: SparkSession, inputs: Paths, output: str, *, overwrite: bool = False
) -> DataFrame:
    """Count the raw tokens in text files and write ``word<TAB>n`` lines sorted by word."""
    mode = validate_output_path(spark, output, overwrite, normalize_paths(inputs))
    word_files.write_counts(words.count_tokens(read_lines(spark, inputs)), output, mode)
    return word_files.read_counts(spark, escape_glob(output))


def top_words(
    spark: SparkSession,
    inputs: Paths,
    output: str,
    *,
    stop_list: str | None = None,
    pattern_list: str | None = None,
    lowercase: bool = True,
    min_length: int = 3,
    k: int = 100,
    overwrite: bool = False,
) -> DataFrame:
    """Write a ranked report of the ``k`` most frequent cleaned words in text files.

    ``stop_list`` is the path to a file of stop words. ``pattern_list`` is the path to a file of regular expressions
    whose matches are removed before cleaning.
    """
    list_paths = [path for path in (stop_list, pattern_list) if path is not None]
    mode = validate_output_path(
        spark, output, overwrite, [*normalize_paths(inputs), *list_paths]
    )
    stop_words = (
        None if stop_list is None else word_files.read_stop_words(spark, stop_list)
    )
    lines = read_lines(spark, inputs)
    if pattern_list is not None:
        stripped = words.strip_patterns(
            lines, word_files.read_patterns(spark, pattern_list)
        )
        lines = stripped.select(F.col("cleaned").alias("line_text"))
    counts = words.count_words(lines, WordRules(stop_words, lowercase, min_length))
    word_files.write_ranked_report(words.get_top_words(counts, k), output, mode)
    return word_files.read_ranked_report(spark, escape_glob(output))


def extend_stop_list(
    lines: DataFrame,
    rules: WordRules,
    stop_list: str,
    report_path: str,
    *,
    min_evenness: float = 0.5,
    k: int = 100,
    overwrite: bool = False,
) -> DataFrame:
    """Add words that are evenly distributed across files to the stop list, and regenerate the ranked report.

    Writes the existing and new stop words to ``stop_list``. Returns every ``word`` with ``n``, ``evenness``,
    whether it was ``added``, and its ``rank`` if it is in the report.
    """
    spark = lines.sparkSession
    stop_word_paths = [] if rules.stop_words is None else rules.stop_words.inputFiles()
    mode = validate_output_path(
        spark, stop_list, overwrite, [report_path, *stop_word_paths]
    )
    validate_output_path(spark, report_path, overwrite, [stop_list, *stop_word_paths])

    scored = materialize(
        evenness(lines, rules).withColumn(
            "added", F.round("evenness", 9) >= min_evenness
        )
    )
    stop_words = scored.filter("added").select("word")
    if rules.stop_words is not None:
        stop_words = rules.stop_words.select("word").dropna().union(stop_words)
    write_lines(stop_words, stop_list, mode)
    ranked = words.get_top_words(scored.filter("NOT added"), k)
    word_files.write_ranked_report(ranked, report_path, mode)
    return scored.join(ranked.drop("n"), "word", "left")


def count_with_totals(
    lines: DataFrame, rules: WordRules, output: str, *, overwrite: bool = False
) -> DataFrame:
    """Write the cleaned word counts, and return a summary row with the number of tokens each rule dropped."""
    mode = validate_output_path(lines.sparkSession, output, overwrite)
    audit = words.audit_tokens(lines, rules)
    word_files.write_counts(audit.counts, output, mode)
    return audit.totals


def merge_counts(
    lines: DataFrame, output: str, rejected_path: str, *, overwrite: bool = False
) -> DataFrame:
    """Merge count file lines into one sorted count table. Malformed lines are quarantined in ``rejected_path``."""
    spark = lines.sparkSession
    mode = validate_output_path(spark, output, overwrite, [rejected_path])
    validate_output_path(spark, rejected_path, overwrite, [output])
    parsed = word_files.parse_count_lines(lines)
    quarantine(parsed, rejected_path, mode)
    merged = materialize(words.merge_count_files(filter_valid(parsed)))
    word_files.write_counts(merged, output, mode)
    return merged


def export_counts(counts: DataFrame, output: str, rejected_path: str) -> DataFrame:
    """Write a count table as a SequenceFile. Counts that overflow int32 go to a table at ``rejected_path`` instead.

    Returns the stored rows of both outputs, distinguished by the ``exported`` flag.
    """
    spark = counts.sparkSession
    validate_output_path(spark, output, False, [rejected_path])
    validate_output_path(spark, rejected_path, False, [output])
    counts = materialize(counts.select("word", "n"))
    fits_int32 = F.col("n") <= word_files.INT32_MAX
    rejected = write_table(counts.filter(~fits_int32), rejected_path)
    word_files.write_sequence_file(counts.filter(fits_int32), output)
    exported = word_files.read_sequence_file(spark, output)
    return exported.withColumn("exported", F.lit(True)).union(
        rejected.withColumn("exported", F.lit(False))
    )


def update_count_table(
    table_path: str, archive: DataFrame, batches: Iterable[tuple[str, DataFrame]]
) -> DataFrame:
    """Add the token counts of named batches of lines to a stored table seeded from ``archive``.

    Batches that are already committed are skipped without being read, so rerunning an interrupted call resumes at
    the first unfinished batch. Returns ``word``, ``n_archived`` and ``n``.
    """
    schema = "word string, n_archived bigint, n bigint"
    table = BatchTable(archive.sparkSession, table_path, schema, merge=_sum_counts)
    table.create()
    table.append("archive", _sum_counts(archive.withColumn("n_archived", F.col("n"))))
    for batch_name, lines in batches:
        table.append(
            f"lines-{batch_name}",
            words.count_tokens(lines).withColumn("n_archived", F.lit(0)),
        )
        table.compact_if_fragmented()
    return table.read()


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("word").agg(
        F.sum("n_archived").alias("n_archived"), F.sum("n").alias("n")
    )


def build_file_index(
    lines: DataFrame, rules: WordRules, output: str, *, overwrite: bool = False
) -> DataFrame:
    """Write the word-to-file inverted index as a table, sorting each output file by word to enable data skipping."""
    mode = validate_output_path(lines.sparkSession, output, overwrite)
    with limit_split_size(lines.sparkSession):
        return write_table(
            build_inverted_index(lines, rules).sortWithinPartitions("word"),
            output,
            mode,
        )


def summarize_vocabulary(
    lines: DataFrame, rules: WordRules, output: str, *, overwrite: bool = False
) -> DataFrame:
    """Write one vocabulary sketch per day, so any date range can be queried without rereading the text."""
    mode = validate_output_path(lines.sparkSession, output, overwrite)
    return write_table(build_daily_vocabulary_sketches(lines, rules), output, mode)
