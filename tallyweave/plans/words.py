"""Word queries over ``corpus_lines``, ``stop_entries``, ``skip_patterns`` and ``count_lines``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.functions.text import get_top_level_dir
from tallyweave.jobs import words as jobs
from tallyweave.models.files import predict_labels
from tallyweave.models.topics import cluster_files, fit_topic_model
from tallyweave.operators import word_reports, word_sketches, words
from tallyweave.operators.skew import salted_join
from tallyweave.plans import inputs
from tallyweave.sources import replay
from tallyweave.streaming import words as streams
from tallyweave.workspace import materialize, new_scratch_path, new_scratch_table_name

# Directory containing the files that have not been classified yet.
UNFILED = "inbox"


def _build_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.count_words(
        inputs.load_corpus(spark, data_dir),
        inputs.load_word_rules(spark, data_dir),
        by=["file_path"],
    )


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw tokens in the corpus text files and write a sorted count table."""
    corpus_dir = replay.stage_text_folder(inputs.table(spark, data_dir, "corpus_lines"))
    return jobs.word_count(spark, corpus_dir, new_scratch_path(spark, "counts"))


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the 100 most frequent words in the corpus text files after cleaning and stop-word removal."""
    corpus_dir = replay.stage_text_folder(inputs.table(spark, data_dir, "corpus_lines"))
    stop_list_path = replay.stage_text_folder(
        inputs.table(spark, data_dir, "stop_entries"), "stop_word"
    )
    return jobs.top_words(
        spark, corpus_dir, new_scratch_path(spark, "report"), stop_list=stop_list_path
    )


def top_words_keep_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the 100 most frequent words without lowercasing or stop-word removal."""
    corpus_dir = replay.stage_text_folder(inputs.table(spark, data_dir, "corpus_lines"))
    return jobs.top_words(
        spark, corpus_dir, new_scratch_path(spark, "report"), lowercase=False
    )


def sum_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the archived count files into one count table."""
    lines = inputs.table(spark, data_dir, "count_lines")
    return jobs.merge_counts(
        lines, new_scratch_path(spark, "counts"), new_scratch_path(spark, "rejected")
    )


def sequence_file_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the merged archive as a SequenceFile and read it back, quarantining counts that overflow 32 bits."""
    counts = words.sum_counts(inputs.load_archived_counts(spark, data_dir))
    return jobs.export_counts(
        counts, new_scratch_path(spark, "sequence"), new_scratch_path(spark, "rejected")
    )


def rank_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the full vocabulary by frequency, with the cumulative corpus coverage at each rank."""
    counts = words.count_words(
        inputs.load_corpus(spark, data_dir), inputs.load_word_rules(spark, data_dir)
    )
    return words.rank_vocabulary(counts)


def strip_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all matches of a list of regular expressions from each line."""
    stripped = words.strip_patterns(
        inputs.load_corpus(spark, data_dir), inputs.skip_patterns(spark, data_dir)
    )
    return stripped.select("line_id", "cleaned", "n_removed")


def count_input_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned word counts and report how many tokens each rule dropped."""
    lines = inputs.load_corpus(spark, data_dir)
    rules = inputs.load_word_rules(spark, data_dir)
    return jobs.count_with_totals(lines, rules, new_scratch_path(spark, "counts"))


def word_counts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a count table from the archived counts and upsert the corpus counts in weekly batches."""
    batches = replay.split_into_weekly_batches(
        inputs.load_corpus(spark, data_dir).select("line_text", "arrived_at")
    )
    return jobs.update_count_table(
        new_scratch_table_name(spark, "counts"),
        inputs.load_archived_counts(spark, data_dir),
        batches,
    )


def top_words_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most frequent words in each file."""
    return words.get_top_words(_build_postings(spark, data_dir), 10, by=["file_path"])


def word_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an inverted index mapping each word to the files that contain it."""
    lines = inputs.table(spark, data_dir, "corpus_lines")
    rules = inputs.load_word_rules(spark, data_dir)
    return jobs.build_file_index(lines, rules, new_scratch_path(spark, "index"))


def file_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the top five keywords of each file by TF-IDF."""
    return word_reports.extract_keywords_by_file(
        inputs.load_corpus(spark, data_dir), inputs.load_word_rules(spark, data_dir)
    )


def word_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score bigrams by lift, the ratio of observed to expected frequency."""
    return word_reports.find_collocations(
        inputs.load_corpus(spark, data_dir), inputs.load_word_rules(spark, data_dir)
    )


def stop_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many tokens each stop list entry removes and which entries can never match."""
    stop_entries = inputs.table(spark, data_dir, "stop_entries")
    return word_reports.audit_stop_list(
        inputs.load_corpus(spark, data_dir), stop_entries
    )


def stop_list_extend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the stop list with words evenly distributed across files, and regenerate the ranked report."""
    lines = inputs.load_corpus(spark, data_dir)
    rules = inputs.load_word_rules(spark, data_dir)
    return jobs.extend_stop_list(
        lines,
        rules,
        new_scratch_path(spark, "stop-list"),
        new_scratch_path(spark, "report"),
    )


def word_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw spellings that normalize to each word, and report the most frequent one."""
    return word_reports.find_spelling_variants(
        inputs.load_corpus(spark, data_dir), inputs.load_word_rules(spark, data_dir)
    )


def weekly_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each week's top 100 words with their rank and count in the previous week."""
    return word_reports.compute_weekly_rank_changes(
        inputs.load_corpus(spark, data_dir), inputs.load_word_rules(spark, data_dir)
    )


def word_keyness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how over- or underrepresented each raw token is in the corpus relative to the archived corpora."""
    counts = words.count_tokens(inputs.load_corpus(spark, data_dir))
    return word_reports.keyness(counts, inputs.load_archived_counts(spark, data_dir))


def approx_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily vocabulary size and growth from stored daily sketches."""
    lines = inputs.load_corpus(spark, data_dir)
    rules = inputs.load_word_rules(spark, data_dir)
    sketches = jobs.summarize_vocabulary(
        lines, rules, new_scratch_path(spark, "sketches")
    )
    return word_sketches.estimate_vocabulary_growth(sketches)


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters (at least 0.1% of all words) using memory independent of the vocabulary size."""
    return word_sketches.estimate_frequent_words(
        inputs.load_corpus(spark, data_dir), inputs.load_word_rules(spark, data_dir)
    )


def file_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the files into six clusters by word usage."""
    return cluster_files(materialize(_build_postings(spark, data_dir)), k=6)


def corpus_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a six-topic model and return each file's topic distribution with each topic's top words."""
    return fit_topic_model(materialize(_build_postings(spark, data_dir)), k=6)


def file_folder_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the folder of new and unlabeled files, training on labeled files from before the final week."""
    lines = inputs.table(spark, data_dir, "corpus_lines")
    age_flags = lines.groupBy("file_path").agg(
        F.bool_or(inputs.arrived_before(inputs.LAST_WEEK_START)).alias("is_old")
    )
    postings = materialize(
        salted_join(
            _build_postings(spark, data_dir), age_flags, ["file_path"], like=lines
        )
    )
    folder = get_top_level_dir("file_path")
    is_training = F.col("is_old") & (folder != UNFILED)
    predictions = predict_labels(
        postings.filter(is_training).withColumn("label", folder),
        postings.filter(~is_training),
    )
    return predictions.select(
        "file_path",
        folder.alias("folder"),
        F.col("predicted").alias("predicted_folder"),
    )


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running token counts over the corpus stream, deduplicating redelivered lines."""
    lines = replay.as_stream(inputs.table(spark, data_dir, "corpus_lines"))
    table_name = new_scratch_table_name(spark, "counts")
    checkpoint_dir = new_scratch_path(spark, "checkpoint")
    return streams.start_word_count_stream(lines, table_name, checkpoint_dir).finish()


def stream_daily_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each day's ten most frequent words over the corpus stream, excluding late-arriving lines."""
    lines = replay.as_stream(inputs.table(spark, data_dir, "corpus_lines"))
    table_name = new_scratch_table_name(spark, "ranking")
    checkpoint_dir = new_scratch_path(spark, "checkpoint")
    return streams.start_daily_top_words_stream(
        lines, inputs.load_word_rules(spark, data_dir), table_name, checkpoint_dir
    ).finish()
