"""Individual stages of the main jobs, for inspecting intermediate results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.functions import ids, text
from tallyweave.jobs import cells as cell_jobs
from tallyweave.jobs import kmeans as kmeans_jobs
from tallyweave.operators import cells, friends, students, words
from tallyweave.operators.kmeans import PointSet, cluster_totals
from tallyweave.operators.nearest import label
from tallyweave.operators.words import WordRules
from tallyweave.plans import inputs
from tallyweave.sources import friend_files, point_files, replay, word_files
from tallyweave.sources import text as text_files
from tallyweave.sources.cell_table import CellTable
from tallyweave.sources.tables import create_local_df
from tallyweave.workspace import new_scratch_path, new_scratch_table_name


def _compute_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.count_words(
        inputs.load_corpus(spark, data_dir), inputs.load_word_rules(spark, data_dir)
    )


def _read_line_text(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    return text_files.read_lines(spark, paths).select("line_text")


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus lines from a directory of text files, as the word jobs do."""
    return _read_line_text(
        spark, replay.stage_text_folder(inputs.table(spark, data_dir, "corpus_lines"))
    )


def fold_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each line to lowercase."""
    return inputs.table(spark, data_dir, "corpus_lines").select(
        "line_id", text.fold_case("line_text").alias("cleaned")
    )


def strip_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove ASCII digits from each line."""
    lines = inputs.table(spark, data_dir, "corpus_lines")
    return lines.select("line_id", text.strip_digits("line_text").alias("cleaned"))


def strip_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove Unicode punctuation from each line."""
    lines = inputs.table(spark, data_dir, "corpus_lines")
    return lines.select("line_id", text.strip_punctuation("line_text").alias("cleaned"))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw token with the ID of its source line."""
    return words.tokenize(inputs.load_corpus(spark, data_dir), keep=["line_id"])


def filter_min_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned tokens that have at least three code points."""
    return words.extract_clean_tokens(
        inputs.load_corpus(spark, data_dir), WordRules(), keep=["line_id"]
    )


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out stop words using a stop list read from a text file."""
    stop_list_path = replay.stage_text_folder(
        inputs.table(spark, data_dir, "stop_entries"), "stop_word"
    )
    rules = WordRules(word_files.read_stop_words(spark, stop_list_path))
    return words.words(inputs.load_corpus(spark, data_dir), rules, keep=["line_id"])


def swap_key_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word counts with the count column first, as input to the ranking stage."""
    return _compute_word_counts(spark, data_dir).select("n", "word")


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the word counts by word in ascending byte order."""
    return _compute_word_counts(spark, data_dir).orderBy("word")


def sort_by_count_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the word counts by descending frequency."""
    return _compute_word_counts(spark, data_dir).orderBy(*words.frequency_order())


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 100 most frequent words directly from the table, without writing a report."""
    return words.get_top_words(_compute_word_counts(spark, data_dir), 100)


def write_kv_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the word counts as key-value text and return the output lines."""
    output_dir = new_scratch_path(spark, "counts")
    word_files.write_counts(_compute_word_counts(spark, data_dir), output_dir)
    return _read_line_text(spark, output_dir)


def write_ranked_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ranked word report and return the output lines."""
    output_dir = new_scratch_path(spark, "report")
    word_files.write_ranked_report(top_k(spark, data_dir), output_dir)
    return _read_line_text(spark, output_dir)


def union_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the friend list lines from several directories, as the common-friends job does."""
    return _read_line_text(
        spark, replay.stage_text_folders(inputs.table(spark, data_dir, "friend_lines"))
    )


def clean_id_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct, non-empty IDs after each line's last comma as a sorted, comma-separated string."""
    cleaned_ids = ids.clean_id_list(
        ids.split_ids(F.substring_index("line_text", ",", -1))
    )
    return inputs.table(spark, data_dir, "friend_lines").select(
        "line_id", F.array_join(cleaned_ids, ",").alias("ids")
    )


def explode_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the friend lists into edges keyed by friend, with one row per line that lists the friend."""
    return inputs.load_friend_edges(spark, data_dir).select("friend", "person")


def read_inverted_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the inverted lists and read them back as edges."""
    output_dir = new_scratch_path(spark, "lists")
    friend_files.write_inverted_lists(
        friends.build_inverted_lists(inputs.load_friend_edges(spark, data_dir)),
        output_dir,
    )
    return friend_files.read_inverted_lists(spark, output_dir).select(
        "friend", F.explode("persons").alias("person")
    )


def collect_common_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's common friends directly from the table, without writing text files."""
    common_friends_df = friends.common_friends(
        inputs.load_friend_edges(spark, data_dir)
    )
    return common_friends_df.withColumn("friends", F.array_join("friends", ","))


def write_common_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the common-friends report and return the output lines."""
    output_dir = new_scratch_path(spark, "shared")
    edges = friends.build_edge_table(inputs.load_friend_edges(spark, data_dir))
    friend_files.write_common_friends(edges, output_dir)
    return _read_line_text(spark, output_dir)


def squared_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each point's squared distance to the first saved center."""
    first_center = inputs.load_saved_centers(spark, data_dir)[:1]
    return label(inputs.points(spark, data_dir), first_center).select(
        "line_id", "squared_distance"
    )


def nearest_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each point to its nearest center, using centers read from a text snapshot."""
    centers = point_files.read_centers(
        spark, replay.stage_ordered_text(inputs.table(spark, data_dir, "center_lines"))
    )
    return label(inputs.points(spark, data_dir), centers).select(
        "line_id", "x", "y", "cluster"
    )


def update_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one k-means iteration from the saved centers and return the updated centers."""
    centers = inputs.load_saved_centers(spark, data_dir)
    update = cluster_totals(inputs.points(spark, data_dir), [centers])[0].move(centers)
    return create_local_df(spark, update.rows(), kmeans_jobs.UPDATE_SCHEMA)


def write_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two k-means iterations from the saved centers and read back the ``Data0`` and ``Data1`` snapshots."""
    output_dir = new_scratch_path(spark, "iterations")
    with PointSet(inputs.points(spark, data_dir)) as cached_points:
        kmeans_jobs.save_iterations(
            cached_points,
            inputs.load_saved_centers(spark, data_dir),
            range(2),
            output_dir,
        )
    return kmeans_jobs.build_history_df(
        spark, kmeans_jobs.read_iterations(spark, output_dir, range(2))
    )


def write_labelled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the points labeled with their nearest saved center and return the output lines."""
    output_dir = new_scratch_path(spark, "labels")
    point_files.write_labels(
        label(
            inputs.points(spark, data_dir), inputs.load_saved_centers(spark, data_dir)
        ),
        output_dir,
    )
    return _read_line_text(spark, output_dir)


def _create_student_table(spark: SparkSession, records: DataFrame) -> CellTable:
    table = CellTable(spark, new_scratch_table_name(spark, "students"))
    cell_jobs.load_students(
        table, records, students.INITIAL_FAMILIES, students.INITIAL_FIELDS
    )
    return table


def cells_create_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load a student table, and return the cell count per column family."""
    table = _create_student_table(
        spark, inputs.table(spark, data_dir, "student_records")
    )
    return cell_jobs.compute_family_usage(table).select("col_family", "n_cells")


def cells_add_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the English column to a loaded student table and return the ``Courses`` family as records."""
    records = inputs.table(spark, data_dir, "student_records")
    table = _create_student_table(spark, records)
    table.apply("english", students.student_records_to_puts(records, ["english"]))
    course_columns = {
        field: students.COLUMNS[field]
        for field in [*students.INITIAL_COURSES, "english"]
    }
    return cells.cells_to_records(table.cells("Courses"), course_columns).drop(
        "n_other"
    )
