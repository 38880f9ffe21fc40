"""Schema of the student table (column families and qualifiers) and typed views of its cells."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.functions.numbers import score, parse_small_integer
from tallyweave.operators import cells
from tallyweave.operators.skew import salted_join

INITIAL_FAMILIES = ["Description", "Courses", "Home"]
FAMILIES = [*INITIAL_FAMILIES, "Contact"]

# Maps each student record field to its (column family, qualifier).
COLUMNS = {
    "full_name": ("Description", "Name"),
    "height": ("Description", "Height"),
    "chinese": ("Courses", "Chinese"),
    "math": ("Courses", "Math"),
    "physics": ("Courses", "Physics"),
    "english": ("Courses", "English"),
    "province": ("Home", "Province"),
    "email": ("Contact", "Email"),
}
INITIAL_FIELDS = ["full_name", "height", "chinese", "math", "physics", "province"]
INITIAL_COURSES = ["chinese", "math", "physics"]
NUMERIC_FIELDS = ["height", *INITIAL_COURSES, "english"]


def student_records_to_puts(records: DataFrame, fields: list[str]) -> DataFrame:
    """Convert the given fields of student records to puts. The highest ``record_id`` takes precedence."""
    return cells.records_to_puts(
        records, {field: COLUMNS[field] for field in fields}, seq="record_id"
    )


def get_field_cells(log: DataFrame, fields: list[str]) -> DataFrame:
    """Return the current cells for the given fields. Puts to other columns are filtered out at the scan."""
    predicate = F.lit(False)
    for field in fields:
        predicate |= cells.is_column(*COLUMNS[field])
    return cells.get_current_cells(cells.filter_log_to_cells(log, predicate))


def build_typed_records(log: DataFrame) -> DataFrame:
    """Return one typed record per row key.

    Numeric cells that cannot be parsed as small integers become null and are counted in ``n_unreadable``.
    """
    parsed_cols = {field: parse_small_integer(F.col(field)) for field in NUMERIC_FIELDS}
    n_unreadable = sum(
        (F.col(field).isNotNull() & parsed.isNull()).cast("int")
        for field, parsed in parsed_cols.items()
    )
    typed_cols = (
        parsed_cols.get(field, F.col(field)).alias(field) for field in COLUMNS
    )
    records = cells.cells_to_records(cells.get_current_cells(log), COLUMNS)
    return records.select(
        "row_key", *typed_cols, n_unreadable.alias("n_unreadable"), "n_other"
    )


def scores(log: DataFrame, courses: list[str]) -> DataFrame:
    """Return an integer score column per course for each ``row_key``. Missing or invalid scores are null."""
    records = cells.cells_to_records(
        get_field_cells(log, courses), {course: COLUMNS[course] for course in courses}
    )
    return records.select(
        "row_key", *(score(F.col(course)).alias(course) for course in courses)
    )


def course_stats_by_province(log: DataFrame) -> DataFrame:
    """Compute the count, mean, exact median, min and max of valid scores per ``province`` and ``course``."""
    provinces = get_field_cells(log, ["province"]).select(
        "row_key", F.col("cell_value").alias("province")
    )
    course_cells = cells.get_current_cells(
        cells.filter_log_to_cells(log, F.col("col_family") == "Courses")
    )
    course_scores = course_cells.select(
        "row_key",
        F.col("qualifier").alias("course"),
        score(F.col("cell_value")).alias("score"),
    )
    # Pre-aggregate into a histogram, which has at most 101 rows per group regardless of the number of students.
    histogram = (
        salted_join(course_scores.dropna(), provinces, ["row_key"], like=log)
        .groupBy("province", "course", "score")
        .count()
    )
    return histogram.groupBy("province", "course").agg(
        F.sum("count").alias("n"),
        (F.sum(F.col("score") * F.col("count")) / F.sum("count")).alias("mean_score"),
        F.percentile("score", 0.5, F.col("count")).alias("median_score"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
    )
