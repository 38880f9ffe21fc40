"""Readers and writers for stop words, pattern lists, word counts, ranked reports and SequenceFiles."""

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.sources.files import Paths
from tallyweave.sources.text import (
    STATUS_OK,
    read_lines,
    read_config_lines,
    write_key_values,
)

COUNTS_SCHEMA = "word string, n bigint"
INT32_MAX = 2**31 - 1
MAX_PATTERNS = 10_000


def read_stop_words(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read stop words verbatim, one per line, into a ``word`` column. Raise if the input is missing."""
    return read_lines(spark, paths).select(F.col("line_text").alias("word"))


def read_patterns(spark: SparkSession, path: str) -> list[str]:
    """Read regular expressions, one per line, in the order they are applied."""
    return read_config_lines(spark, path, MAX_PATTERNS)


def parse_count_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate ``word<TAB>count`` lines, adding ``status``, ``word`` and ``n`` columns.

    The status is the first match among ``blank``, ``no_tab``, ``extra_tab``, ``no_word``, ``bad_count``
    (anything but 1 to 10 ASCII digits) and ``ok``.
    """
    text = F.col("line_text")
    word = F.substring_index(text, "\t", 1)
    count = F.substring_index(text, "\t", -1)
    status = (
        F.when(text.rlike(r"\A[^\t]+\t[0-9]{1,10}\z"), STATUS_OK)
        .when(text.isNull() | (text == ""), "blank")
        .when(~text.contains("\t"), "no_tab")
        .when(F.substring_index(text, "\t", 2) != text, "extra_tab")
        .when(word == "", "no_word")
        .otherwise("bad_count")
    )
    is_valid = F.col("status") == STATUS_OK
    return lines.withColumn("status", status).withColumns(
        {
            "word": F.when(is_valid, word),
            "n": F.when(is_valid, count.try_cast("bigint")),
        }
    )


def write_counts(counts: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``word<TAB>n`` lines sorted by word in ascending byte order."""
    write_key_values(counts, "word", "n", path, mode, order=["word"])


def read_counts(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read the output of :func:`write_counts` as ``word`` and ``n``."""
    return read_lines(spark, paths).select(
        F.substring_index("line_text", "\t", 1).alias("word"),
        F.substring_index("line_text", "\t", -1).cast("bigint").alias("n"),
    )


def write_ranked_report(
    top_words: DataFrame, path: str, mode: str = "errorifexists"
) -> None:
    """Write a top-k list as a single file of ``rank<TAB>word times: n`` lines in rank order."""
    report = top_words.repartition(1).sortWithinPartitions("rank")
    write_key_values(
        report, "rank", F.concat("word", F.lit(" times: "), "n"), path, mode
    )


def read_ranked_report(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read the output of :func:`write_ranked_report` as ``rank``, ``word`` and ``n``."""
    fields = F.split("line_text", "[\t ]")
    return read_lines(spark, paths).select(
        fields[0].cast("bigint").alias("rank"),
        fields[1].alias("word"),
        fields[3].cast("bigint").alias("n"),
    )


def write_sequence_file(counts: DataFrame, path: str) -> None:
    """Write counts as a SequenceFile with text keys and 32-bit values. The write fails if a count overflows."""
    int32_count = F.col("n").try_cast("int")
    overflow_error = F.raise_error(
        F.concat(F.lit("count does not fit 32 bits: "), "word")
    )
    pairs = counts.select(
        "word", F.when(int32_count.isNull(), overflow_error).otherwise(int32_count)
    )
    spark = counts.sparkSession
    pair_rdd = getattr(pairs._jdf, "as")(_get_tuple_encoder(spark)).rdd()
    factories = _get_scala_object(spark, "org.apache.spark.WritableFactory")
    writer = _get_scala_object(
        spark, "org.apache.spark.rdd.RDD"
    ).rddToSequenceFileRDDFunctions(
        pair_rdd,
        *_get_class_tags(spark),
        factories.stringWritableFactory(),
        factories.intWritableFactory(),
    )
    writer.saveAsSequenceFile(str(path), _get_scala_object(spark, "scala.None"))


def read_sequence_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a SequenceFile of text keys and 32-bit counts as ``word`` and ``n``."""
    sc = spark._jsc.sc()
    converters = _get_scala_object(spark, "org.apache.spark.WritableConverter")
    converter_fns = (
        converters.stringWritableConverterFn(),
        converters.intWritableConverterFn(),
    )
    pair_rdd = sc.sequenceFile(
        str(path), sc.defaultMinPartitions(), *_get_class_tags(spark), *converter_fns
    )
    pairs = DataFrame(
        spark._jsparkSession.createDataset(pair_rdd, _get_tuple_encoder(spark)).toDF(),
        spark,
    )
    return pairs.selectExpr("_1 AS word", "bigint(_2) AS n")


def _get_scala_object(spark: SparkSession, name: str) -> JavaObject:
    """Return a Scala singleton. SequenceFile I/O uses the Scala API because the Python API would pickle every row."""
    return getattr(getattr(spark._jvm, f"{name}$"), "MODULE$")


def _get_class_tags(spark: SparkSession) -> tuple[JavaObject, JavaObject]:
    class_tag = _get_scala_object(spark, "scala.reflect.ClassTag")
    return (
        class_tag.apply(spark._jvm.java.lang.Class.forName("java.lang.String")),
        class_tag.Int(),
    )


def _get_tuple_encoder(spark: SparkSession) -> JavaObject:
    encoders = _get_scala_object(spark, "org.apache.spark.sql.Encoders")
    return encoders.tuple(encoders.STRING(), encoders.INT())
