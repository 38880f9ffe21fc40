"""Word count reports: inverted index, TF-IDF, collocations, spelling variants and weekly trends."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyweave.functions.calendar import week_start
from tallyweave.functions.text import has_separator, tokens
from tallyweave.operators.ordering import add_row_numbers, top_k
from tallyweave.operators.skew import join_by_frequency, salted_join
from tallyweave.operators.words import (
    WordRules,
    frequency_order,
    extract_clean_tokens,
    count_tokens,
    count_words,
    get_top_words,
    count_within_files,
)
from tallyweave.settings import INLINE_STOP_WORDS
from tallyweave.workspace import materialize


def _with_document_frequency(postings: DataFrame) -> DataFrame:
    document_frequency = materialize(
        postings.groupBy("word").agg(F.count("*").alias("n_files"))
    )
    return join_by_frequency(postings, document_frequency, "word", "n_files")


def build_inverted_index(lines: DataFrame, rules: WordRules) -> DataFrame:
    """Return one row per word and file, with ``n``, ``n_lines``, ``first_line_id`` and the word's ``n_files``.

    Rows that share a ``line_id`` must be exact duplicates. Counting the duplicates first shuffles each line once,
    whereas a distinct count of lines per word would shuffle every token with its file name.
    """
    return _with_document_frequency(
        materialize(
            count_within_files(lines, lambda df: _build_line_postings(df, rules))
        )
    )


def _build_line_postings(lines: DataFrame, rules: WordRules) -> DataFrame:
    distinct_lines = lines.groupBy("line_id", "file_path", "line_text").agg(
        F.count("*").alias("copies")
    )
    # Sort by path, since runs of the same value compress well when stored.
    sorted_lines = distinct_lines.sortWithinPartitions("file_path")
    # Sorting makes repeats of a word adjacent, so only its first occurrence in a line counts toward n_lines.
    sorted_tokens = sorted_lines.withColumn(
        "tokens", F.sort_array(tokens(rules.clean("line_text")))
    )
    word_with_previous = F.inline(
        F.arrays_zip("tokens", F.array_prepend("tokens", ""))
    ).alias("word", "previous")
    occurrences = sorted_tokens.select(
        "line_id", "file_path", "copies", word_with_previous
    )
    postings = (
        occurrences.filter(rules.long_enough("word"))
        .groupBy("word", "file_path")
        .agg(
            F.sum("copies").alias("n"),
            F.count_if(F.col("word") != F.col("previous")).alias("n_lines"),
            F.min("line_id").alias("first_line_id"),
        )
    )
    return rules.without_stop_words(postings)


def extract_keywords_by_file(
    lines: DataFrame, rules: WordRules, k: int = 5
) -> DataFrame:
    """Return each file's top ``k`` words by TF-IDF, computed as ``n * ln(files / files with the word)``."""
    postings = materialize(count_words(lines, rules, by=["file_path"]))
    total_files = postings.agg(F.count_distinct("file_path")).scalar()
    weighted = _with_document_frequency(postings).withColumn(
        "weight", F.col("n") * F.ln(total_files / F.col("n_files"))
    )
    keywords = top_k(weighted, [F.desc("weight"), "word"], k, ["file_path"])
    return keywords.select("file_path", "rank", "word", "n", "weight")


def extract_bigrams(lines: DataFrame, rules: WordRules) -> DataFrame:
    """Return ``first_word`` and ``second_word`` for each pair of consecutive words in a line.

    A small stop list is applied as an array filter, which needs no shuffle. A large one is anti-joined with
    the exploded tokens, which are then paired using a window over each line.
    """
    stop_words = _collect_small_stop_list(rules)
    line_tokens = tokens(rules.clean("line_text"))
    if stop_words is not None:
        valid_words = F.filter(
            line_tokens, lambda word: rules.long_enough(word) & ~word.isin(stop_words)
        )
        bigrams = lines.select(valid_words.alias("kept")).selectExpr(
            "inline(arrays_zip(kept, slice(kept, 2, size(kept))))"
        )
    else:
        lines_with_id = materialize(
            lines.select(F.monotonically_increasing_id().alias("line"), "line_text")
        )
        exploded = lines_with_id.select(
            "line", F.posexplode(line_tokens).alias("position", "word")
        )
        bigrams = rules.without_stop_words(
            exploded.filter(rules.long_enough("word"))
        ).select(
            "word", F.lead("word").over(Window.partitionBy("line").orderBy("position"))
        )
    return bigrams.toDF("first_word", "second_word").filter(
        F.col("second_word").isNotNull()
    )


def _collect_small_stop_list(rules: WordRules) -> list[str] | None:
    if rules.stop_words is None:
        return []
    limit = INLINE_STOP_WORDS.get(rules.stop_words.sparkSession)
    rows = rules.stop_words.select("word").dropna().limit(limit + 1).collect()
    return sorted({row.word for row in rows}) if len(rows) <= limit else None


def find_collocations(
    lines: DataFrame, rules: WordRules, min_count: int = 5
) -> DataFrame:
    """Return the bigrams that occur at least ``min_count`` times, with ``n`` and ``lift``.

    Lift is the ratio of the observed count to the count expected if the two words were independent.
    """
    bigrams = extract_bigrams(lines, rules)
    counts = materialize(
        bigrams.groupBy("first_word", "second_word").agg(F.count("*").alias("n"))
    )
    word_positions = F.array(
        F.struct(F.col("first_word").alias("word"), F.lit(True).alias("leads")),
        F.struct(F.col("second_word").alias("word"), F.lit(False).alias("leads")),
    )
    exploded = counts.select("*", F.inline(word_positions))
    marginal_counts = exploded.groupBy("word", "leads").agg(F.sum("n").alias("margin"))
    frequent = salted_join(
        exploded.filter(F.col("n") >= min_count), marginal_counts, ["word", "leads"]
    )
    total_bigrams = counts.agg(F.sum("n").cast("double")).scalar()
    marginal_products = frequent.groupBy("first_word", "second_word", "n").agg(
        F.product("margin").alias("margins")
    )
    return marginal_products.withColumn(
        "lift", F.col("n") * total_bigrams / F.col("margins")
    ).drop("margins")


def audit_stop_list(
    lines: DataFrame, stop_list: DataFrame, rules: WordRules = WordRules()
) -> DataFrame:
    """Add ``n_removed`` and ``status`` to each entry in the ``stop_word`` column of a stop list.

    The status is ``empty``, ``unmatchable`` (cannot equal any cleaned token), ``short`` (already removed by
    the minimum length filter), ``unused`` or ``used``.
    """
    stop_word = F.col("stop_word")
    counts = (
        extract_clean_tokens(lines, rules)
        .groupBy("word")
        .agg(F.count("*").alias("n_removed"))
    )
    matched_counts = counts.join(
        stop_list.select(stop_word.alias("word")), "word", "left_semi"
    )
    status = (
        F.when(stop_word.isNull() | (stop_word == ""), "empty")
        .when(
            (rules.clean(stop_word) != stop_word) | has_separator(stop_word),
            "unmatchable",
        )
        .when(~rules.long_enough(stop_word), "short")
        .when(F.col("n_removed") == 0, "unused")
        .otherwise("used")
    )
    audited = (
        stop_list.join(matched_counts, stop_word == F.col("word"), "left")
        .drop("word")
        .fillna({"n_removed": 0})
    )
    return audited.withColumn("status", status)


def find_spelling_variants(lines: DataFrame, rules: WordRules) -> DataFrame:
    """Return each word's count ``n``, its number of raw spellings ``n_forms``, and its most frequent spelling."""
    forms = count_tokens(lines).select(
        rules.clean("word").alias("word"), F.col("word").alias("form"), "n"
    )
    most_frequent = F.min(F.struct((-F.col("n")).alias("rarity"), "form"))
    variants = forms.groupBy("word").agg(
        F.sum("n").alias("n"),
        F.count("*").alias("n_forms"),
        most_frequent["form"].alias("top_form"),
        F.max("n").alias("n_top_form"),
    )
    return rules.without_stop_words(variants.filter(rules.long_enough("word")))


def compute_weekly_rank_changes(
    lines: DataFrame, rules: WordRules, k: int = 100
) -> DataFrame:
    """Return the top ``k`` words per week of ``written_at``, with their rank and count in the previous week.

    The previous rank is exact even outside the top ``k``. To limit the sort, each previous week's vocabulary is
    filtered to words at least as frequent as the least frequent word whose rank is needed.
    """
    dated_lines = lines.filter(F.col("written_at").isNotNull()).withColumn(
        "week_start", week_start("written_at")
    )
    counts = materialize(count_words(dated_lines, rules, by=["week_start"]))
    top_words = materialize(get_top_words(counts, k, by=["week_start"]))

    previous_counts = counts.withColumn("week_start", F.date_add("week_start", 7))
    matched_counts = previous_counts.join(
        top_words, ["week_start", "word"], "left_semi"
    )
    min_counts = matched_counts.groupBy("week_start").agg(F.min("n").alias("floor"))
    candidates = salted_join(previous_counts, min_counts, ["week_start"]).filter(
        F.col("n") >= F.col("floor")
    )
    ranked = add_row_numbers(
        candidates, frequency_order(), "previous_rank", ["week_start"]
    )

    previous_ranks = ranked.select(
        "week_start", "word", "previous_rank", F.col("n").alias("previous_n")
    )
    joined = top_words.join(previous_ranks, ["week_start", "word"], "left").fillna(
        {"previous_n": 0}
    )
    return joined.select(
        "week_start", "rank", "word", "n", "previous_rank", "previous_n"
    )


def keyness(counts: DataFrame, archive: DataFrame) -> DataFrame:
    """Compare each word's count ``n`` with its count ``n_archived`` in an archive of reference corpora.

    ``keyness`` is Dunning's log-likelihood ratio, negated where the word's relative frequency is lower in
    ``counts`` than in the archive.
    """
    combined = counts.selectExpr("word", "n", "0 AS n_archived").union(
        archive.selectExpr("word", "0", "n")
    )
    merged = materialize(
        combined.groupBy("word").agg(
            F.sum("n").alias("n"), F.sum("n_archived").alias("n_archived")
        )
    )
    n_corpus = F.col("n")
    n_archive = F.col("n_archived")
    corpus_size, archive_size = (
        merged.agg(F.sum(column).cast("double")).scalar()
        for column in (n_corpus, n_archive)
    )
    cross_diff = n_corpus * archive_size - n_archive * corpus_size

    def llr_term(observed: Column, size: Column, diff: Column) -> Column:
        # Use log1p: for a much larger corpus, observed / expected is so close to 1 that log would lose precision.
        return F.when(
            observed > 0,
            2 * observed * F.log1p(F.try_divide(diff, size * (n_corpus + n_archive))),
        ).otherwise(0.0)

    llr = llr_term(n_corpus, corpus_size, cross_diff) + llr_term(
        n_archive, archive_size, -cross_diff
    )
    return merged.filter(n_corpus > 0).withColumn("keyness", F.signum(cross_diff) * llr)


def evenness(lines: DataFrame, rules: WordRules) -> DataFrame:
    """Return ``n`` and ``evenness`` per ``word``, where 1 means it is distributed in proportion to file size.

    Evenness is the sum over files of the minimum of the file's share of the word and its share of all words.
    This equals one minus the deviation of proportions (Gries, 2008).
    """
    postings = materialize(count_words(lines, rules, by=["file_path"]))
    file_totals = materialize(
        postings.groupBy("file_path").agg(F.sum("n").alias("n_file"))
    )
    word_totals = postings.groupBy("word").agg(F.sum("n").alias("n_word"))
    with_totals = salted_join(
        salted_join(postings, file_totals, ["file_path"]),
        word_totals,
        ["word"],
        like=postings,
    )
    overlap = F.least(
        F.col("n") / F.col("n_word"),
        F.col("n_file") / file_totals.agg(F.sum("n_file")).scalar(),
    )
    by_word = with_totals.withColumn("overlap", overlap).groupBy("word")
    return by_word.agg(F.sum("n").alias("n"), F.sum("overlap").alias("evenness"))
