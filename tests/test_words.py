"""Tests for word jobs, file formats and sketches. All sample text is synthetic."""

import datetime
import math
from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tallyweave.jobs import words as jobs
from tallyweave.operators import word_reports, word_sketches, words
from tallyweave.operators.words import WordRules
from tallyweave.plans import inputs, steps, words_sql
from tallyweave.plans import words as plans
from tallyweave.session import session_settings
from tallyweave.settings import FREQUENT_KEY_BYTES
from tallyweave.sources import replay, word_files
from tallyweave.sources.tables import create_local_df
from tallyweave.sources.text import read_lines
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_rows,
    counting_rows,
    data_dir,
    run_sql,
    get_executed_plan,
    rows_of,
    stopping_before,
    read_output_lines,
    write_lines,
)

SAMPLE_LINES = ["The cat, the CAT; I'll go", "well-known r2d2x a+b 2020 ...", ""]


def make_lines_df(spark, *texts):
    return create_local_df(
        spark, [("f", text) for text in texts], "file_path string, line_text string"
    )


def test_count_table_is_unquoted_and_sorted_across_part_files(spark, tmp_path):
    tokens = [
        '"quoted"',
        "back\\slash",
        "Zebra",
        "apple",
        "ｚ",
        "\U0001f33f",
        "a\x0bb",
        "a\xa0b",
        *map(str, range(40)),
    ]
    write_lines(tmp_path / "in" / "a.txt", [" ".join(tokens), "apple\tapple\x0capple"])
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        jobs.word_count(spark, tmp_path / "in", tmp_path / "out")
    counts = Counter(tokens + ["apple"] * 3)
    assert len(list((tmp_path / "out").glob("part-*"))) > 1
    assert read_output_lines(tmp_path / "out") == [
        f"{word}\t{counts[word]}" for word in sorted(counts, key=str.encode)
    ]


def test_replacing_existing_output_requires_overwrite(spark, tmp_path):
    first_path = write_lines(tmp_path / "a.txt", ["one"])
    second_path = write_lines(tmp_path / "b.txt", ["two"])
    jobs.word_count(spark, first_path, tmp_path / "out")
    with pytest.raises(FileExistsError):
        jobs.word_count(spark, second_path, tmp_path / "out")
    assert read_output_lines(tmp_path / "out") == ["one\t1"]
    jobs.word_count(spark, [first_path, second_path], tmp_path / "out", overwrite=True)
    assert read_output_lines(tmp_path / "out") == ["one\t1", "two\t1"]


def test_rejects_output_path_containing_input(spark, tmp_path):
    input_path = write_lines(tmp_path / "in" / "a.txt", ["precious"])
    for source, output in [
        (input_path, tmp_path),
        (tmp_path / "*", tmp_path / "in"),
        (input_path, f"file:{tmp_path}/x/../in/"),
    ]:
        with pytest.raises(ValueError, match="must not hold"):
            jobs.word_count(spark, source, output, overwrite=True)
    assert (tmp_path / "in" / "a.txt").exists()


def test_ranked_report_writes_single_file_and_leaves_no_temp_files(spark, tmp_path):
    input_path = write_lines(tmp_path / "text", SAMPLE_LINES)
    stop_list = write_lines(tmp_path / "stop", ["the", "I'll"])
    jobs.top_words(spark, input_path, tmp_path / "out", stop_list=stop_list)
    assert read_output_lines(tmp_path / "out") == [
        "1\tcat times: 2",
        "2\ta+b times: 1",
        "3\till times: 1",
        "4\trdx times: 1",
        "5\twellknown times: 1",
    ]
    assert len(list((tmp_path / "out").glob("part-*"))) == 1
    assert sorted(path.name for path in tmp_path.iterdir()) == ["out", "stop", "text"]


def test_ranked_report_options(spark, tmp_path):
    input_path = write_lines(tmp_path / "text", SAMPLE_LINES)
    patterns_path = write_lines(tmp_path / "patterns", ["-known", "'ll"])
    options = {
        "pattern_list": patterns_path,
        "lowercase": False,
        "min_length": 1,
        "k": 3,
    }
    assert_rows(
        jobs.top_words(spark, input_path, tmp_path / "out", **options),
        [(1, "CAT", 1), (2, "I", 1), (3, "The", 1)],
    )


def test_unreadable_stop_list_fails_before_writing_output(spark, tmp_path):
    with pytest.raises(AnalysisException):
        jobs.top_words(
            spark,
            write_lines(tmp_path / "text", SAMPLE_LINES),
            tmp_path / "out",
            stop_list=tmp_path / "missing",
        )
    assert not (tmp_path / "out").exists()


def test_invalid_pattern_fails_fast(spark):
    with pytest.raises(ValueError, match="invalid pattern"):
        words.strip_patterns(make_lines_df(spark), ["fine", "(unclosed"])


def test_long_pattern_list_is_applied_in_order(spark):
    # Each pattern can match only after the previous one has been applied.
    patterns = [f"^{number};" for number in range(400)]
    line = "".join(f"{number};" for number in range(400)) + "end"
    assert_rows(
        words.strip_patterns(make_lines_df(spark, line, None), patterns).select(
            "cleaned"
        ),
        [("end",), (None,)],
    )


def test_malformed_count_lines_are_quarantined_with_a_reason(spark, tmp_path):
    reason_by_line = {
        None: "blank",
        "": "blank",
        "a": "no_tab",
        "a\tb\t1": "extra_tab",
        "\t1": "no_word",
        "a\t-1": "bad_count",
    }
    jobs.merge_counts(
        make_lines_df(spark, "b\t9999999999", "a\t0", "b\t1", *reason_by_line),
        tmp_path / "out",
        tmp_path / "bad",
    )
    assert read_output_lines(tmp_path / "out") == ["a\t0", "b\t10000000000"]
    assert_rows(
        spark.read.parquet(str(tmp_path / "bad")).drop("file_path"),
        reason_by_line.items(),
    )


def test_sequence_file_has_text_keys_and_int_values(spark, tmp_path):
    counts = [("﻿odd\x00\U0001f33f", word_files.INT32_MAX), ("zero", 0)]
    word_files.write_sequence_file(
        create_local_df(spark, counts, word_files.COUNTS_SCHEMA), tmp_path / "seq"
    )
    header = next((tmp_path / "seq").glob("part-*")).read_bytes()
    assert (
        header.startswith(b"SEQ")
        and b"io.Text" in header
        and b"io.IntWritable" in header
    )
    assert_rows(word_files.read_sequence_file(spark, tmp_path / "seq"), counts)


def test_sequence_file_rejects_int32_overflow(spark, tmp_path):
    with pytest.raises(Exception, match="does not fit 32 bits"):
        word_files.write_sequence_file(
            create_local_df(spark, [("big", 2**31)], word_files.COUNTS_SCHEMA),
            tmp_path / "s",
        )


def test_count_table_resumes_after_failure_and_skips_duplicate_batches(
    spark, table_name
):
    archive_df = create_local_df(
        spark, [("a", 5), ("a", 1), ("z", 0)], word_files.COUNTS_SCHEMA
    )
    batches = [
        ("one", make_lines_df(spark, "a b")),
        ("two", make_lines_df(spark, "b c")),
        ("one", make_lines_df(spark, "a b")),
    ]
    with stopping_before("lines-two"), pytest.raises(Stopped):
        jobs.update_count_table(table_name, archive_df, batches)
    expected = [("a", 6, 7), ("b", 0, 2), ("c", 0, 1), ("z", 0, 0)]
    assert_rows(jobs.update_count_table(table_name, archive_df, batches), expected)


def test_totals_match_written_counts(spark, tmp_path):
    rules = WordRules(
        create_local_df(spark, [("the",), ("the",), (None,)], "word string")
    )
    totals_df = jobs.count_with_totals(
        make_lines_df(spark, *SAMPLE_LINES, None), rules, tmp_path / "out"
    )
    assert_rows(totals_df, [(4, 11, 2, 1, 2, 6)])
    assert (
        word_files.read_counts(spark, tmp_path / "out").agg(F.sum("n")).first()[0] == 6
    )


def test_collocations_match_sql_and_bigram_extraction_avoids_shuffle(spark, odd_dir):
    assert_matches_sql(
        plans.word_collocations(spark, odd_dir), odd_dir, words_sql.WORD_COLLOCATIONS
    )
    bigrams_df = word_reports.extract_bigrams(
        make_lines_df(spark, "one a two, two", "three"), WordRules()
    )
    assert_rows(bigrams_df, [("one", "two"), ("two", "two")])
    assert "Exchange" not in get_executed_plan(bigrams_df)


def test_top_words_shuffles_once_and_reads_one_column(spark):
    folder = data_dir("sf0.001")
    counts_df = words.count_words(
        inputs.table(spark, folder, "corpus_lines"),
        inputs.load_word_rules(spark, folder),
    )
    plan = get_executed_plan(words.get_top_words(counts_df, 100))
    assert plan.count("Exchange hashpartitioning") == 1
    for expected_fragment in (
        "partial_count",
        "TakeOrderedAndProject",
        "ReadSchema: struct<line_text:string>",
    ):
        assert expected_fragment in plan


def test_vocabulary_estimates_are_within_tolerance(spark, folder):
    occurrences = run_sql(
        folder, f"SELECT arrived_at::DATE, word FROM ({words_sql.WORD_OCCURRENCES})"
    )
    rows = rows_of(plans.approx_vocabulary(spark, folder))
    assert [row[:2] for row in rows] == sorted(
        Counter(day for day, _ in occurrences).items()
    )
    cumulative_words = set()
    for day, _, daily_estimate, cumulative_estimate in rows:
        daily_words = {
            word for arrival_date, word in occurrences if arrival_date == day
        }
        cumulative_words |= daily_words
        assert daily_estimate == pytest.approx(len(daily_words), rel=0.05, abs=2)
        assert cumulative_estimate == pytest.approx(
            len(cumulative_words), rel=0.05, abs=2
        )


def test_estimates_date_range_vocabulary_from_stored_sketches(spark, odd_dir, tmp_path):
    jobs.summarize_vocabulary(
        inputs.load_corpus(spark, odd_dir),
        inputs.load_word_rules(spark, odd_dir),
        tmp_path / "days",
    )
    sketches_df = spark.read.parquet(str(tmp_path / "days"))
    for start_date, end_date in [
        ("2025-03-05", "2025-03-07"),
        ("2024-01-01", "2024-01-31"),
    ]:
        date_range_sql = f"({words_sql.WORD_OCCURRENCES}) WHERE arrived_at::DATE BETWEEN '{start_date}' AND '{end_date}'"
        estimate_df = word_sketches.estimate_vocabulary_between(
            sketches_df, *map(datetime.date.fromisoformat, (start_date, end_date))
        )
        assert_rows(
            estimate_df,
            run_sql(
                odd_dir, f"SELECT count(*), count(DISTINCT word) FROM {date_range_sql}"
            ),
        )


def test_frequent_word_estimates_are_within_error_bounds(spark, folder):
    counts = dict(
        run_sql(
            folder,
            f"SELECT word, count(*) FROM ({words_sql.WORD_OCCURRENCES}) GROUP BY word",
        )
    )
    total = sum(counts.values())
    frequent_words = rows_of(plans.approx_frequent_words(spark, folder))
    assert {word for word, n in counts.items() if n >= total / 1000} <= {
        row[0] for row in frequent_words
    }
    for word, estimate, n_total in frequent_words:
        assert n_total == total
        assert total / 2000 <= counts[word] <= estimate <= counts[word] + total / 2000


def test_sketches_return_no_rows_for_empty_corpus(spark, empty_dir):
    assert_rows(plans.approx_frequent_words(spark, empty_dir), [])
    assert_rows(plans.approx_vocabulary(spark, empty_dir), [])


def test_sorted_queries_return_rows_in_order(spark, odd_dir):
    by_word = steps.sort_by_key(spark, odd_dir).collect()
    by_count = steps.sort_by_count_desc(spark, odd_dir).collect()
    assert len(by_word) > 10 and by_word == sorted(
        by_word, key=lambda row: row.word.encode()
    )
    assert by_count == sorted(by_word, key=lambda row: -row.n)


@pytest.mark.parametrize("order", [1, -1])
def test_staging_and_writing_preserve_leading_zero_width_no_break_space(
    spark, tmp_path, order
):
    texts = ["\ufeffa", " \ufeffa \ufeff"][::order]
    lines_df = create_local_df(
        spark, [("f/1", text) for text in texts], "file_path string, line_text string"
    ).coalesce(1)
    counts_df = jobs.word_count(
        spark, replay.stage_text_folder(lines_df), tmp_path / "counts"
    )
    assert_rows(counts_df, [("\ufeff", 1), ("\ufeffa", 2)])
    assert_rows(
        read_lines(spark, replay.stage_text_folders(lines_df)).select("line_text"),
        zip(texts),
    )


def test_keyness_matches_hand_computed_values(spark):
    # Both corpora have ten tokens, so half of each word's occurrences are expected in each corpus.
    counts_df = create_local_df(
        spark,
        [("same", 4), ("more", 3), ("less", 1), ("new", 2)],
        word_files.COUNTS_SCHEMA,
    )
    archive_df = create_local_df(
        spark,
        [("same", 1), ("same", 3), ("more", 1), ("less", 3), ("old", 2)],
        counts_df.schema,
    )
    log_likelihood = 2 * (3 * math.log(3 / 2) + math.log(1 / 2))
    expected = [
        ("same", 4, 4, 0.0),
        ("more", 3, 1, log_likelihood),
        ("less", 1, 3, -log_likelihood),
        ("new", 2, 0, 4 * math.log(2)),
    ]
    assert_rows(word_reports.keyness(counts_df, archive_df), expected)


def test_extended_stop_list_reproduces_ranked_report(spark, tmp_path):
    rows = [(name, f"the very {name} {name}") for name in ("ant", "bee", "cow")]
    lines_df = create_local_df(spark, rows, "file_path string, line_text string")
    rules = WordRules(
        word_files.read_stop_words(spark, write_lines(tmp_path / "old", ["the"]))
    )
    jobs.extend_stop_list(lines_df, rules, tmp_path / "new", tmp_path / "report", k=2)
    assert read_output_lines(tmp_path / "new") == ["the", "very"]
    jobs.top_words(
        spark,
        replay.stage_text_folder(lines_df),
        tmp_path / "again",
        stop_list=tmp_path / "new",
        k=2,
    )
    assert (
        read_output_lines(tmp_path / "report")
        == read_output_lines(tmp_path / "again")
        == ["1\tant times: 2", "2\tbee times: 2"]
    )


def test_build_file_index_avoids_shuffling_index_rows(spark, tmp_path):
    vocabulary = [
        f"w{first}{second}" for first in "abcdefghij" for second in "abcdefghij"
    ]
    rows = [(line_id, f"file{line_id}", " ".join(vocabulary)) for line_id in range(200)]
    lines_df = create_local_df(
        spark, rows, "line_id bigint, file_path string, line_text string"
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
    ), counting_rows(spark) as row_counts:
        index_df = jobs.build_file_index(lines_df, WordRules(), str(tmp_path / "index"))
    assert_rows(
        index_df,
        [
            (word, path, 1, 1, line_id, 200)
            for line_id, path, _ in rows
            for word in vocabulary
        ],
    )
    assert row_counts["shuffled"] < len(rows) * len(vocabulary) / 4


@pytest.mark.parametrize("room", [0, 300])
def test_file_index_includes_rare_words_excluded_from_broadcast(
    spark, hot, odd_dir, room
):
    with session_settings(spark, {FREQUENT_KEY_BYTES.key: room}):
        assert_matches_sql(
            plans.word_file_index(spark, odd_dir), odd_dir, words_sql.WORD_FILE_INDEX
        )
