"""DuckDB SQL equivalents of the word queries."""

_TOKEN_PATTERN = r"'[^ \t\n\r\f]+'"
_STRIP_CHARS_PATTERN = r"'[0-9\p{P}]'"
_CLEANED_TOKENS = f"regexp_extract_all(regexp_replace(lower(line_text), {_STRIP_CHARS_PATTERN}, '', 'g'), {_TOKEN_PATTERN})"
_IS_STOP_WORD = "EXISTS (SELECT 1 FROM stop_entries WHERE stop_word = word)"

_TOKENS_CTE = f"tokens AS (SELECT line_id, unnest(regexp_extract_all(line_text, {_TOKEN_PATTERN})) AS word FROM corpus_lines)"

_LONG_TOKENS_CTE = f"""
long_tokens AS (
    SELECT * FROM (
        SELECT line_id, file_path, written_at, arrived_at, unnest({_CLEANED_TOKENS}) AS word FROM corpus_lines
    ) WHERE length(word) >= 3
)"""

_WORDS_CTE = f"{_LONG_TOKENS_CTE}, words AS (SELECT * FROM long_tokens WHERE NOT {_IS_STOP_WORD})"

_ARCHIVE_CTE = r"""
archive AS (
    SELECT file_path, split_part(line_text, chr(9), 1) AS word, split_part(line_text, chr(9), 2)::BIGINT AS n
    FROM count_lines WHERE regexp_full_match(line_text, '[^\t]+\t[0-9]{1,10}')
)"""

TOKEN_OCCURRENCES = f"WITH {_TOKENS_CTE} SELECT * FROM tokens"

LONG_TOKEN_OCCURRENCES = f"WITH {_LONG_TOKENS_CTE} SELECT * FROM long_tokens"

WORD_OCCURRENCES = f"WITH {_WORDS_CTE} SELECT * FROM words"

WORD_COUNT = f"WITH {_TOKENS_CTE} SELECT word, count(*) AS n FROM tokens GROUP BY word"

TOP_WORDS = f"""
WITH {_WORDS_CTE}
SELECT row_number() OVER (ORDER BY count(*) DESC, word) AS rank, word, count(*) AS n
FROM words GROUP BY word QUALIFY rank <= 100
"""

TOP_WORDS_KEEP_CASE = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, word) AS rank, word, count(*) AS n
FROM (
    SELECT unnest(regexp_extract_all(regexp_replace(line_text, {_STRIP_CHARS_PATTERN}, '', 'g'), {_TOKEN_PATTERN})) AS word
    FROM corpus_lines
)
WHERE length(word) >= 3 GROUP BY word QUALIFY rank <= 100
"""

SUM_BY_KEY = f"""
WITH {_ARCHIVE_CTE} SELECT word, sum(n)::BIGINT AS n, count(DISTINCT file_path) AS n_files FROM archive GROUP BY word
"""

SEQUENCE_FILE_COUNTS = (
    f"SELECT word, n, n <= 2147483647 AS exported FROM ({SUM_BY_KEY})"
)

RANK_WORDS = f"""
WITH {_WORDS_CTE}, counts AS (SELECT word, count(*) AS n FROM words GROUP BY word)
SELECT row_number() OVER by_count AS rank, n, word, sum(n) OVER by_count / sum(n) OVER () AS coverage
FROM counts WINDOW by_count AS (ORDER BY n DESC, word)
"""

STRIP_PATTERNS = """
WITH RECURSIVE patterns AS (SELECT row_number() OVER (ORDER BY line_no) AS step, regex_text FROM skip_patterns),
stripped AS (
    SELECT 0::BIGINT AS step, line_id, line_text AS cleaned, length(line_text) AS n_before FROM corpus_lines
    UNION ALL
    SELECT p.step, line_id, regexp_replace(cleaned, regex_text, '', 'g'), n_before
    FROM stripped s JOIN patterns p ON p.step = s.step + 1
)
SELECT line_id, cleaned, n_before - length(cleaned) AS n_removed
FROM stripped WHERE step = (SELECT count(*) FROM patterns)
"""

COUNT_INPUT_WORDS = f"""
WITH {_TOKENS_CTE},
cleaned AS (SELECT regexp_replace(lower(word), {_STRIP_CHARS_PATTERN}, '', 'g') AS word FROM tokens),
judged AS (SELECT length(word) AS size, {_IS_STOP_WORD} AS stopped FROM cleaned)
SELECT (SELECT count(*) FROM corpus_lines) AS n_lines, count(*) AS n_tokens,
       count(*) FILTER (size = 0) AS n_emptied, count(*) FILTER (size IN (1, 2)) AS n_short,
       count(*) FILTER (size >= 3 AND stopped) AS n_stopped, count(*) FILTER (size >= 3 AND NOT stopped) AS n_kept
FROM judged
"""

WORD_COUNTS_UPSERT = f"""
WITH {_TOKENS_CTE}, {_ARCHIVE_CTE}
SELECT word, sum(n_archived)::BIGINT AS n_archived, sum(n)::BIGINT AS n
FROM (SELECT word, n AS n_archived, n FROM archive UNION ALL SELECT word, 0, 1 FROM tokens) GROUP BY word
"""

WORD_KEYNESS = f"""
WITH sides AS (SELECT word, n - n_archived AS a, n_archived AS b FROM ({WORD_COUNTS_UPSERT})),
sized AS (SELECT *, sum(a) OVER () AS size_a, sum(b) OVER () AS size_b, a * size_b - b * size_a AS excess FROM sides)
SELECT word, a AS n, b AS n_archived,
       -- 2 atanh(d / (2e + d)) is ln(1 + d / e), and stays accurate for a tiny d.
       4 * sign(excess) * (a * atanh(excess / (2 * size_a * (a + b) + excess))
                           + if(b = 0, 0, b * atanh(-excess / (2 * size_b * (a + b) - excess)))) AS keyness
FROM sized WHERE a > 0
"""

TOP_WORDS_PER_FILE = f"""
WITH {_WORDS_CTE}
SELECT file_path, row_number() OVER (PARTITION BY file_path ORDER BY count(*) DESC, word) AS rank,
       word, count(*) AS n
FROM words GROUP BY file_path, word QUALIFY rank <= 10
"""

WORD_FILE_INDEX = f"""
WITH {_WORDS_CTE}
SELECT word, file_path, count(*) AS n, count(DISTINCT line_id) AS n_lines, min(line_id) AS first_line_id,
       count(*) OVER (PARTITION BY word) AS n_files
FROM words GROUP BY word, file_path
"""

FILE_KEYWORDS = f"""
WITH postings AS ({WORD_FILE_INDEX}),
weighted AS (SELECT *, n * ln((SELECT count(DISTINCT file_path) FROM postings) / n_files) AS weight FROM postings)
SELECT file_path, row_number() OVER (PARTITION BY file_path ORDER BY weight DESC, word) AS rank, word, n, weight
FROM weighted QUALIFY rank <= 5
"""

WORD_COLLOCATIONS = f"""
WITH lines AS (SELECT row_number() OVER () AS line, {_CLEANED_TOKENS} AS pieces FROM corpus_lines),
placed AS (SELECT line, unnest(pieces) AS word, generate_subscripts(pieces, 1) AS place FROM lines),
pairs AS (
    SELECT word AS first_word, lead(word) OVER (PARTITION BY line ORDER BY place) AS second_word
    FROM placed WHERE length(word) >= 3 AND NOT {_IS_STOP_WORD}
),
counts AS (SELECT first_word, second_word, count(*) AS n FROM pairs WHERE second_word IS NOT NULL GROUP BY ALL)
SELECT first_word, second_word, n,
       n * sum(n) OVER () / (sum(n) OVER (PARTITION BY first_word) * sum(n) OVER (PARTITION BY second_word)) AS lift
FROM counts QUALIFY n >= 5
"""

STOP_LIST_AUDIT = f"""
WITH {_LONG_TOKENS_CTE}, counts AS (SELECT word, count(*) AS n FROM long_tokens GROUP BY word)
SELECT line_no, stop_word, coalesce(n, 0) AS n_removed,
       CASE WHEN coalesce(stop_word, '') = '' THEN 'empty'
            WHEN regexp_replace(lower(stop_word), {_STRIP_CHARS_PATTERN}, '', 'g') <> stop_word
                 OR NOT regexp_full_match(stop_word, {_TOKEN_PATTERN}) THEN 'unmatchable'
            WHEN length(stop_word) < 3 THEN 'short'
            WHEN n IS NULL THEN 'unused'
            ELSE 'used' END AS status
FROM stop_entries LEFT JOIN counts ON word = stop_word
"""

WORD_VARIANTS = f"""
WITH forms AS (
    SELECT regexp_replace(lower(raw.word), {_STRIP_CHARS_PATTERN}, '', 'g') AS word, raw.word AS form, n AS n_form
    FROM ({WORD_COUNT}) raw
)
SELECT word, sum(n_form)::BIGINT AS n, count(*) AS n_forms,
       first(form ORDER BY n_form DESC, form) AS top_form, max(n_form) AS n_top_form
FROM forms WHERE length(word) >= 3 AND NOT {_IS_STOP_WORD} GROUP BY word
"""

WEEKLY_RANK_CHANGES = f"""
WITH {_WORDS_CTE},
counts AS (
    SELECT date_trunc('week', written_at)::DATE AS week_start, word, count(*) AS n
    FROM words WHERE written_at IS NOT NULL GROUP BY ALL
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY n DESC, word) AS rank FROM counts)
SELECT this.week_start, this.rank, this.word, this.n, past.rank AS previous_rank, coalesce(past.n, 0) AS previous_n
FROM ranked this LEFT JOIN ranked past ON past.word = this.word AND past.week_start = this.week_start - 7
WHERE this.rank <= 100
"""

STREAM_WORD_COUNT = f"""
SELECT word, count(*) AS n
FROM (
    SELECT unnest(regexp_extract_all(line_text, {_TOKEN_PATTERN})) AS word
    FROM (SELECT DISTINCT line_id, line_text FROM corpus_lines)
)
GROUP BY word
"""

STREAM_DAILY_TOP_WORDS = f"""
WITH {_WORDS_CTE},
counts AS (
    SELECT written_at::DATE AS day, word, count(*) AS n
    FROM words WHERE written_at >= arrived_at - INTERVAL 1 HOUR GROUP BY ALL
)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY n DESC, word) AS rank, word, n
FROM counts QUALIFY rank <= 10
"""

STOP_LIST_EXTEND = f"""
WITH {_WORDS_CTE},
shares AS (
    SELECT word, count(*) AS n_here, n_here / sum(count(*)) OVER (PARTITION BY word) AS of_word,
           sum(count(*)) OVER (PARTITION BY file_path) / sum(count(*)) OVER () AS of_all
    FROM words GROUP BY word, file_path
),
judged AS (
    SELECT word, sum(n_here)::BIGINT AS n, sum(least(of_word, of_all)) AS evenness, round(evenness, 9) >= 0.5 AS added
    FROM shares GROUP BY word
),
placed AS (SELECT *, row_number() OVER (PARTITION BY added ORDER BY n DESC, word) AS place FROM judged)
SELECT word, n, evenness, added, if(added OR place > 100, NULL, place) AS rank FROM placed
"""
