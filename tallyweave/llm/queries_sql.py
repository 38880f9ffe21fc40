"""DuckDB equivalents of the predefined corpus queries that can be expressed in SQL."""

from tallyweave.llm.text_statistics import STOP_WORDS

QUALITY_VERDICTS = rf"""
WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(whole, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts),
windows AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS eight
    FROM placed
),
repeated AS (
    SELECT doc_id, place FROM windows WHERE len(eight) = 8 QUALIFY count(*) OVER (PARTITION BY doc_id, eight) > 1
),
covered AS (SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(8) AS steps(step) GROUP BY doc_id),
counts AS (
    SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
        len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words,
        greatest(n_words, 1) AS per_word, greatest(word_chars, 1) AS per_char, greatest(len(lines), 1) AS per_line,
        len(regexp_extract_all(whole, '\p{{Lu}}')) AS capitals,
        len(regexp_extract_all(whole, '[^\pL\pM\x20\x09-\x0D]')) AS non_letters,
        len(list_filter(words, lambda word: list_contains({list(STOP_WORDS)}, lower(word)))) AS stop_words,
        len(list_filter(lines, lambda line: regexp_matches(line, '^[[:space:]]*[-*•][[:space:]]'))) AS bullets,
        len(list_filter(lines, lambda line: regexp_matches(line, '(\.\.\.|…)[[:space:]]*$'))) AS ellipses
    FROM parts LEFT JOIN covered USING (doc_id)
),
judged AS (
    SELECT *, concat_ws(',',
        CASE WHEN n_words < 20 THEN 'too_short' END,
        CASE WHEN word_chars NOT BETWEEN 3 * per_word AND 12 * per_word THEN 'word_length' END,
        CASE WHEN 100 * n_symbols > 10 * per_word THEN 'symbols' END,
        CASE WHEN 100 * capitals > 40 * per_char THEN 'capitals' END,
        CASE WHEN 100 * non_letters > 30 * per_char THEN 'non_letters' END,
        CASE WHEN 100 * stop_words < 2 * per_word THEN 'few_stop_words' END,
        CASE WHEN 100 * n_repeat_words > 30 * per_word THEN 'repeated_words' END,
        CASE WHEN 100 * n_dup_lines > 30 * per_line THEN 'repeated_lines' END,
        CASE WHEN 100 * bullets > 90 * per_line THEN 'bullet_lines' END,
        CASE WHEN 100 * ellipses > 30 * per_line THEN 'ellipsis_lines' END) AS failed_rules
    FROM counts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed, failed_rules = '' AS kept, failed_rules
FROM judged
"""

ARCHIVED_PAGES = """
WITH grouped AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY coalesce(html, '')) AS last_id
    FROM pages
),
judged AS (SELECT *, strlen(payload) >= 1000 AND page_id IS DISTINCT FROM last_id AS is_revisit FROM grouped)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(is_revisit, 'revisit', 'response') AS record_type, if(is_revisit, last_id, NULL) AS refers_to
FROM judged
"""
