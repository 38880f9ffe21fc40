"""DuckDB SQL equivalents of the individual job stages."""

from tallyweave.plans import cells_sql, friends_sql, points_sql, words_sql

_WORD_COUNTS = (
    f"SELECT word, count(*) AS n FROM ({words_sql.WORD_OCCURRENCES}) GROUP BY word"
)

READ_LINES = "SELECT line_text FROM corpus_lines WHERE line_text IS NOT NULL"

FOLD_CASE = "SELECT line_id, lower(line_text) AS cleaned FROM corpus_lines"

STRIP_DIGITS = "SELECT line_id, regexp_replace(line_text, '[0-9]', '', 'g') AS cleaned FROM corpus_lines"

STRIP_PUNCTUATION = r"SELECT line_id, regexp_replace(line_text, '\p{P}', '', 'g') AS cleaned FROM corpus_lines"

TOKENIZE = words_sql.TOKEN_OCCURRENCES

FILTER_MIN_LENGTH = f"SELECT line_id, word FROM ({words_sql.LONG_TOKEN_OCCURRENCES})"

REMOVE_STOPWORDS = f"SELECT line_id, word FROM ({words_sql.WORD_OCCURRENCES})"

SWAP_KEY_VALUE = f"SELECT n, word FROM ({_WORD_COUNTS})"

SORT_BY_KEY = f"{_WORD_COUNTS} ORDER BY word"

SORT_BY_COUNT_DESC = f"{_WORD_COUNTS} ORDER BY n DESC, word"

TOP_K = words_sql.TOP_WORDS

WRITE_KV_TEXT = f"SELECT word || chr(9) || n AS line_text FROM ({_WORD_COUNTS})"

WRITE_RANKED_REPORT = (
    f"SELECT rank || chr(9) || word || ' times: ' || n AS line_text FROM ({TOP_K})"
)

UNION_INPUTS = "SELECT line_text FROM friend_lines WHERE line_text IS NOT NULL"

CLEAN_ID_LISTS = r"""
SELECT line_id, if(listed = [], '', array_to_string(list_sort(list_distinct(listed)), ',')) AS ids
FROM (SELECT line_id, regexp_extract_all(string_split(line_text, ',')[-1], '[^ \t-\r]+') AS listed FROM friend_lines)
"""

EXPLODE_EDGES = f"""
SELECT unnest(string_split(friends, ',')) AS friend, person FROM ({friends_sql.READ_ADJACENCY}) WHERE n_friends > 0
"""

READ_INVERTED_LISTS = f"SELECT friend, person FROM ({friends_sql.EDGES})"

COLLECT_COMMON_FRIENDS = friends_sql.COMMON_FRIENDS

WRITE_COMMON_FRIENDS = f"""
SELECT concat('[', person_a, ',', person_b, ']', chr(9), '[', friends, ']') AS line_text
FROM ({COLLECT_COMMON_FRIENDS})
"""

SQUARED_DISTANCE = f"""
SELECT line_id, (x - center_x) * (x - center_x) + (y - center_y) * (y - center_y) AS squared_distance
FROM ({points_sql.POINTS}), ({points_sql.SAVED_CENTERS}) WHERE cluster = 0
"""

NEAREST_CENTROID = f"SELECT line_id, x, y, cluster FROM ({points_sql.LABELLED_POINTS})"

_UPDATES_CTE = f"WITH points AS ({points_sql.POINTS}), {points_sql.updates_sql('saved', points_sql.SAVED_CENTERS, 2)}"

UPDATE_CENTROIDS = f"{_UPDATES_CTE} SELECT * FROM saved_1"

WRITE_SNAPSHOTS = f"{_UPDATES_CTE} SELECT 0 AS iteration, * FROM saved_1 UNION ALL SELECT 1, * FROM saved_2"

WRITE_LABELLED_POINTS = f"SELECT cluster || chr(9) || line_text AS line_text FROM ({points_sql.LABELLED_POINTS})"

CELLS_CREATE_TABLE = f"""
SELECT col_family, count(*) FILTER (qualifier <> 'English') AS n_cells
FROM (SELECT unnest(['Description', 'Courses', 'Home']) AS col_family)
LEFT JOIN ({cells_sql.CELLS_WORKFLOW}) USING (col_family) GROUP BY ALL
"""

CELLS_ADD_COLUMN = f"""
SELECT row_key, max(cell_value) FILTER (qualifier = 'Chinese') AS chinese,
       max(cell_value) FILTER (qualifier = 'Math') AS math,
       max(cell_value) FILTER (qualifier = 'Physics') AS physics,
       max(cell_value) FILTER (qualifier = 'English') AS english
FROM ({cells_sql.CELLS_WORKFLOW}) WHERE col_family = 'Courses' GROUP BY row_key
"""
