"""DuckDB SQL equivalents of the wide-column queries."""

from tallyweave.plans.points_sql import centers_sql, labelled_sql, updates_sql

_CELL_KEY = "row_key, col_family, qualifier"
_IS_COMPLETE_PUT = (
    "op = 'put' AND (row_key || col_family || qualifier || cell_value) IS NOT NULL"
)

VALID_PUTS = f"""
SELECT * FROM cell_mutations WHERE {_IS_COMPLETE_PUT} AND col_family IN ('Description', 'Courses', 'Home', 'Contact')
"""


def _surviving_puts_sql(condition: str = "true") -> str:
    return f"""
    SELECT * FROM ({VALID_PUTS}) p WHERE {condition} AND NOT EXISTS (
        SELECT 1 FROM cell_mutations d
        WHERE d.op = 'delete' AND d.row_key = p.row_key AND d.seq >= p.seq AND {condition}
    )"""


def _latest_cells_sql(puts_sql: str) -> str:
    return f"""
    SELECT {_CELL_KEY}, cell_value, seq FROM ({puts_sql})
    QUALIFY row_number() OVER (PARTITION BY {_CELL_KEY} ORDER BY seq DESC, cell_value DESC) = 1"""


_RECORD_CELLS = f"""
SELECT {_CELL_KEY}, arg_max(cell_value, record_id) AS cell_value
FROM student_records, LATERAL (VALUES
    ('Description', 'Name', full_name), ('Description', 'Height', height), ('Courses', 'Chinese', chinese),
    ('Courses', 'Math', math), ('Courses', 'Physics', physics), ('Home', 'Province', province),
    ('Courses', 'English', english), ('Contact', 'Email', email)
) fields(col_family, qualifier, cell_value)
WHERE row_key IS NOT NULL AND cell_value IS NOT NULL GROUP BY ALL"""

_IS_LOADED_COLUMN = """col_family || ':' || qualifier IN
    ('Description:Name', 'Description:Height', 'Courses:Chinese', 'Courses:Math', 'Courses:Physics', 'Home:Province')"""
_LOADED_CTE = f"loaded AS (SELECT * FROM ({_RECORD_CELLS}) WHERE {_IS_LOADED_COLUMN})"
_CURRENT_CELLS_CTE = f"cells AS ({_latest_cells_sql(_surviving_puts_sql())})"
_NUMERIC_VALUE = (
    "if(regexp_full_match(cell_value, '[0-9]{1,3}'), TRY_CAST(cell_value AS INT), NULL)"
)

CELLS_WORKFLOW = _RECORD_CELLS

CELLS_APPLY_LOG = f"WITH {_CURRENT_CELLS_CTE} SELECT * FROM cells"

STREAM_CELLS_UPSERT = CELLS_APPLY_LOG

CELLS_PUT = f"""
WITH {_LOADED_CTE}
SELECT {_CELL_KEY}, coalesce(p.cell_value, l.cell_value) AS cell_value,
       CASE WHEN p.cell_value IS NULL THEN 'kept' WHEN l.cell_value IS NULL THEN 'inserted'
            ELSE 'overwritten' END AS outcome
FROM loaded l FULL JOIN ({_latest_cells_sql(VALID_PUTS)}) p USING ({_CELL_KEY})
"""

CELLS_DELETE_ROWS = f"""
WITH {_LOADED_CTE} SELECT * FROM loaded ANTI JOIN (SELECT row_key FROM cell_mutations WHERE op = 'delete') USING (row_key)
"""

CELLS_DELETE_RANGES = f"""
WITH {_CURRENT_CELLS_CTE}, ranges AS (SELECT start_key, stop_key FROM cell_scans WHERE col_family IS NULL AND start_key != '')
SELECT * FROM cells ANTI JOIN ranges ON row_key >= start_key AND row_key < stop_key
"""

CELLS_ADD_FAMILY = f"""
WITH declared AS (SELECT unnest(['Description', 'Courses', 'Home', 'Contact']) AS col_family, true AS is_declared),
offered AS (
    SELECT *, col_family IN ('Description', 'Courses', 'Home')
              OR (col_family = 'Contact' AND arrived_at >= DATE '2025-03-17') AS accepted
    FROM cell_mutations WHERE {_IS_COMPLETE_PUT}
)
SELECT col_family, count(is_declared) > 0 AS declared, count(*) FILTER (accepted) AS n_accepted,
       count(*) FILTER (NOT accepted) AS n_rejected, count(DISTINCT (row_key, qualifier)) FILTER (accepted) AS n_cells
FROM declared FULL JOIN offered USING (col_family) GROUP BY ALL
"""

CELLS_DROP_TABLE = f"""
WITH {_LOADED_CTE}
SELECT step, outcome, table_exists, copies * (SELECT count(*) FROM loaded) AS n_cells
FROM (VALUES (1, 'done', true, 1), (2, 'skipped', true, 1), (3, 'done', false, NULL), (4, 'error', false, NULL),
             (5, 'skipped', false, NULL), (6, 'done', true, 0)) steps(step, outcome, table_exists, copies)
"""

CELLS_COMPACT = f"""
WITH {_CURRENT_CELLS_CTE}
SELECT 'put' AS op, * FROM cells
UNION ALL
SELECT op, row_key, NULL, NULL, NULL, max(seq) FROM cell_mutations
WHERE op = 'delete' AND row_key IS NOT NULL GROUP BY op, row_key
"""

CELLS_GET = f"""
WITH {_CURRENT_CELLS_CTE} SELECT get_id, {_CELL_KEY}, cell_value FROM cell_gets JOIN cells USING (row_key, col_family)
"""

CELLS_GET_AS_OF = f"""
SELECT get_id, qualifier, cell_value, seq
FROM cell_gets g JOIN ({VALID_PUTS}) p USING (row_key, col_family)
WHERE p.arrived_at <= asked_at AND NOT EXISTS (
    SELECT 1 FROM cell_mutations d
    WHERE d.op = 'delete' AND d.row_key = p.row_key AND d.seq >= p.seq AND d.arrived_at <= g.asked_at
)
QUALIFY row_number() OVER (PARTITION BY get_id, qualifier ORDER BY seq DESC, cell_value DESC) = 1
"""

CELLS_SCAN = f"""
WITH {_CURRENT_CELLS_CTE}
SELECT row_key, row_number() OVER (ORDER BY row_key) AS row_no, count(*) AS n_cells,
       string_agg(col_family || ':' || qualifier || '=' || cell_value, ';' ORDER BY col_family, qualifier) AS cells
FROM cells GROUP BY row_key
"""

CELLS_VERSIONS = f"""
SELECT {_CELL_KEY}, cell_value,
       (row_number() OVER (PARTITION BY {_CELL_KEY} ORDER BY seq DESC, cell_value DESC))::INT AS version,
       seq, count(*) OVER (PARTITION BY {_CELL_KEY}) AS n_versions
FROM (SELECT DISTINCT {_CELL_KEY}, cell_value, seq FROM ({_surviving_puts_sql()})) QUALIFY version <= 3
"""

CELLS_CHANGES = f"""
WITH {_CURRENT_CELLS_CTE}, earlier AS ({_latest_cells_sql(_surviving_puts_sql("arrived_at < DATE '2025-03-24'"))})
SELECT {_CELL_KEY}, earlier.cell_value AS old_value, cells.cell_value AS new_value,
       CASE WHEN old_value IS NULL THEN 'inserted' WHEN new_value IS NULL THEN 'deleted' ELSE 'updated' END AS change
FROM earlier FULL JOIN cells USING ({_CELL_KEY}) WHERE old_value IS DISTINCT FROM new_value
"""

CELLS_WRITE_CONFLICTS = f"""
WITH rivals AS (
    SELECT {_CELL_KEY}, seq, count(DISTINCT cell_value) AS n_values, max(cell_value) AS highest
    FROM ({VALID_PUTS}) GROUP BY ALL
)
SELECT {_CELL_KEY}, seq, n_values, op IS NOT NULL AS beside_delete, if(op IS NULL, highest, NULL) AS winning_value
FROM rivals LEFT JOIN (SELECT DISTINCT row_key, seq, op FROM cell_mutations WHERE op = 'delete') USING (row_key, seq)
WHERE n_values > 1 OR beside_delete
"""

CELLS_HOT_ROWS = f"""
WITH traffic AS (
    SELECT row_key, op FROM ({VALID_PUTS})
    UNION ALL SELECT row_key, op FROM cell_mutations WHERE op = 'delete'
    UNION ALL SELECT row_key, NULL FROM cell_gets
)
SELECT row_key, count(op) AS n_writes, count(*) - count(op) AS n_reads, count(*) / sum(count(*)) OVER () AS share
FROM traffic WHERE row_key IS NOT NULL GROUP BY row_key QUALIFY count(*) > 5 * avg(count(*)) OVER ()
"""

CELLS_RECONCILE = f"""
WITH {_CURRENT_CELLS_CTE}, {_LOADED_CTE}, live AS (SELECT * FROM cells WHERE {_IS_LOADED_COLUMN})
SELECT {_CELL_KEY}, loaded.cell_value AS record_value, live.cell_value AS table_value,
       CASE WHEN table_value IS NULL THEN 'only_record' WHEN record_value IS NULL THEN 'only_table'
            ELSE 'different' END AS status
FROM loaded FULL JOIN live USING ({_CELL_KEY}) WHERE record_value IS DISTINCT FROM table_value
"""

CELLS_TO_RECORDS = f"""
WITH {_CURRENT_CELLS_CTE},
named AS (
    SELECT *, col_family || ':' || qualifier AS name, {_NUMERIC_VALUE} AS number,
           name IN ('Description:Height', 'Courses:Chinese', 'Courses:Math', 'Courses:Physics', 'Courses:English')
               AS is_numeric,
           name IN ('Description:Name', 'Home:Province', 'Contact:Email') AS is_text
    FROM cells
)
SELECT row_key,
       max(cell_value) FILTER (name = 'Description:Name') AS full_name,
       max(number) FILTER (name = 'Description:Height') AS height,
       max(number) FILTER (name = 'Courses:Chinese') AS chinese,
       max(number) FILTER (name = 'Courses:Math') AS math,
       max(number) FILTER (name = 'Courses:Physics') AS physics,
       max(number) FILTER (name = 'Courses:English') AS english,
       max(cell_value) FILTER (name = 'Home:Province') AS province,
       max(cell_value) FILTER (name = 'Contact:Email') AS email,
       (count(*) FILTER (is_numeric AND number IS NULL))::INT AS n_unreadable,
       count(*) FILTER (NOT is_numeric AND NOT is_text) AS n_other
FROM named GROUP BY row_key
"""

CELLS_COLUMN_PROFILE = f"""
WITH {_CURRENT_CELLS_CTE}
SELECT col_family, qualifier, count(*) AS n_cells,
       count(*) / (SELECT count(DISTINCT row_key) FROM cells) AS fill_rate, count(DISTINCT cell_value) AS n_distinct,
       count(*) FILTER (regexp_full_match(cell_value, '[0-9]+')) AS n_integer, max(length(cell_value)) AS max_length
FROM cells GROUP BY col_family, qualifier
"""

COURSE_STATS_BY_PROVINCE = f"""
WITH {_CURRENT_CELLS_CTE},
scores AS (SELECT row_key, qualifier AS course, {_NUMERIC_VALUE} AS score FROM cells WHERE col_family = 'Courses'),
homes AS (SELECT row_key, cell_value AS province FROM cells WHERE col_family = 'Home' AND qualifier = 'Province')
SELECT province, course, count(*) AS n, avg(score) AS mean_score, median(score) AS median_score,
       min(score) AS min_score, max(score) AS max_score
FROM scores JOIN homes USING (row_key) WHERE score <= 100 GROUP BY ALL
"""

_COURSES = ["chinese", "math", "physics"]
_INITIAL_CENTERS = centers_sql(
    [(50, 50, 50), (80, 60, 60), (60, 80, 80), (90, 90, 90)], _COURSES
)

STUDENT_SCORE_CLUSTERS = f"""
WITH {_LOADED_CTE},
points AS MATERIALIZED (
    SELECT row_key, max(score) FILTER (qualifier = 'Chinese') AS chinese,
           max(score) FILTER (qualifier = 'Math') AS math, max(score) FILTER (qualifier = 'Physics') AS physics
    FROM (SELECT *, {_NUMERIC_VALUE} AS score FROM loaded WHERE col_family = 'Courses')
    WHERE score <= 100 GROUP BY row_key HAVING count(*) = 3
),
{updates_sql("profiles", _INITIAL_CENTERS, 6, _COURSES)}
SELECT * EXCLUDE (squared_distance) FROM ({labelled_sql("profiles_6", _COURSES)})
"""

CELLS_EXPIRE = f"""
SELECT {_CELL_KEY}, cell_value, seq, min(arrived_at) AS stored_at FROM ({_surviving_puts_sql()}) GROUP BY {_CELL_KEY}, cell_value, seq
QUALIFY (col_family = 'Contact' OR row_number() OVER (PARTITION BY {_CELL_KEY} ORDER BY seq DESC, cell_value DESC)
                                   <= CASE col_family WHEN 'Description' THEN 2 WHEN 'Courses' THEN 3 ELSE 1 END)
    AND (col_family IN ('Courses', 'Home') OR stored_at >= DATE '2025-03-31' - if(col_family = 'Contact', 7, 14))
"""

CELLS_SCAN_RANGES = f"""
WITH {_CURRENT_CELLS_CTE}
SELECT scan_id, dense_rank() OVER (PARTITION BY scan_id ORDER BY row_key) AS row_no, cells.* EXCLUDE (seq)
FROM cell_scans s JOIN cells
  ON row_key >= coalesce(start_key, '') AND (coalesce(stop_key, '') = '' OR row_key < stop_key)
 AND (s.col_family IS NULL OR s.col_family = cells.col_family)
"""

CELLS_SERVE_REGIONS = f"""
WITH {_CURRENT_CELLS_CTE},
placed AS (
    SELECT *, (32 * (rank() OVER (PARTITION BY col_family ORDER BY row_key) - 1)
               // count(*) OVER (PARTITION BY col_family))::INT AS region
    FROM cells
),
regions AS (
    SELECT col_family, region, min(row_key) AS first_key, max(row_key) AS last_key,
           count(DISTINCT row_key) AS n_rows, count(*) AS n_cells
    FROM placed GROUP BY ALL
),
found AS (SELECT col_family, region, count(*) AS n FROM placed JOIN cell_gets USING (row_key, col_family) GROUP BY ALL)
SELECT r.*,
       (SELECT count(*) FROM cell_gets g
        WHERE g.col_family = r.col_family AND g.row_key BETWEEN first_key AND last_key) AS n_gets,
       coalesce(n, 0) AS n_found
FROM regions r LEFT JOIN found USING (col_family, region)
"""

CELLS_REKEY = f"""
WITH {_CURRENT_CELLS_CTE},
moved AS (
    SELECT if(regexp_full_match(row_key, ' *[0-9]{{1,12}} *'), lpad(trim(row_key, ' '), 12, '0'), row_key) AS row_key,
           col_family, qualifier, cell_value, seq, cells.row_key AS old_key
    FROM cells
)
SELECT *, count(*) OVER (PARTITION BY {_CELL_KEY}) AS n_merged FROM moved
QUALIFY row_number() OVER (PARTITION BY {_CELL_KEY} ORDER BY seq DESC, cell_value DESC, old_key DESC) = 1
"""
