"""DuckDB SQL reference implementations of the clustering queries, with k-means iterations unrolled into CTEs."""

from collections.abc import Iterable, Sequence

_NUMBER_PATTERN = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"

_POINTS_CTE = f"""
fields AS (SELECT *, string_split(line_text, ',') AS parts FROM point_lines),
judged AS (
    SELECT *, TRY_CAST(trim(parts[1]) AS DOUBLE) AS x, TRY_CAST(trim(parts[2]) AS DOUBLE) AS y,
           CASE WHEN regexp_full_match(coalesce(line_text, ''), ' *') THEN 'blank'
                WHEN len(parts) = 1 THEN 'one_field'
                WHEN regexp_full_match(parts[1], {_NUMBER_PATTERN}) AND regexp_full_match(parts[2], {_NUMBER_PATTERN})
                     AND isfinite(x) AND isfinite(y) THEN 'ok'
                ELSE 'bad_number' END AS status
    FROM fields
),
points AS MATERIALIZED (SELECT line_id, line_text, written_at, arrived_at, x, y FROM judged WHERE status = 'ok')"""

SAVED_CENTERS = """
SELECT (row_number() OVER (ORDER BY line_no) - 1)::INT AS cluster,
       split_part(line_text, ',', 1)::DOUBLE AS center_x,
       split_part(split_part(line_text, chr(9), 1), ',', 2)::DOUBLE AS center_y
FROM center_lines"""


def centers_sql(centers: Iterable[Sequence[int]], axes: Sequence[str] = "xy") -> str:
    """Build a query returning ``centers`` with a ``cluster`` column and one ``center_<axis>`` column per axis."""
    rows = (
        f"({cluster_id}, {', '.join(f'{value}::DOUBLE' for value in center)})"
        for cluster_id, center in enumerate(centers)
    )
    return f"SELECT * FROM (VALUES {', '.join(rows)}) t(cluster, {', '.join(f'center_{axis}' for axis in axes)})"


def labelled_sql(centers_table: str, axes: Sequence[str] = "xy") -> str:
    """Build a query that adds the nearest center's ``squared_distance`` and ``cluster`` to each row of ``points``."""
    distance_expr = " + ".join(
        f"({axis} - c.center_{axis}) * ({axis} - c.center_{axis})" for axis in axes
    )
    nearest_expr = f"list_min([{{'squared_distance': {distance_expr}, 'cluster': c.cluster}} FOR c IN model])"
    return f"SELECT points.*, unnest({nearest_expr}) FROM points, (SELECT list(m) AS model FROM {centers_table} m)"


def updates_sql(
    prefix: str, initial_centers_sql: str, n_updates: int, axes: Sequence[str] = "xy"
) -> str:
    """Build chained CTEs from ``<prefix>_0`` (initial centers) to ``<prefix>_<n_updates>``, one per k-means update."""
    mean_columns = ", ".join(
        f"coalesce(avg({axis}), min(old.center_{axis})) AS center_{axis}"
        for axis in axes
    )
    ctes = [f"""{prefix}_{step + 1} AS MATERIALIZED (
            SELECT cluster, {mean_columns}, count(squared_distance) AS n, coalesce(sum(squared_distance), 0) AS cost
            FROM {prefix}_{step} old LEFT JOIN ({labelled_sql(f"{prefix}_{step}", axes)}) USING (cluster)
            GROUP BY cluster
        )""" for step in range(n_updates)]
    return ",\n".join([f"{prefix}_0 AS MATERIALIZED ({initial_centers_sql})", *ctes])


def _history_sql(prefix: str, n_updates: int, first_iteration: int) -> str:
    return " UNION ALL ".join(
        f"SELECT {first_iteration + step} AS iteration, * FROM {prefix}_{step + 1}"
        for step in range(n_updates)
    )


_DEFAULT_KMEANS_CTE = updates_sql(
    "built_in", centers_sql([(86, 43), (5, 36), (16, 58)]), 21
)
_LABELLED_CTE = f"{_POINTS_CTE}, saved AS ({SAVED_CENTERS}), labelled AS MATERIALIZED ({labelled_sql('saved')})"

POINTS = f"WITH {_POINTS_CTE} SELECT * FROM points"

LABELLED_POINTS = f"WITH {_LABELLED_CTE} SELECT * FROM labelled"

READ_POINTS = f"""
WITH {_POINTS_CTE}
SELECT line_id, status, if(status = 'ok', x, NULL) AS x, if(status = 'ok', y, NULL) AS y,
       if(status = 'ok' AND len(parts) > 2, array_to_string(parts[3:], ','), NULL) AS extra
FROM judged
"""

KMEANS_FIXED = f"WITH {_POINTS_CTE}, {_DEFAULT_KMEANS_CTE} SELECT cluster, line_text, x, y FROM ({labelled_sql('built_in_21')})"

KMEANS_HISTORY = (
    f"WITH {_POINTS_CTE}, {_DEFAULT_KMEANS_CTE} {_history_sql('built_in', 21, 0)}"
)

KMEANS_FIT = f"""
WITH {_POINTS_CTE}, {updates_sql("fit", centers_sql((x, y) for x in (10, 35, 60, 85) for y in (20, 50, 80)), 11)}
SELECT cluster, line_text, center_x, center_y FROM ({labelled_sql("fit_11")}) JOIN fit_11 USING (cluster)
"""

KMEANS_RESUME = f"""
WITH {_POINTS_CTE}, {updates_sql("resumed", SAVED_CENTERS, 5)}
SELECT * EXCLUDE (cost) FROM ({_history_sql("resumed", 5, 16)})
"""

_FIRST_EIGHT_CENTERS = """
SELECT (row_number() OVER (ORDER BY line_id) - 1)::INT AS cluster, x AS center_x, y AS center_y
FROM points QUALIFY cluster < 8"""

KMEANS_SEED = f"""
WITH {_POINTS_CTE}, {updates_sql("seeded", _FIRST_EIGHT_CENTERS, 6)}
SELECT cluster, s.center_x AS start_x, s.center_y AS start_y, e.center_x, e.center_y, n
FROM seeded_0 s JOIN seeded_6 e USING (cluster)
"""

KMEANS_COMPARE_RUNS = f"""
WITH {_POINTS_CTE}, {_DEFAULT_KMEANS_CTE}, {updates_sql("four", centers_sql([(25, 25), (25, 75), (75, 25), (75, 75)]), 21)}
SELECT a.cluster AS cluster_a, b.cluster AS cluster_b, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY a.cluster) AS share_of_a
FROM ({labelled_sql("built_in_21")}) a JOIN ({labelled_sql("four_21")}) b USING (line_id)
GROUP BY a.cluster, b.cluster
"""

KMEANS_LABEL = (
    f"WITH {_LABELLED_CTE} SELECT line_id, cluster, squared_distance FROM labelled"
)

READ_LABELLED_POINTS = f"""
WITH {_LABELLED_CTE} SELECT cluster AS center, line_text AS original, x AS x_axis, y AS y_axis FROM labelled
"""

CLUSTER_MEMBERS = f"""
WITH {_LABELLED_CTE}, moved AS (SELECT cluster, avg(x) AS center_x, avg(y) AS center_y FROM labelled GROUP BY ALL)
SELECT cluster, line_text AS member, count(*) AS copies, center_x, center_y
FROM labelled JOIN moved USING (cluster) GROUP BY ALL
"""

CLUSTER_PROFILE = f"""
WITH {_LABELLED_CTE}
SELECT cluster, count(x) AS n, avg(x) AS mean_x, avg(y) AS mean_y,
       coalesce(sum(squared_distance), 0) AS cost, sqrt(max(squared_distance)) AS radius
FROM saved LEFT JOIN labelled USING (cluster) GROUP BY cluster
"""

CLUSTER_OUTLIERS = f"""
WITH {_LABELLED_CTE}, spreads AS (SELECT cluster, avg(squared_distance) AS spread FROM labelled GROUP BY ALL)
SELECT line_id, cluster, squared_distance, squared_distance / spread AS ratio
FROM labelled JOIN spreads USING (cluster) WHERE spread > 0 AND squared_distance > 9 * spread
"""

CLUSTER_SILHOUETTE = f"""
WITH {_LABELLED_CTE},
sums AS (
    SELECT cluster, count(*) AS n, sum(x) AS sx, sum(y) AS sy, sum(x * x + y * y) AS ss FROM labelled GROUP BY ALL
),
distances AS (
    SELECT line_id, p.cluster, p.cluster = s.cluster AS own, n,
           n * (x * x + y * y) - 2 * (x * sx + y * sy) + ss AS total
    FROM labelled p, sums s
),
sides AS (
    SELECT line_id, cluster, min(total / (n - 1)) FILTER (own AND n > 1) AS a, min(total / n) FILTER (NOT own) AS b
    FROM distances GROUP BY ALL
)
SELECT cluster, count(*) AS n, avg(coalesce((b - a) / nullif(greatest(a, b), 0), 0)) AS silhouette
FROM sides GROUP BY cluster
"""

CLUSTER_DENSITY_GRID = f"""
WITH {_LABELLED_CTE},
squares AS (
    SELECT least(greatest(floor(x), -1), 101)::INT AS grid_x, least(greatest(floor(y), -1), 101)::INT AS grid_y,
           cluster, count(*) AS n_points
    FROM labelled GROUP BY ALL
)
SELECT grid_x, grid_y, sum(n_points)::BIGINT AS n, count(*)::INT AS n_clusters,
       first(cluster ORDER BY n_points DESC, cluster) AS top_cluster
FROM squares GROUP BY ALL
"""

STREAM_LABEL_POINTS = f"""
WITH {_LABELLED_CTE}
SELECT coalesce(written_at, arrived_at)::DATE AS day, cluster, count(*) AS n,
       avg(x) AS mean_x, avg(y) AS mean_y, sum(squared_distance) AS cost
FROM labelled GROUP BY ALL
"""

POINT_NEIGHBOURS = f"""
WITH {_POINTS_CTE},
nearest AS (
    SELECT p.line_id, min({{
        'squared_distance': (q.x - p.x) * (q.x - p.x) + (q.y - p.y) * (q.y - p.y), 'neighbour_id': q.line_id
    }}, 5) AS others
    FROM points p JOIN points q ON p.line_id <> q.line_id GROUP BY p.line_id
)
SELECT line_id, rank, other.neighbour_id, other.squared_distance
FROM (SELECT line_id, generate_subscripts(others, 1) AS rank, unnest(others) AS other FROM nearest)
"""
