"""DuckDB SQL reference implementations of the friend-graph queries, with no handling of skew from hubs."""

_LISTS_CTE = r"""
lists AS (
    SELECT line_id, arrived_at,
           regexp_replace(split_part(line_text, ',', 1), '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS person,
           list_sort(list_distinct(regexp_extract_all(split_part(line_text, ',', 2), '[^ \t-\r]+'))) AS friends,
           CASE WHEN regexp_full_match(coalesce(line_text, ''), '[ \t-\r]*') THEN 'blank'
                WHEN len(string_split(line_text, ',')) = 1 THEN 'no_comma'
                WHEN len(string_split(line_text, ',')) > 2 THEN 'extra_comma'
                WHEN person = '' THEN 'no_person'
                ELSE 'ok' END AS status
    FROM friend_lines
)"""

_GRAPH_CTES = f"""{_LISTS_CTE},
edges AS MATERIALIZED (
    SELECT person, friend, min(arrived_at) AS listed_at
    FROM (SELECT person, unnest(friends) AS friend, arrived_at FROM lists WHERE status = 'ok') GROUP BY ALL
),
ids AS MATERIALIZED (SELECT person FROM edges UNION SELECT friend FROM edges),
neighbours AS MATERIALIZED (
    SELECT * FROM (SELECT person, friend AS other FROM edges UNION SELECT friend, person FROM edges)
    WHERE person <> other
),
pairs AS (
    SELECT a.person AS person_a, b.person AS person_b, friend, greatest(a.listed_at, b.listed_at) AS shared_at
    FROM edges a JOIN edges b USING (friend) WHERE a.person < b.person
)"""

_IS_MUTUAL = "EXISTS (SELECT 1 FROM edges back WHERE back.person = e.friend AND back.friend = e.person)"
_COMMON_FRIENDS_COLUMNS = "person_a, person_b, string_agg(friend, ',' ORDER BY friend) AS friends, count(*) AS n_common"

EDGES = f"WITH {_GRAPH_CTES} SELECT * FROM edges"

READ_ADJACENCY = f"""
WITH {_LISTS_CTE}
SELECT line_id, status, if(status = 'ok', person, NULL) AS person,
       if(status = 'ok', coalesce(array_to_string(lists.friends, ','), ''), NULL) AS friends,
       if(status = 'ok', len(lists.friends), NULL) AS n_friends
FROM lists
"""

INVERTED_LISTS = f"""
WITH {_GRAPH_CTES}
SELECT friend, string_agg(person, ',' ORDER BY person) AS persons, count(*) AS n_persons
FROM edges GROUP BY friend
"""

FRIEND_PAIRS = f"WITH {_GRAPH_CTES} SELECT person_a, person_b, friend FROM pairs"

COMMON_FRIENDS = (
    f"WITH {_GRAPH_CTES} SELECT {_COMMON_FRIENDS_COLUMNS} FROM pairs GROUP BY ALL"
)

STREAM_COMMON_FRIENDS = COMMON_FRIENDS

COMMON_FRIENDS_WITHOUT_HUBS = f"""
WITH {_GRAPH_CTES}
SELECT {_COMMON_FRIENDS_COLUMNS} FROM pairs
WHERE friend IN (SELECT friend FROM edges GROUP BY friend HAVING count(*) <= 25) GROUP BY ALL
"""

COMMON_FRIENDS_OF_LINKS = f"""
WITH {_GRAPH_CTES},
shared AS (SELECT {_COMMON_FRIENDS_COLUMNS} FROM pairs GROUP BY ALL)
SELECT person, friend, coalesce(friends, '') AS friends, coalesce(n_common, 0) AS n_common, {_IS_MUTUAL} AS mutual
FROM edges e LEFT JOIN shared ON person_a = least(person, friend) AND person_b = greatest(person, friend)
WHERE person <> friend
"""

COMMON_FRIENDS_INCREMENTAL = f"""
WITH {_GRAPH_CTES}
SELECT person_a, person_b, count(*) FILTER (shared_at < DATE '2025-03-24') AS n_before, count(*) AS n_common,
       string_agg(friend, ',' ORDER BY friend) FILTER (shared_at >= DATE '2025-03-24') AS added
FROM pairs GROUP BY ALL HAVING n_common > n_before
"""

FRIEND_SUGGESTIONS = f"""
WITH {_GRAPH_CTES},
scored AS (
    SELECT a.person, b.person AS candidate, count(*) AS n_common
    FROM edges a JOIN edges b USING (friend) WHERE a.person <> b.person GROUP BY ALL
)
SELECT s.person, row_number() OVER (PARTITION BY s.person ORDER BY n_common DESC, candidate) AS rank,
       candidate, n_common
FROM scored s ANTI JOIN edges e ON e.person = s.person AND e.friend = s.candidate QUALIFY rank <= 5
"""

SIMILAR_PEOPLE = f"""
WITH {_GRAPH_CTES},
sizes AS (SELECT person, count(*) AS n FROM edges GROUP BY person),
shared AS (SELECT person_a, person_b, count(*) AS n_common FROM pairs GROUP BY ALL)
SELECT shared.*, n_common / (a.n + b.n - n_common) AS jaccard
FROM shared JOIN sizes a ON a.person = person_a JOIN sizes b ON b.person = person_b WHERE jaccard >= 0.5
"""

PARTNER_COUNTS = f"""
WITH {_GRAPH_CTES}
SELECT a.person, count(DISTINCT friend) AS n_friends, count(DISTINCT b.person) - 1 AS n_partners
FROM edges a JOIN edges b USING (friend) GROUP BY ALL
"""

FRIEND_DEGREES = f"""
WITH {_GRAPH_CTES}
SELECT person,
       (SELECT count(*) FROM edges e WHERE e.person = ids.person) AS n_lists,
       (SELECT count(*) FROM edges e WHERE e.friend = ids.person) AS n_listed_by,
       (SELECT count(*) FROM edges e WHERE e.person = ids.person AND e.friend <> e.person AND {_IS_MUTUAL})
           AS n_mutual,
       (SELECT count(*) FROM pairs WHERE friend = ids.person) AS n_pairs
FROM ids
"""

FRIEND_TRIANGLES = f"""
WITH {_GRAPH_CTES},
sizes AS (SELECT person, count(other) AS n_neighbors FROM ids LEFT JOIN neighbours USING (person) GROUP BY ALL),
closed AS (
    SELECT a.person, count(*) AS n
    FROM neighbours a JOIN neighbours b ON a.person = b.person AND a.other < b.other
    JOIN neighbours c ON c.person = a.other AND c.other = b.other GROUP BY ALL
)
SELECT person, n_neighbors, coalesce(n, 0) AS n_triangles,
       if(n_neighbors < 2, 0, 2 * n_triangles / (n_neighbors * (n_neighbors - 1))) AS clustering
FROM sizes LEFT JOIN closed USING (person)
"""

PROVINCE_FRIENDSHIPS = f"""
WITH {_GRAPH_CTES},
homes AS (
    SELECT row_key, arg_max(province, record_id) AS province
    FROM student_records WHERE province IS NOT NULL GROUP BY row_key
)
SELECT a.province AS person_province, b.province AS friend_province, count(*) AS n_edges,
       count(*) FILTER (returned) AS n_mutual
FROM (SELECT *, {_IS_MUTUAL} AS returned FROM edges e WHERE person <> friend)
JOIN homes a ON a.row_key = person JOIN homes b ON b.row_key = friend GROUP BY ALL
"""

STREAM_MUTUAL_LINKS = f"""
WITH {_GRAPH_CTES}
SELECT a.person AS person_a, b.person AS person_b, least(a.listed_at, b.listed_at) AS first_at,
       greatest(a.listed_at, b.listed_at) AS mutual_at
FROM edges a JOIN edges b ON a.person = b.friend AND a.friend = b.person WHERE a.person < b.person
"""

FRIEND_COMPONENTS = f"""
WITH RECURSIVE {_GRAPH_CTES},
reach AS (
    SELECT person, person AS origin FROM ids
    WHERE NOT EXISTS (SELECT 1 FROM neighbours n WHERE n.person = ids.person AND n.other < ids.person)
    UNION
    SELECT other, origin FROM reach JOIN neighbours USING (person) WHERE origin < other
),
named AS (SELECT person, min(origin) AS component FROM reach GROUP BY person)
SELECT *, count(*) OVER (PARTITION BY component) AS n_members FROM named
"""

FRIEND_HOPS = f"""
WITH RECURSIVE {_GRAPH_CTES},
source AS (SELECT friend FROM edges GROUP BY friend ORDER BY count(*) DESC, friend LIMIT 1),
reached(person, hops, via) USING KEY (person) AS (
    SELECT friend, 0, NULL::VARCHAR FROM source
    UNION ALL
    SELECT other, min(hops) + 1, min(person) FROM reached JOIN neighbours USING (person)
    WHERE other NOT IN (SELECT person FROM recurring.reached) GROUP BY other
)
SELECT person, hops, via FROM ids LEFT JOIN reached USING (person)
"""

_PAGERANK_STEP = """,
scores_{after} AS MATERIALIZED (
    SELECT ids.person, 0.15 / n + 0.85 * (coalesce(received, 0) + unspent / n) AS score
    FROM ids LEFT JOIN (
        SELECT friend, sum(score / n_lists) AS received FROM shares JOIN scores_{before} USING (person) GROUP BY ALL
    ) ON friend = ids.person, size,
    (SELECT coalesce(sum(score), 0) AS unspent FROM scores_{before} ANTI JOIN edges USING (person))
)"""

FRIEND_INFLUENCE = f"""
WITH {_GRAPH_CTES},
size AS (SELECT count(*) AS n FROM ids),
shares AS MATERIALIZED (SELECT person, friend, count(*) OVER (PARTITION BY person) AS n_lists FROM edges),
scores_0 AS (SELECT person, 1 / n AS score FROM ids, size)
{"".join(_PAGERANK_STEP.format(before=step, after=step + 1) for step in range(20))}
SELECT * FROM scores_20
"""

_LABEL_PROPAGATION_STEP = """,
labels_{after} AS MATERIALIZED (
    SELECT person, first(community ORDER BY votes DESC, community) AS community
    FROM (
        SELECT voters.person, community, count(*) AS votes
        FROM voters JOIN labels_{before} old ON old.person = voters.other GROUP BY ALL
    )
    GROUP BY person
)"""

FRIEND_COMMUNITIES = f"""
WITH {_GRAPH_CTES},
voters AS MATERIALIZED (SELECT * FROM neighbours UNION ALL SELECT person, person FROM ids),
labels_0 AS (SELECT person, person AS community FROM ids)
{"".join(_LABEL_PROPAGATION_STEP.format(before=step, after=step + 1) for step in range(8))}
SELECT *, count(*) OVER (PARTITION BY community) AS n_members FROM labels_8
"""

FRIEND_COMMUNITY_QUALITY = f"""
WITH {_GRAPH_CTES}, members AS MATERIALIZED ({FRIEND_COMMUNITIES}),
counts AS (
    SELECT own.community, count(*) AS n_ends, count(*) FILTER (own.community <> far.community) AS n_leaving
    FROM neighbours JOIN members own USING (person) JOIN members far ON far.person = other GROUP BY ALL
)
SELECT community, (n_ends - n_leaving) // 2 AS n_inside, n_leaving, n_leaving / n_ends AS conductance,
       (n_ends - n_leaving) / sum(n_ends) OVER () - pow(n_ends / sum(n_ends) OVER (), 2) AS modularity
FROM counts
"""

COMMON_FRIENDS_AFTER_REMOVALS = f"""
WITH {_GRAPH_CTES},
marked AS MATERIALIZED (
    SELECT person, friend,
           EXISTS (SELECT 1 FROM friend_removals r WHERE r.person = e.person AND r.friend = e.friend)
           OR EXISTS (SELECT 1 FROM friend_removals r WHERE r.friend IS NULL AND r.person IN (e.person, e.friend))
           AS gone
    FROM edges e
)
SELECT a.person AS person_a, b.person AS person_b, count(*) AS n_before,
       count(*) FILTER (NOT (a.gone OR b.gone)) AS n_common,
       string_agg(friend, ',' ORDER BY friend) FILTER (a.gone OR b.gone) AS removed,
       coalesce(string_agg(friend, ',' ORDER BY friend) FILTER (NOT (a.gone OR b.gone)), '') AS friends
FROM marked a JOIN marked b USING (friend) WHERE a.person < b.person GROUP BY 1, 2 HAVING n_common < n_before
"""
