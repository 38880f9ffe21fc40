"""Common friends in a directed graph.

An edge is a row ``person``, ``friend``: the person lists the friend, who need not list them back. A pair is
``person_a``, ``person_b`` with the lower id first. Functions that take ``raw_edges`` accept duplicate edges;
those that take ``edges`` expect a deduplicated table that is cheap to rescan, as from :func:`build_edge_table`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.operators.ordering import concat_runs, build_sorted_runs
from tallyweave.operators.pairing import Pairs
from tallyweave.operators.skew import salted_join, tiled_join
from tallyweave.workspace import materialize

EDGE_COLUMNS = ["person", "friend"]
PAIR_COLUMNS = ["person_a", "person_b"]


def build_edge_table(raw_edges: DataFrame) -> DataFrame:
    """Deduplicate and materialize the edges."""
    return materialize(raw_edges.select(*EDGE_COLUMNS).distinct())


def compute_in_degrees(edges: DataFrame) -> DataFrame:
    """Return the in-degree of each ``friend`` as ``n_listed_by``."""
    return edges.groupBy("friend").agg(F.count("*").alias("n_listed_by"))


def compute_out_degrees(edges: DataFrame) -> DataFrame:
    """Return the out-degree of each ``person`` as ``n_friends``."""
    return edges.groupBy("person").agg(F.count("*").alias("n_friends"))


def with_degrees(edges: DataFrame) -> DataFrame:
    """Add the friend's ``n_listed_by`` and the person's ``n_friends`` to each edge."""
    with_in_degrees = salted_join(edges, compute_in_degrees(edges), ["friend"])
    return salted_join(
        with_in_degrees, compute_out_degrees(edges), ["person"], like=edges
    )


def canonical_pair(left: Column | str, right: Column | str) -> list[Column]:
    """Return the lower of two ids as ``person_a`` and the higher as ``person_b``."""
    return [
        F.least(left, right).alias("person_a"),
        F.greatest(left, right).alias("person_b"),
    ]


def edges_to_flagged_pairs(raw_edges: DataFrame) -> DataFrame:
    """Convert each edge to a canonical pair with the direction flags ``a_lists_b`` and ``b_lists_a``."""
    person, friend = F.col("person"), F.col("friend")
    return raw_edges.select(
        *canonical_pair(person, friend),
        (person <= friend).alias("a_lists_b"),
        (person >= friend).alias("b_lists_a"),
    )


def link_direction_aggregates() -> list[Column]:
    """Return aggregates that merge a pair's flags from :func:`edges_to_flagged_pairs`. Null flags count as no edge."""
    return [(F.count_if(name) > 0).alias(name) for name in ("a_lists_b", "b_lists_a")]


def build_links(raw_edges: DataFrame) -> DataFrame:
    """Return one row per pair with an edge either way, with direction flags. A self-loop is a pair of equal ids."""
    return (
        edges_to_flagged_pairs(raw_edges)
        .groupBy(*PAIR_COLUMNS)
        .agg(*link_direction_aggregates())
    )


def symmetrize_links(pairs: DataFrame) -> DataFrame:
    """Emit each :func:`build_links` row once per endpoint, as ``person``, ``other``, ``lists``, ``listed_by``."""
    from_a = "person_a, person_b, a_lists_b, b_lists_a"
    from_b = "person_b, person_a, b_lists_a, a_lists_b"
    endpoints_sql = f"stack(2, {from_a}, {from_b}) AS (person, other, lists, listed_by)"
    return pairs.selectExpr("*", endpoints_sql).drop(
        *PAIR_COLUMNS, "a_lists_b", "b_lists_a"
    )


def compute_degrees(raw_edges: DataFrame) -> DataFrame:
    """Return ``n_lists``, ``n_listed_by``, ``n_mutual`` and ``n_pairs`` (pairs sharing it as a friend) for each id."""
    is_self_loop = F.col("person") == F.col("other")
    # Both endpoints of a self-loop are the same id, so count it separately to avoid double counting.
    n_self_loops = F.max(is_self_loop.cast("bigint"))
    degrees = (
        symmetrize_links(build_links(raw_edges))
        .groupBy("person")
        .agg(
            (F.count_if(F.col("lists") & ~is_self_loop) + n_self_loops).alias(
                "n_lists"
            ),
            (F.count_if(F.col("listed_by") & ~is_self_loop) + n_self_loops).alias(
                "n_listed_by"
            ),
            F.count_if(F.col("lists") & F.col("listed_by") & ~is_self_loop).alias(
                "n_mutual"
            ),
        )
    )
    return degrees.withColumn(
        "n_pairs", F.expr("n_listed_by * (n_listed_by - 1) div 2")
    )


def build_inverted_runs(raw_edges: DataFrame) -> DataFrame:
    """Return each friend's sorted, comma-joined in-neighbours as bounded ``ordering.build_sorted_runs`` rows."""
    return build_sorted_runs(
        raw_edges.select(*EDGE_COLUMNS).distinct(),
        ["friend"],
        ["person"],
        F.col("person"),
        ",",
    )


def build_inverted_lists(raw_edges: DataFrame) -> DataFrame:
    """Return each ``friend`` with their sorted, comma-joined in-neighbours ``persons`` and the count ``n_persons``."""
    return concat_runs(build_inverted_runs(raw_edges), ["friend"], ",").toDF(
        "friend", "persons", "n_persons"
    )


def suffix_columns(df: DataFrame, suffix: str, on: str = "friend") -> DataFrame:
    """Add a suffix to every column except the join key ``on``."""
    return df.toDF(*(name if name == on else f"{name}_{suffix}" for name in df.columns))


def friend_pairs(edges: DataFrame) -> DataFrame:
    """Return one row ``person_a``, ``person_b``, ``friend`` for every two people who list the same friend.

    A friend with in-degree d produces d(d-1)/2 rows. That output size is unavoidable, but each row is generated
    once, and no task generates more than a bounded share of a hub's pairs.
    """
    return (
        Pairs(edges, "friend", F.col("person"))
        .all()
        .selectExpr("a AS person_a", "b AS person_b", "friend")
    )


def find_pairs_involving(
    selected_edges: DataFrame, other_edges: DataFrame
) -> DataFrame:
    """Return the :func:`friend_pairs` of two disjoint edge tables that use at least one of ``selected_edges``.

    Additional columns of the two edges are carried through with the suffixes ``_x`` and ``_y``.
    """
    all_edges = selected_edges.withColumn("chosen", F.lit(True)).unionByName(
        other_edges.withColumn("chosen", F.lit(False))
    )
    joined = tiled_join(
        suffix_columns(selected_edges, "x"), suffix_columns(all_edges, "y"), ["friend"]
    )
    deduplicated = joined.filter(
        ~F.col("chosen_y") | (F.col("person_x") < F.col("person_y"))
    )
    return deduplicated.select(*canonical_pair("person_x", "person_y"), "*").drop(
        "person_x", "person_y", "chosen_y"
    )


def _friend_list_aggregates() -> list[Column]:
    return [
        F.sort_array(F.collect_list("friend")).alias("friends"),
        F.count("friend").alias("n_common"),
    ]


def collect_common_friends(pairs: DataFrame) -> DataFrame:
    """Aggregate :func:`friend_pairs` into one row per pair, with the sorted array ``friends`` and ``n_common``."""
    # Repartition first: partial aggregation does not shrink lists, so doing it before the shuffle would only add a sort.
    return (
        pairs.repartition(*PAIR_COLUMNS)
        .groupBy(*PAIR_COLUMNS)
        .agg(*_friend_list_aggregates())
    )


def common_friends(raw_edges: DataFrame) -> DataFrame:
    """Return the common friends of every pair of people who have at least one."""
    return collect_common_friends(friend_pairs(build_edge_table(raw_edges)))


def hubs(edges: DataFrame, max_in_degree: int) -> DataFrame:
    """Return the friends whose in-degree, ``n_listed_by``, exceeds ``max_in_degree``."""
    return compute_in_degrees(edges).filter(F.col("n_listed_by") > max_in_degree)


def exclude_friends(edges: DataFrame, excluded_friends: DataFrame) -> DataFrame:
    """Drop the edges that point to the given ids. Outgoing edges of those ids are kept."""
    return materialize(
        salted_join(edges, excluded_friends.select("friend"), ["friend"], "left_anti")
    )


def join_endpoint_values(
    pairs: DataFrame, values: DataFrame, name: str, how: str = "inner"
) -> DataFrame:
    """Add ``<name>_a`` and ``<name>_b`` to materialized pairs from an (id, value) lookup table."""
    joined = pairs
    for side in "ab":
        lookup = values.toDF(f"person_{side}", f"{name}_{side}")
        joined = salted_join(joined, lookup, [f"person_{side}"], how, like=pairs)
    return joined


def orient_by_weight(pairs: DataFrame, weights: DataFrame) -> DataFrame:
    """Add ``lighter`` and ``heavier`` ids to materialized pairs from an (id, weight) table. Missing weights are 0."""
    weighted_pairs = join_endpoint_values(pairs, weights, "weight", "left")
    a_is_lighter = "coalesce(weight_a, 0) <= coalesce(weight_b, 0)"
    return weighted_pairs.selectExpr(
        *pairs.columns,
        f"if({a_is_lighter}, person_a, person_b) AS lighter",
        f"if({a_is_lighter}, person_b, person_a) AS heavier",
    )


def find_shared_friends(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """For materialized pairs of ``lighter`` and ``heavier``, return one row per ``friend`` that both list.

    Only the lighter endpoint's adjacency list is expanded, and each entry is looked up in the other's, so neither
    a high in-degree nor a high out-degree multiplies the work. The lookup is a plain shuffle join, which adaptive
    query execution splits if one edge becomes a hot key.
    """
    candidates = tiled_join(
        pairs, edges.select(F.col("person").alias("lighter"), "friend"), ["lighter"]
    )
    heavier_edges = edges.select(F.col("person").alias("heavier"), "friend")
    return candidates.join(heavier_edges, ["heavier", "friend"], "left_semi")


def common_friends_of_links(raw_edges: DataFrame) -> DataFrame:
    """For each edge between distinct ids, return the array ``friends`` that both list, ``n_common`` and ``mutual``."""
    edges = build_edge_table(raw_edges)
    links = materialize(build_links(edges.filter(F.col("person") != F.col("friend"))))
    shared_friends = find_shared_friends(
        materialize(orient_by_weight(links, compute_out_degrees(edges))), edges
    )
    # Union in each link with a null friend to preserve links that have no common friends.
    aggregated = (
        shared_friends.unionByName(links, allowMissingColumns=True)
        .groupBy(*links.columns)
        .agg(*_friend_list_aggregates())
    )
    return (
        symmetrize_links(aggregated)
        .filter("lists")
        .selectExpr(
            "person", "other AS friend", "friends", "n_common", "listed_by AS mutual"
        )
    )


def links_with_groups(raw_edges: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the :func:`build_links` rows with ``group_a`` and ``group_b`` from an (id, group) lookup table.

    Self-loops and ids without a group are skipped.
    """
    links = materialize(
        build_links(raw_edges.filter(F.col("person") != F.col("friend")))
    )
    return join_endpoint_values(links, groups, "group")


def count_links_between_groups(raw_edges: DataFrame, groups: DataFrame) -> DataFrame:
    """Count the edges for each ordered pair of groups: ``n_edges`` in total, of which ``n_mutual`` are reciprocated."""
    labelled_links = links_with_groups(raw_edges, groups)
    group_links = labelled_links.selectExpr(
        "group_a AS person_a", "group_b AS person_b", "a_lists_b", "b_lists_a"
    )
    return (
        symmetrize_links(group_links)
        .filter("lists")
        .groupBy(
            F.col("person").alias("person_group"), F.col("other").alias("friend_group")
        )
        .agg(F.count("*").alias("n_edges"), F.count_if("listed_by").alias("n_mutual"))
    )
