"""Jaccard similarity joins on friend lists that avoid enumerating every pair with a common friend."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.operators import friends
from tallyweave.operators.ordering import add_row_numbers
from tallyweave.operators.pairing import Pairs
from tallyweave.operators.skew import SaltedRows, salted_join, tiled_join
from tallyweave.settings import HUB_IN_DEGREE
from tallyweave.workspace import materialize

# Capped because each MinHash value is a separate column in a single aggregation.
MAX_MINHASHES = 1024

# Number of 64-bit words per bitmap. Enough to filter out dissimilar lists of up to about 100 friends.
_BITMAP_WORDS = 4

# Columns carried for each side of a candidate pair. Sorting by them in this order puts the shorter list first.
_SUMMARY_COLUMNS = ["n_friends", "person", "bitmap"]


def find_similar_people(raw_edges: DataFrame, min_jaccard: float = 0.5) -> DataFrame:
    """Return all pairs whose friend lists reach ``min_jaccard`` similarity, with ``n_common`` and ``jaccard``."""
    threshold = _to_fraction(min_jaccard)
    edges = friends.build_edge_table(raw_edges)
    people = edges.groupBy("person").agg(
        F.count("*").alias("n_friends"), _bitmap_aggregate()
    )
    prefixes = materialize(_build_prefixes(edges, people, threshold))
    return _verify_candidates(
        _generate_prefix_candidates(prefixes, threshold), edges, threshold
    )


def find_similar_people_by_minhash(
    raw_edges: DataFrame,
    min_jaccard: float = 0.5,
    recall: float = 0.99,
    band_rows: int = 3,
) -> DataFrame:
    """Approximate :func:`find_similar_people` with MinHash LSH, which scales even if nearly every pair shares a hub.

    Identical lists are deduplicated first, and their pairs are always returned. Other pairs come from
    :func:`generate_lsh_candidates` and are verified exactly, so there are no false positives. A pair at the threshold
    is found with probability at least ``recall``. Raising ``band_rows`` costs more hashing but yields fewer
    dissimilar candidates.
    """
    threshold = _to_fraction(min_jaccard)
    edges = friends.build_edge_table(raw_edges)
    people = materialize(
        compute_minhash_bands(
            edges, _required_band_count(threshold, recall, band_rows), band_rows
        )
    )
    representatives = people.groupBy("list").agg(F.min("person").alias("first"))
    members = materialize(
        salted_join(people.drop("bitmap", "buckets"), representatives, ["list"]).drop(
            "list"
        )
    )
    deduplicated = people.join(members.filter("person != first"), "person", "left_anti")

    similar = _verify_candidates(
        generate_lsh_candidates(edges, deduplicated, threshold), edges, threshold
    )
    for id_col in friends.PAIR_COLUMNS:
        member_map = members.selectExpr(f"first AS {id_col}", "person AS member")
        similar = (
            tiled_join(materialize(similar), member_map, [id_col])
            .drop(id_col)
            .withColumnRenamed("member", id_col)
        )
    keyed_members = members.withColumn("list", F.struct("first", "n_friends"))
    identical_pairs = (
        Pairs(keyed_members, "list", F.col("person"))
        .all()
        .select("a", "b", "list.n_friends", F.lit(1.0))
    )
    return similar.select(
        *friends.canonical_pair(*friends.PAIR_COLUMNS), "n_common", "jaccard"
    ).union(identical_pairs)


def compute_minhash_bands(edges: DataFrame, n_bands: int, band_rows: int) -> DataFrame:
    """Compute each person's ``n_friends``, 128-bit friend ``list`` hash, ``bitmap`` and LSH band ``buckets``.

    Two lists have the same MinHash value with probability equal to their Jaccard similarity (Broder, 1997), and
    share a bucket if all values in a band match (Indyk and Motwani, 1998).
    """
    minhash_exprs = [
        f"min(xxhash64(hashed, {seed}))" for seed in range(n_bands * band_rows)
    ]
    bucket_exprs = (
        f"xxhash64({band}, {', '.join(minhash_exprs[band::n_bands])})"
        for band in range(n_bands)
    )
    # Repartition by person first, or partial aggregation emits a wide signature row from every task with their edges.
    by_person = (
        SaltedRows(edges, ["person"])
        .partitioned()
        .withColumn("hashed", F.xxhash64("friend"))
        .groupBy("person")
    )
    return by_person.agg(
        F.expr("count(*) AS n_friends"),
        F.expr(
            "array(bit_xor(xxhash64(1, friend)), bit_xor(xxhash64(2, friend))) AS list"
        ),
        _bitmap_aggregate(),
        F.expr(f"array({', '.join(bucket_exprs)}) AS buckets"),
    )


def generate_lsh_candidates(
    edges: DataFrame, people: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return a row per bucket collision between ``people`` (from :func:`compute_minhash_bands`) who could be similar.

    A single hub can fill a bucket with people who have nothing else in common. Oversized buckets therefore use
    the same prefix filtering as the exact search, which introduces no false negatives.
    """
    banded = people.select(*_SUMMARY_COLUMNS, F.explode("buckets").alias("bucket"))
    bucket_sizes = (
        banded.groupBy("bucket")
        .agg(F.count("*").alias("n_people"))
        .filter("n_people > 1")
    )
    collisions = materialize(salted_join(banded, bucket_sizes, ["bucket"]))
    is_oversized = F.col("n_people") > HUB_IN_DEGREE.get(edges.sparkSession)

    pairs = Pairs(
        collisions.filter(~is_oversized), "bucket", F.struct(*_SUMMARY_COLUMNS)
    ).all()
    select_exprs = (
        f"{side}.{name} AS {name}_{suffix}"
        for side, suffix in zip("ab", "xy")
        for name in _SUMMARY_COLUMNS
    )
    candidates = _prune_candidates(
        pairs.selectExpr(*select_exprs), F.col("n_friends_x"), threshold
    )
    oversized = collisions.filter(is_oversized)
    if oversized.isEmpty():
        return candidates
    prefixes = materialize(
        _build_prefixes(
            edges, oversized.select(*_SUMMARY_COLUMNS).distinct(), threshold
        )
    )
    bucketed = salted_join(prefixes, oversized.select("person", "bucket"), ["person"])
    bucket_prefixes = materialize(
        bucketed.withColumn("friend", F.xxhash64("bucket", "friend")).drop("bucket")
    )
    return candidates.union(
        _generate_prefix_candidates(bucket_prefixes, threshold).select(
            *candidates.columns
        )
    )


def _required_band_count(threshold: Fraction, recall: float, band_rows: int) -> int:
    if not 0 < recall < 1 or band_rows < 1:
        raise ValueError(
            "recall must be between 0 and 1, and a band needs at least one row"
        )
    n_bands = (
        1
        if threshold == 1
        else math.ceil(
            math.log1p(-recall) / math.log1p(-(float(threshold) ** band_rows))
        )
    )
    if n_bands * band_rows > MAX_MINHASHES:
        raise ValueError(
            f"this recall takes more than {MAX_MINHASHES} hashes; use fewer band_rows"
        )
    return n_bands


def _build_prefixes(
    edges: DataFrame, people: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the edges in each person's prefix. ``people`` must have an ``n_friends`` column.

    Uses prefix filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). With lists
    sorted by ascending in-degree, a similar pair's first common friend must leave enough entries in both lists to
    reach the threshold. The prefix is the entries that do. Hubs sort last, so they only appear in the prefixes of
    lists that are mostly hubs.
    """
    reverse_order = [F.desc("n_listed_by"), F.desc("friend")]
    with_degrees = salted_join(
        salted_join(edges, people, ["person"]),
        friends.compute_in_degrees(edges),
        ["friend"],
        like=edges,
    )
    ranked = add_row_numbers(with_degrees, reverse_order, "n_left", ["person"]).drop(
        "n_listed_by"
    )
    return ranked.filter(
        _meets_threshold(
            threshold, F.col("n_left"), F.col("n_friends"), F.col("n_left")
        )
    )


def _generate_prefix_candidates(prefixes: DataFrame, threshold: Fraction) -> DataFrame:
    index_prefixes = prefixes.filter(
        _meets_threshold(
            threshold, F.col("n_left"), F.col("n_friends"), F.col("n_friends")
        )
    )
    pairs = tiled_join(
        friends.suffix_columns(index_prefixes, "x"),
        friends.suffix_columns(prefixes, "y"),
        ["friend"],
    )
    return _prune_candidates(pairs, F.least("n_left_x", "n_left_y"), threshold)


def _to_fraction(min_jaccard: float) -> Fraction:
    if not 0 < min_jaccard <= 1:
        raise ValueError(
            f"min_jaccard must be above 0 and at most 1, got {min_jaccard}"
        )
    return Fraction(min_jaccard).limit_denominator(1_000_000)


def _meets_threshold(
    threshold: Fraction, overlap: Column, size: Column, other_size: Column
) -> Column:
    """Check whether two lists with ``overlap`` common entries meet the Jaccard threshold, using integer arithmetic."""
    return (
        overlap * threshold.denominator
        >= (size + other_size - overlap) * threshold.numerator
    )


def _prune_candidates(
    pairs: DataFrame, max_overlap: Column, threshold: Fraction
) -> DataFrame:
    """Keep pairs that have the shorter list first and would meet the threshold with ``max_overlap`` common friends."""
    shorter_first = F.expr("(n_friends_x, person_x) < (n_friends_y, person_y)")
    return pairs.filter(
        shorter_first
        & _meets_threshold(
            threshold, max_overlap, F.col("n_friends_x"), F.col("n_friends_y")
        )
    )


def _bitmap_aggregate() -> Column:
    """Aggregate a friend list into a bitmap by XORing one bit per friend (Sandes et al., "Bitmap Filter", 2017)."""
    bit = f"pmod(hash(friend), {64 * _BITMAP_WORDS})"
    words = (
        f"bit_xor(if({bit} div 64 = {word}, shiftleft(1L, {bit} % 64), 0L))"
        for word in range(_BITMAP_WORDS)
    )
    return F.array(*map(F.expr, words)).alias("bitmap")


def _bitmap_overlap_upper_bound() -> Column:
    """Return an upper bound on the overlap: each differing bit implies a friend who is in only one of the lists."""
    hamming_distance = " + ".join(
        f"bit_count(bitmap_x[{word}] ^ bitmap_y[{word}])"
        for word in range(_BITMAP_WORDS)
    )
    return F.expr(f"(n_friends_x + n_friends_y - ({hamming_distance})) div 2")


def _verify_candidates(
    pairs: DataFrame, edges: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compute the exact overlap of candidate pairs and keep those that meet the threshold.

    The bitmap filter drops most dissimilar pairs in the task that generates them, with no false negatives. Only
    the remaining pairs are shuffled and have their lists intersected.
    """
    pruned = _prune_candidates(pairs, _bitmap_overlap_upper_bound(), threshold)
    candidates = pruned.selectExpr(
        "person_x AS lighter", "person_y AS heavier", "n_friends_x", "n_friends_y"
    )
    shared_friends = friends.find_shared_friends(
        materialize(candidates.distinct()), edges
    )
    overlap_counts = shared_friends.groupBy(*candidates.columns).agg(
        F.count("*").alias("n_common")
    )
    n_common, size, other_size = map(F.col, ["n_common", "n_friends_x", "n_friends_y"])
    jaccard = (n_common / (size + other_size - n_common)).alias("jaccard")
    similar = overlap_counts.filter(
        _meets_threshold(threshold, n_common, size, other_size)
    )
    return similar.select(
        *friends.canonical_pair("lighter", "heavier"), n_common, jaccard
    )


def estimate_partners(raw_edges: DataFrame, precision: int = 12) -> DataFrame:
    """Estimate how many others share a friend with each ``person``. Returns ``n_friends`` and ``partners_estimate``.

    Builds a HyperLogLog sketch of each friend's in-neighbours with at most ``2 ** precision`` registers, then unions
    the sketches of each person's friends. The cost is linear in the number of edges. The default precision has
    about 1.6% error and is nearly exact up to a few hundred partners.
    """
    edges = friends.build_edge_table(raw_edges)
    sketches = edges.groupBy("friend").agg(
        F.hll_sketch_agg("person", precision).alias("listers")
    )
    n_partners = F.hll_sketch_estimate(F.hll_union_agg("listers")) - 1
    return (
        salted_join(edges, sketches, ["friend"])
        .groupBy("person")
        .agg(
            F.count("*").alias("n_friends"),
            F.greatest(n_partners, F.lit(0)).alias("partners_estimate"),
        )
    )
