"""Build a trie of shared conversation prefixes, to measure what prefix caching or training on a tree would save.

A conversation may be a *branch*: it inherits the first turns of a base conversation and continues with its own.
Branches are never materialized. Each prefix is represented by a fingerprint (:mod:`tallyweave.llm.turn_products`),
composed from the products of the inherited head and the branch's own suffix, plus a reference to its last stored turn.

Prefixes with the same fingerprint form a node. If they end in different stored turns, those turns are fetched and
compared. Equal fingerprints and last turns imply equal fingerprints one turn earlier, so by induction the full
prefixes are equal. If this check finds a collision, the trie is rebuilt with different hashes.

No step iterates level by level, or collects the members of a node or the turns of a conversation.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.llm.turn_products import TurnMonoid
from tallyweave.operators.ordering import add_row_numbers, add_running_sums
from tallyweave.operators.sizing import scale_shuffle_partitions
from tallyweave.operators.skew import salted_join
from tallyweave.sources.tables import create_local_df
from tallyweave.workspace import (
    IterationCheckpoints,
    eager_shuffle_cleanup,
    materialize,
    temporary_steps,
)

BRANCH_SCHEMA = "conv_id bigint, base_id bigint, n_inherited bigint, n_replaced bigint"

_MAX_ATTEMPTS = 4


@dataclass(frozen=True)
class PrefixTrie:
    """A trie of conversation prefixes. A node is keyed by its ``depth`` and the smallest ``conv_id`` with its prefix.

    ``paths`` has one row per conversation and node on its path, including the root. ``stored_turns`` is a view
    of the input that maps each turn reference to its ``content``, and is read only by :meth:`node_turns`.
    """

    paths: DataFrame
    stored_turns: DataFrame

    def nodes(self) -> DataFrame:
        """Return one row per node, with ``conv_id``, ``depth``, ``parent_conv_id``, ``n_convs`` and ``n_children``.

        ``n_convs`` counts the conversations with the node's prefix, and ``n_leaves`` the leaves in its subtree.
        ``saved_chars`` is the number of code points saved by storing the subtree's text once instead of once per
        conversation. ``last_turn`` has the ``conv_id`` and ``turn`` of a row containing the node's last turn. The
        root has neither a parent nor a last turn.
        """
        # A conversation shares nodes with smaller ids down to its fork, and every node below that is keyed by its
        # own id. Its contribution to all ancestor subtrees can therefore be derived from the fork alone.
        summaries = self.paths.groupBy("conv_id").agg(
            F.expr(
                "max(if(node < conv_id, struct(depth, n_chars, node), NULL)) AS fork"
            ),
            F.expr("any(node = conv_id AND is_leaf) AS names_leaf"),
        )
        members = salted_join(self.paths, summaries, ["conv_id"]).withColumnRenamed(
            "conv_id", "member"
        )
        parent_expr = "CASE WHEN depth = fork.depth + 1 THEN fork.node WHEN depth > 0 THEN node END"
        return members.groupBy(F.col("node").alias("conv_id"), "depth").agg(
            F.expr(f"max(if(member = node, {parent_expr}, NULL)) AS parent_conv_id"),
            F.expr("count(*) AS n_convs"),
            F.expr(
                "count_if(NOT is_end AND depth >= coalesce(fork.depth, 0)) AS n_children"
            ),
            F.expr("count_if(names_leaf) AS n_leaves"),
            F.expr(
                "sum(if(member > node, fork.n_chars - n_chars + turn_chars, 0)) AS saved_chars"
            ),
            F.expr("min(if(depth > 0, last_turn.slot, NULL)) AS last_turn"),
        )

    def endings(self) -> DataFrame:
        """Return the terminal node (``node_conv_id``, ``depth``) of each ``conv_id``. Duplicates share a node."""
        return self.paths.filter("is_end").selectExpr(
            "conv_id", "node AS node_conv_id", "depth"
        )

    def node_turns(self) -> DataFrame:
        """Return each non-root node's ``conv_id`` and ``depth``, and the ``role`` and ``text`` of its last turn.

        Together with the parents from :meth:`nodes` and the :meth:`endings`, this is enough to reconstruct every
        conversation while storing each shared prefix only once.
        """
        node_refs = self.paths.filter("node = conv_id AND depth > 0").select(
            "conv_id", "depth", "last_turn"
        )
        contents = self.stored_turns.groupBy("last_turn").agg(
            F.max("content").alias("content")
        )
        return salted_join(node_refs, contents, ["last_turn"]).select(
            "conv_id", "depth", "content.*"
        )

    def sharing(self) -> DataFrame:
        """Return each ``conv_id`` with ``n_turns``, ``n_chars`` and the longest prefix it shares with a smaller id.

        ``shared_turns`` and ``shared_chars`` give the size of that prefix, and ``shared_with`` is the smallest id that
        has it, or null if it is empty. A conversation ``is_redundant`` if it is a prefix of a longer one or a duplicate
        of one with a smaller id. The remaining conversations, one per leaf, still cover every node.
        """
        summaries = self.paths.groupBy("conv_id").agg(
            F.expr("max(depth) AS n_turns"),
            F.expr("max(n_chars) AS n_chars"),
            F.expr(
                "max(if(node < conv_id AND depth > 0, struct(depth, n_chars, node), NULL)) AS fork"
            ),
            F.expr("NOT any(node = conv_id AND is_leaf) AS is_redundant"),
        )
        shared_exprs = (
            "coalesce(fork.depth, 0) AS shared_turns",
            "coalesce(fork.n_chars, 0) AS shared_chars",
        )
        return summaries.selectExpr(
            "*", "fork.node AS shared_with", *shared_exprs
        ).drop("fork")


def build_prefix_trie(
    turns: DataFrame,
    branches: DataFrame | None = None,
    monoids: Callable[[int], TurnMonoid] = TurnMonoid,
) -> PrefixTrie:
    """Build an exact prefix trie from rows of ``conv_id``, ``turn``, ``role`` and ``text``, ignoring other columns.

    A conversation's turns are ordered by ``turn``, nulls first, then by role and text. A null role or text is treated
    as empty, a duplicate row counts as another turn, and rows with a null ``conv_id`` are dropped. Ids must be
    integers. Texts are compared in full, regardless of length. With no conversations the trie has no nodes, not even
    a root.

    ``branches`` follows ``BRANCH_SCHEMA``. A branch consists of the first ``n_inherited`` stored turns of ``base_id``
    (all if it has fewer, none if it is missing), followed by its own turns after the first ``n_replaced``. It may
    have no stored turns, and may end up empty. Null and negative counts are treated as 0. If a conversation has
    several rows, the greatest by ``(base_id, n_inherited, n_replaced)`` is used.
    """
    spark = turns.sparkSession
    stored_turns = turns.filter(F.col("conv_id").isNotNull()).select(
        F.struct(F.col("conv_id").cast("bigint").alias("conv_id"), "turn").alias(
            "slot"
        ),
        F.struct(
            *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
        ).alias("content"),
    )
    branches = (
        create_local_df(spark, [], BRANCH_SCHEMA) if branches is None else branches
    )
    checkpoints = IterationCheckpoints()
    for monoid in map(monoids, range(_MAX_ATTEMPTS)):
        hashed_turns = stored_turns.withColumn(
            "hashes", monoid.turn_hashes(F.col("content.role"), F.col("content.text"))
        )
        keyed_turns = hashed_turns.withColumn(
            "last_turn", F.struct("slot", F.col("hashes")[0].alias("hash"))
        )
        with scale_shuffle_partitions(turns), eager_shuffle_cleanup(
            spark
        ), temporary_steps(spark):
            products = materialize(_compute_stored_products(keyed_turns, monoid))
            prefixes = materialize(_compute_prefix_products(products, branches, monoid))
            paths = checkpoints.store(
                _build_paths(prefixes, materialize(_find_shared_prefixes(prefixes)))
            )
            if not _has_collision(paths, keyed_turns):
                return PrefixTrie(
                    paths.drop("is_mixed"), keyed_turns.select("last_turn", "content")
                )
    raise RuntimeError(f"fingerprints collided under {_MAX_ATTEMPTS} choices of hashes")


def _compute_stored_products(turns: DataFrame, monoid: TurnMonoid) -> DataFrame:
    """Compute the running ``product`` of stored turns for each ``source`` conversation and 1-based ``position``."""
    # Only shuffle a turn's text when it is needed as a tiebreaker.
    ties = (
        turns.groupBy("slot").agg((F.count("*") > 1).alias("is_tied")).filter("is_tied")
    )
    projected = salted_join(turns, materialize(ties), ["slot"], "left").select(
        F.col("slot.conv_id").alias("source"),
        "slot.turn",
        F.when(F.col("is_tied"), F.col("content")).alias("tie_break"),
        "last_turn",
        "hashes",
        F.length("content.text").cast("bigint").alias("turn_chars"),
    )
    numbered = add_row_numbers(
        projected, ["turn", "tie_break"], "position", ["source"]
    ).drop("turn", "tie_break")
    terms = {
        "n_chars": F.col("turn_chars"),
        **monoid.terms(F.col("hashes"), F.col("position")),
    }
    running_sums = add_running_sums(numbered, ["position"], terms, ["source"])
    product = monoid.from_sums(F.col("position"), F.col("n_chars")).alias("product")
    return running_sums.select("source", "position", product, "last_turn", "turn_chars")


def _compute_prefix_products(
    products: DataFrame, branches: DataFrame, monoid: TurnMonoid
) -> DataFrame:
    """Compute the ``product`` of every prefix of every ``conv_id``, including the empty prefix."""
    layouts = materialize(_compute_layouts(products, branches))
    product_or_identity = F.coalesce("product", monoid.identity())

    head_positions = layouts.selectExpr(
        "*", "base_id AS source", "explode(sequence(0, n_head)) AS position"
    )
    head_products = salted_join(
        head_positions, products, ["source", "position"], "left"
    )
    heads = materialize(
        head_products.withColumn("product", product_or_identity).drop(
            "source", "position", "base_id"
        )
    )

    # The bridge is head * inverse(replaced turns): composing with it swaps the replaced turns for the inherited head.
    own_products = products.withColumnRenamed("source", "conv_id")
    full_heads = (
        heads.filter("product.n_turns = n_head")
        .selectExpr("*", "product AS head")
        .drop("product")
    )
    replaced = own_products.selectExpr("conv_id", "position AS n_skipped", "product")
    joined = full_heads.join(replaced, ["conv_id", "n_skipped"], "left").withColumn(
        "product", product_or_identity
    )
    with_inverse = joined.withColumn("undo", monoid.inverse(F.col("product")))
    bridge = monoid.compose(F.col("head"), F.col("undo")).alias("bridge")
    bridges = with_inverse.select("conv_id", "n_skipped", "length", bridge)

    suffixes = salted_join(own_products, bridges, ["conv_id"]).filter(
        "position > n_skipped"
    )
    rebased = suffixes.withColumn(
        "product", monoid.compose(F.col("bridge"), F.col("product"))
    )
    columns = (
        "conv_id",
        "product",
        "product.n_turns = length AS is_end",
        "last_turn",
        "turn_chars",
    )
    return (
        heads.selectExpr(*columns)
        .union(rebased.selectExpr(*columns))
        .fillna({"turn_chars": 0})
    )


def _compute_layouts(products: DataFrame, branches: DataFrame) -> DataFrame:
    """Count each conversation's turns: ``n_head`` from ``base_id``, ``n_skipped`` of its own, and total ``length``."""
    lengths = products.groupBy("source").agg(F.count("*").alias("n"))
    count_exprs = (
        f"greatest(bigint({name}), 0) AS {name}"
        for name in ("n_inherited", "n_replaced")
    )
    normalized = branches.selectExpr(
        "bigint(conv_id) AS conv_id", "bigint(base_id) AS base_id", *count_exprs
    )
    max_branch = F.max(F.struct("base_id", "n_inherited", "n_replaced")).alias("branch")
    deduplicated = (
        normalized.dropna(subset="conv_id")
        .groupBy("conv_id")
        .agg(max_branch)
        .select("conv_id", "branch.*")
    )
    with_base = salted_join(
        deduplicated,
        lengths.toDF("base_id", "n_base"),
        ["base_id"],
        "left",
        like=normalized,
    )
    count_columns = ["n_inherited", "n_replaced", "n_base", "n_own"]
    all_convs = with_base.join(
        lengths.toDF("conv_id", "n_own"), "conv_id", "full"
    ).fillna(0, count_columns)
    clamped = all_convs.selectExpr(
        "*",
        "least(n_inherited, n_base) AS n_head",
        "least(n_replaced, n_own) AS n_skipped",
    )
    return clamped.selectExpr(
        "conv_id",
        "base_id",
        "n_head",
        "n_skipped",
        "n_head + n_own - n_skipped AS length",
    )


def _find_shared_prefixes(prefixes: DataFrame) -> DataFrame:
    """Find fingerprints shared by multiple conversations. ``is_mixed`` flags those ending in different stored turns."""
    summaries = prefixes.groupBy("product").agg(
        F.count("*").alias("n"),
        F.min("conv_id").alias("node"),
        F.every("is_end").alias("is_leaf"),
        (F.min("last_turn") != F.max("last_turn")).alias("is_mixed"),
    )
    return summaries.filter("n > 1").drop("n")


def _build_paths(prefixes: DataFrame, shared_prefixes: DataFrame) -> DataFrame:
    return salted_join(prefixes, shared_prefixes, ["product"], "left").selectExpr(
        "conv_id",
        "product.n_turns AS depth",
        "coalesce(node, conv_id) AS node",
        "is_end",
        "coalesce(is_leaf, is_end) AS is_leaf",
        "product.n_chars",
        "turn_chars",
        "last_turn",
        "is_mixed",
    )


def _has_collision(paths: DataFrame, turns: DataFrame) -> bool:
    """Return whether any node groups prefixes whose last turns differ in role or text."""
    references = materialize(
        paths.filter("is_mixed").select("node", "depth", "last_turn").distinct()
    )
    contents = (
        turns.join(references, "last_turn")
        .select("node", "depth", "content")
        .distinct()
    )
    return contents.groupBy("node", "depth").count().filter("count > 1").count() > 0
