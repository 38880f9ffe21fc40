"""Link prediction on the directed friend graph."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.operators import friends
from tallyweave.operators.friends import EDGE_COLUMNS, PAIR_COLUMNS
from tallyweave.operators.pairing import Pairs
from tallyweave.workspace import materialize

# Counts are binned on a log scale. Any number of pairs then aggregates to a few thousand weighted training
# rows, so the full data is scanned by a single aggregation rather than by every optimizer iteration.
_FEATURES = [
    "int(listed_by)",
    "floor(2 * log2(n_common))",
    "floor(2 * log2(closeness))",
    "floor(log2(n_person_friends))",
    "floor(log2(n_candidate_friends))",
]


def build_candidate_features(edges: DataFrame) -> DataFrame:
    """Build features for each ``person`` and ``candidate`` with a common friend and no edge from person to candidate.

    ``closeness`` is the resource-allocation index, which weights each common friend by their inverse in-degree.
    ``listed_by`` indicates whether the candidate already lists the person.
    """
    degree_edges = materialize(friends.with_degrees(edges.select(*EDGE_COLUMNS)))
    endpoint_exprs = [
        f"{side}.{name} AS {name}_{side}"
        for side in "ab"
        for name in ("person", "n_friends")
    ]
    pairs_by_friend = Pairs(
        degree_edges, "friend", F.struct("person", "n_friends", "n_listed_by")
    )
    common_friends = pairs_by_friend.all().selectExpr(
        "friend", "a.n_listed_by", *endpoint_exprs
    )
    pair_rows = common_friends.unionByName(
        friends.edges_to_flagged_pairs(degree_edges), allowMissingColumns=True
    )
    pairs = pair_rows.groupBy(*PAIR_COLUMNS).agg(
        F.count("friend").alias("n_common"),
        F.sum(1 / F.col("n_listed_by")).alias("closeness"),
        *(F.max(name).alias(name) for name in ("n_friends_a", "n_friends_b")),
        *friends.link_direction_aggregates(),
    )
    return (
        friends.symmetrize_links(pairs.filter("n_common > 0"))
        .filter("NOT lists")
        .selectExpr(
            "person",
            "other AS candidate",
            "n_common",
            "closeness",
            "listed_by",
            "if(person < other, n_friends_a, n_friends_b) AS n_person_friends",
            "if(person < other, n_friends_b, n_friends_a) AS n_candidate_friends",
        )
    )


def predict_links(edge_history: DataFrame, training_cutoff: Column) -> DataFrame:
    """Return ``n_common`` and a link likelihood ``score`` from 0 to 1 for each ``person`` and ``candidate``.

    Training uses a temporal split: features come from the edges whose ``arrived_at`` is before ``training_cutoff``,
    and edges added later are the positive labels. The fitted model is then applied to the full graph.
    """
    edges = materialize(
        edge_history.groupBy(*EDGE_COLUMNS).agg(
            (F.min("arrived_at") < training_cutoff).alias("is_old")
        )
    )
    new_edges = edges.filter("NOT is_old").selectExpr(
        "person", "friend AS candidate", "1.0D AS label"
    )
    examples = build_candidate_features(edges.filter("is_old")).join(
        new_edges, ["person", "candidate"], "left"
    )
    score = _fit_logistic_regression(examples.fillna({"label": 0.0}))
    return build_candidate_features(edges).select(
        "person", "candidate", "n_common", score.alias("score")
    )


def _fit_logistic_regression(examples: DataFrame) -> Column:
    features = [F.expr(feature) for feature in _FEATURES]
    binned = materialize(
        examples.groupBy(F.array(*features).alias("bins"), "label").count()
    )
    if binned.select("label").distinct().count() < 2:
        # Training requires both classes. Fall back to closeness, which is a reasonable ranking on its own.
        return F.col("closeness") / (1 + F.col("closeness"))
    training = binned.withColumn("features", array_to_vector(F.col("bins")))
    model = LogisticRegression(
        weightCol="count", regParam=1e-5, maxIter=30, tol=1e-4
    ).fit(training)
    log_odds = model.intercept + sum(
        feature * float(coef) for feature, coef in zip(features, model.coefficients)
    )
    return 1 / (1 + F.exp(-log_odds))
