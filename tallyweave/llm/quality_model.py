"""A quality classifier based on a sparse ensemble of interpretable rules (RuleFit; Friedman and Popescu, 2008).

Shallow trees are boosted on text statistics, and the path to each node becomes a candidate rule. Lasso logistic
regression then selects a small subset of the rules. These are compiled into a single Column expression, so a corpus
is scored in the JVM, with no shuffle and no model to distribute to executors.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.llm.columns import let
from tallyweave.llm.text_statistics import STOP_WORDS, Ratio, compute_text_counts

# The ratios do not drift with text length, so rules learned on short texts generalize to very long ones.
STATISTICS = (
    Ratio("n_words"),
    Ratio("word_chars", "n_words"),
    Ratio("n_echo_words", "n_words"),
    Ratio("n_repeat_words", "n_words"),
    Ratio("n_stop_words", "n_words"),
    Ratio("n_symbols", "n_words"),
    Ratio("n_capitals", "word_chars"),
    Ratio("n_non_letters", "word_chars"),
    Ratio("n_words", "n_lines"),
    Ratio("n_dup_lines", "n_lines"),
)

_LEARNING_RATE = 0.3
_MIN_LEAF_ROWS = 2
_MIN_LEAF_FRACTION = 0.002
_TOLERANCE = 1e-5

_JITTER_SCALE = 0.6
_MIN_AUGMENTED_ROWS = 2000


@dataclass(frozen=True)
class Condition:
    """A threshold test on one statistic: ``>`` if ``above`` is true, otherwise ``<=``."""

    statistic: Ratio
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"

    def holds(self, values: Column | np.ndarray) -> Column | np.ndarray:
        return values > self.threshold if self.above else values <= self.threshold


Rule = tuple[Condition, ...]
Sample = dict[Ratio, np.ndarray]


@dataclass(frozen=True)
class RuleEnsemble:
    """A model whose log-odds of good quality are the ``intercept`` plus the weights of the rules a text matches."""

    intercept: float
    weights: dict[Rule, float]
    stop_words: Sequence[str] = STOP_WORDS

    def __str__(self) -> str:
        rules = (
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in self.weights.items()
        )
        return "\n".join([f"{self.intercept:+.3f}", *rules])

    def score(self, text: Column) -> Column:
        """Return the probability of good quality. Only the counts that the rules use are computed."""
        if not self.weights:
            return F.lit(1 / (1 + math.exp(-self.intercept)))

        def compute_probability(counts: Column) -> Column:
            terms = (
                F.when(
                    reduce(
                        and_, (cond.holds(cond.statistic.of(counts)) for cond in rule)
                    ),
                    weight,
                ).otherwise(0.0)
                for rule, weight in self.weights.items()
            )
            return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))

        count_names = [
            name
            for rule in self.weights
            for cond in rule
            for name in cond.statistic.counts
        ]
        return let(
            compute_text_counts(text, count_names, self.stop_words), compute_probability
        )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    n_trees: int = 30,
    depth: int = 3,
    penalty: float = 0.05,
    statistics: Sequence[Ratio] = STATISTICS,
    stop_words: Sequence[str] = STOP_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> RuleEnsemble:
    """Fit a rule ensemble on at most ``max_examples`` documents that ``labels`` marks as good (1) or poor (0).

    Examples are sampled by a hash of their id, so the model does not depend on partitioning. The L1 regularization
    strength is ``penalty`` divided by the square root of the sample size. Null ids, other label values and labels
    without a document are ignored, and duplicate rows count once. With only one class the model predicts a constant,
    and with no examples it predicts 0.5.
    """
    texts = documents.select(id_column, text_column).toDF("id", "text")
    valid_labels = (
        labels.select(id_column, F.col(label_column).cast("double"))
        .toDF("id", "label")
        .filter("label IN (0, 1)")
    )
    matched_labels = valid_labels.distinct().join(
        texts.select("id").distinct(), "id", "left_semi"
    )
    sampled_labels = F.broadcast(
        matched_labels.orderBy(F.xxhash64("id"), "id", "label").limit(max_examples)
    )
    counts = compute_text_counts(
        F.col("text"),
        [name for ratio in statistics for name in ratio.counts],
        stop_words,
    )
    features = let(
        counts,
        lambda text_counts: F.array(*(ratio.of(text_counts) for ratio in statistics)),
    )
    examples = (
        texts.join(sampled_labels, "id")
        .select("id", "label", features.alias("values"))
        .distinct()
    )
    table = (
        examples.orderBy(F.xxhash64("id"), *examples.columns)
        .limit(max_examples)
        .toArrow()
    )

    targets = table["label"].to_numpy()
    feature_matrix = (
        table["values"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(targets), len(statistics))
    )
    l1_strength = penalty / math.sqrt(max(1, len(targets)))
    feature_matrix, targets = _augment_with_jitter(feature_matrix, targets)
    intercept, weights = fit_rules(
        dict(zip(statistics, feature_matrix.T)), targets, n_trees, depth, l1_strength
    )
    return RuleEnsemble(intercept, weights, stop_words)


def score_quality(
    documents: DataFrame, model: RuleEnsemble, text_column: str = "text"
) -> DataFrame:
    """Add a ``score`` from 0 to 1 for each full text. Null is scored as an empty text, whose statistics are 0."""
    return documents.withColumn("score", model.score(F.col(text_column)))


def _augment_with_jitter(
    examples: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Oversample the examples with multiplicative noise on each statistic, using less noise for larger samples.

    Many thresholds separate a small sample equally well. Jitter favours those with a wide margin (Chapelle et
    al., "Vicinal Risk Minimization", 2000).
    """
    n = max(1, len(targets))
    indices = np.repeat(np.arange(len(targets)), math.ceil(_MIN_AUGMENTED_ROWS / n))
    scales = np.random.default_rng(0).lognormal(
        sigma=_JITTER_SCALE * n**-0.2, size=(len(indices), examples.shape[1])
    )
    return examples[indices] * scales, targets[indices]


def fit_rules(
    sample: Sample, targets: np.ndarray, n_trees: int, depth: int, l1_strength: float
) -> tuple[float, dict[Rule, float]]:
    """Fit rule weights and return the intercept and the nonzero-weight rules, by descending absolute weight."""
    prior = math.log((targets.sum() + 0.5) / (len(targets) - targets.sum() + 0.5))
    candidates = {}
    for rule, mask in sorted(
        _generate_boosted_rules(sample, targets, prior, n_trees, depth),
        key=lambda pair: len(pair[0]),
    ):
        # Deduplicate rules that split the examples in the same way, keeping the shortest.
        candidates.setdefault((mask ^ mask[0]).tobytes(), (rule, mask))
    if not candidates:
        return prior, {}
    rules, masks = zip(*candidates.values())
    intercept, *weights = fit_lasso_logistic(
        np.array(masks), targets, l1_strength
    ).tolist()
    ranked = sorted(zip(rules, weights), key=lambda pair: -abs(pair[1]))
    return intercept, {rule: weight for rule, weight in ranked if weight}


def fit_lasso_logistic(
    features: np.ndarray, targets: np.ndarray, l1_strength: float
) -> np.ndarray:
    """Fit an intercept and one weight per row of ``features``, minimizing mean log loss plus an L1 penalty.

    Each iteration minimizes a quadratic approximation of the loss by coordinate descent (Friedman et al., 2010) over
    the active set: features that have a nonzero weight or violate the optimality conditions. A backtracking line
    search then chooses the step size.
    """
    design = np.vstack([np.ones(len(targets)), features])
    penalties = np.concatenate([[0.0], np.full(len(features), l1_strength)])

    def objective(weights: np.ndarray) -> float:
        log_odds = weights @ design
        return np.mean(
            np.logaddexp(0, log_odds) - targets * log_odds
        ) + penalties @ np.abs(weights)

    weights = np.zeros(len(design))
    while True:
        probs = _sigmoid(weights @ design)
        gradient = design @ (probs - targets) / len(targets)
        violation = np.where(
            weights != 0,
            np.abs(gradient + penalties * np.sign(weights)),
            np.abs(gradient) - penalties,
        )
        if violation.max() <= _TOLERANCE:
            return weights
        active = np.flatnonzero((weights != 0) | (violation > 0))
        scaled = design[active]
        scaled *= np.sqrt(np.maximum(probs * (1 - probs), _TOLERANCE) / len(targets))
        step = np.zeros_like(weights)
        step[active] = (
            _coordinate_descent(
                scaled @ scaled.T, gradient[active], weights[active], penalties[active]
            )
            - weights[active]
        )
        current_loss = objective(weights)
        while objective(weights + step) >= current_loss:
            step /= 2
            if np.abs(step).max() < _TOLERANCE**2:
                return weights
        weights = weights + step


def _coordinate_descent(
    hessian: np.ndarray,
    gradient: np.ndarray,
    weights: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Minimize an L1-penalized quadratic one weight at a time, until updates are small relative to the first sweep."""
    tolerance = None
    while True:
        max_update = 0.0
        for i, curvature in enumerate(hessian.diagonal()):
            rho = weights[i] * curvature - gradient[i]
            new_weight = (
                math.copysign(max(0.0, abs(rho) - penalties[i]), rho) / curvature
            )
            if delta := new_weight - weights[i]:
                weights[i] = new_weight
                gradient += delta * hessian[i]
                max_update = max(max_update, abs(delta) * curvature)
        tolerance = tolerance or max(max_update / 100, _TOLERANCE / 10)
        if max_update <= tolerance:
            return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _generate_boosted_rules(
    sample: Sample, targets: np.ndarray, prior: float, n_trees: int, depth: int
) -> Iterator[tuple[Rule, np.ndarray]]:
    """Grow gradient-boosted trees, and yield the path to each non-root node with a mask of the examples reaching it."""
    if len(np.unique(targets)) < 2:
        return
    rng = np.random.default_rng(0)
    sort_orders = {
        statistic: np.argsort(values, kind="stable")
        for statistic, values in sample.items()
    }
    log_odds = np.full(len(targets), prior)
    for _ in range(n_trees):
        probs = _sigmoid(log_odds)
        residuals = targets - probs
        hessians = probs * (1 - probs)
        # Subsample the features for each tree so that the trees produce different rules.
        sampled_orders = {
            statistic: order
            for statistic, order in sort_orders.items()
            if rng.random() < 0.6
        }
        nodes = [((), np.ones(len(targets), bool))]
        while nodes:
            path, mask = nodes.pop()
            split = (
                _find_best_split(sample, sampled_orders, mask, residuals, hessians)
                if len(path) < depth
                else None
            )
            if split is None:
                log_odds[mask] += (
                    _LEARNING_RATE * residuals[mask].sum() / (hessians[mask].sum() + 1)
                )
                continue
            statistic, threshold = split
            for above in (True, False):
                condition = Condition(statistic, above, threshold)
                nodes.append(
                    ((*path, condition), mask & condition.holds(sample[statistic]))
                )
                yield nodes[-1]


def _find_best_split(
    sample: Sample,
    sort_orders: Sample,
    mask: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[Ratio, float] | None:
    """Return the statistic and threshold that most reduce a node's loss, or None if no split reduces it."""
    min_leaf_rows = max(_MIN_LEAF_ROWS, round(_MIN_LEAF_FRACTION * len(mask)))
    best_split = None
    best_gain = residuals[mask].sum() ** 2 / (hessians[mask].sum() + 1)
    for statistic, order in sort_orders.items():
        rows = order[mask[order]]
        values = sample[statistic][rows]
        cum_residual = residuals[rows].cumsum()
        cum_hessian = hessians[rows].cumsum()
        splits = np.flatnonzero(values[1:] > values[:-1])
        splits = splits[
            (splits + 1 >= min_leaf_rows) & (len(rows) - splits - 1 >= min_leaf_rows)
        ]
        gains = cum_residual[splits] ** 2 / (cum_hessian[splits] + 1)
        gains += (cum_residual[-1] - cum_residual[splits]) ** 2 / (
            cum_hessian[-1] - cum_hessian[splits] + 1
        )
        if len(splits) and gains.max() > best_gain:
            split_idx = splits[gains.argmax()]
            best_split = (
                statistic,
                float(values[split_idx] + values[split_idx + 1]) / 2,
            )
            best_gain = gains.max()
    return best_split
