import math
from collections import Counter
from itertools import accumulate, count

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tallyweave.llm import mixing
from tallyweave.llm.mixing import mix_sources, poisson_quantile
from tallyweave.llm.queries import read_table, source_mix
from tallyweave.sources.tables import create_local_df
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import data_dir


@pytest.fixture(scope="module")
def skewed(spark):
    source = "CASE WHEN id < 4 THEN 'tiny' WHEN id < 500 THEN NULL WHEN id < 1000 THEN 'unnamed' ELSE 'hot' END"
    return spark.range(6000).selectExpr(
        "id AS doc_id", "'text' AS text", f"{source} AS source"
    )


def quantile(probability, mean):
    pmf = (math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count())
    return (
        next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > probability)
        if mean
        else 0
    )


def reference_mix(rows):
    """Return (doc_id, text, n_copies, copy) for each row of a mix with exponent 0.5, in output order."""

    def chained_hash(*parts):
        value = 42
        for part in parts:
            value = value if part is None else xxhash.xxh64_intdigest(part, value)
        return value

    source_sizes = Counter()
    for row in rows:
        source_sizes[row.source] += len(row.text or "")
    scale = sum(source_sizes.values()) / sum(map(math.sqrt, source_sizes.values()))
    keyed_rows = []
    for row in rows:
        doc_id = (
            None
            if row.doc_id is None
            else row.doc_id.to_bytes(8, "little", signed=True)
        )
        row_hash = chained_hash(
            bytes(4), doc_id, None if row.text is None else row.text.encode()
        )
        n_copies = quantile(
            (row_hash >> 11) / 2**53, scale / math.sqrt(source_sizes[row.source])
        )
        for copy_index in range(n_copies):
            sort_key = chained_hash(
                row_hash.to_bytes(8, "little"), copy_index.to_bytes(8, "little")
            )
            keyed_rows.append((sort_key, (row.doc_id, row.text, n_copies, copy_index)))
    return [row for _, row in sorted(keyed_rows)]


def test_query_matches_reference_copies_and_order(spark, awkward_dir):
    for input_dir in (awkward_dir, data_dir("sf0.01")):
        actual = (
            source_mix(spark, input_dir)
            .select("doc_id", "text", "n_copies", "copy")
            .collect()
        )
        assert actual == reference_mix(
            read_table(spark, input_dir, "documents").collect()
        )


def test_copies_of_duplicate_rows_are_adjacent(skewed):
    rows = mix_sources(skewed.union(skewed)).collect()
    assert rows and rows[::2] == rows[1::2]


def test_poisson_quantile_matches_reference(spark):
    cases = [
        (p, mean)
        for p in (1e-9, 0.3, 0.5, 0.9, 0.999999)
        for mean in (0.0, 0.01, 1.0, 7.5, 3000.0)
    ]
    quantiles_df = create_local_df(spark, cases, "p double, mean double").select(
        poisson_quantile(F.col("p"), F.col("mean"))
    )
    assert [row[0] for row in quantiles_df.collect()] == [
        quantile(*case) for case in cases
    ]


def test_mix_matches_source_weights_with_poisson_counts_in_shuffled_order(skewed):
    rows = mix_sources(
        skewed, {"hot": 2, None: 1, "tiny": 1, "absent": 9}, epochs=2
    ).collect()
    assert Counter(row.source for row in rows) == pytest.approx(
        {"hot": 6000, None: 3000, "tiny": 3000}, rel=0.06
    )

    copy_counts = {row.doc_id: row.n_copies for row in rows}
    assert sorted((row.doc_id, row.copy) for row in rows) == [
        (d, n) for d in sorted(copy_counts) for n in range(copy_counts[d])
    ]
    hot_counts = [copy_counts.get(doc_id, 0) for doc_id in range(1000, 6000)]
    assert np.var(hot_counts) == pytest.approx(1.2, rel=0.1)
    assert hot_counts.count(0) / 5000 == pytest.approx(math.exp(-1.2), abs=0.02)
    for chunk in np.array_split([row.source == "hot" for row in rows], 12):
        assert chunk.mean() == pytest.approx(0.5, abs=0.07)


def test_exponent_smooths_source_distribution(skewed):
    rates = mixing.compute_sampling_rates(skewed, None, 0.5, 1.0, F.lit(1)).collect()
    total = sum(math.sqrt(row.size) for row in rates)
    assert [row.rate * row.size for row in rates] == pytest.approx(
        [6000 * row.size**0.5 / total for row in rates]
    )


def test_mix_depends_on_seed_but_not_on_partitioning_or_join_strategy(
    awkward, monkeypatch
):
    baseline = mix_sources(awkward).collect()
    assert baseline != mix_sources(awkward, seed=1).collect()
    monkeypatch.setattr(mixing, "BROADCAST_SOURCES", 1)
    assert baseline == mix_sources(awkward.repartition(5)).collect()


def test_preserves_conflicting_columns(awkward):
    assert_conflicting_columns_preserved(
        mix_sources(with_conflicting_columns(awkward)), "rate", "copy"
    )


def test_excludes_sources_without_text(skewed):
    assert mix_sources(skewed.withColumn("text", F.lit(None).cast("string"))).isEmpty()


@pytest.mark.parametrize("weight", [-1, math.nan, math.inf])
def test_rejects_invalid_weights(skewed, weight):
    with pytest.raises(ValueError, match="finite"):
        mix_sources(skewed, {"hot": weight})
