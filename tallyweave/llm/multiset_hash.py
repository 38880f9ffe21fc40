"""Homomorphic multiset hashing of a text's paragraphs, using only built-in Spark functions.

Each paragraph is hashed to a wide vector, and a text's fingerprint is the sum of those vectors modulo a power of
two (Bellare and Micciancio, 1997). It depends on which paragraphs occur and how often, but not on their order, so
fingerprints can be merged or incrementally updated without the original text.

The lanes (components) of a paragraph vector are small and zero-centered, so vectors of different paragraphs are
nearly orthogonal and the sum also serves as a similarity sketch: see :func:`estimate_dice_similarity`. The
fingerprint detects accidental differences; it is not cryptographically secure.

A paragraph is a non-empty line. A null or empty text has no paragraphs and an all-zero fingerprint.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.llm.columns import let

LANES = 128
LANE_BITS = 16

_MODULUS = 1 << LANE_BITS
_HEX_DIGITS_PER_LANE = LANE_BITS // 4

# Each lane of a paragraph vector maps one nibble of a 64-bit hash to one of the 16 odd integers from -15 to 15.
_HASHES_PER_PARAGRAPH = LANES // 16
_NIBBLE_MASK = 15

# Four nibbles are summed per addition, packed into 16-bit fields. The block size is small enough to prevent overflow.
_PACKED_NIBBLES_MASK = 0x000F_000F_000F_000F
_BLOCK_PARAGRAPHS = 2048


def fingerprint_documents(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Add a deterministic ``fingerprint`` column computed from each document's full text. Does not shuffle."""
    return documents.withColumn("fingerprint", fingerprint(F.col(text_column)))


def fingerprint(text: Column) -> Column:
    """Return the text's fingerprint as an array of ``LANES`` integers of ``LANE_BITS`` bits each."""
    paragraphs = F.array_remove(F.split(F.coalesce(text, F.lit("")), "\n"), "")

    def sum_blocks(digests: Column) -> Column:
        block_starts = F.sequence(
            F.lit(1), F.size(digests) + 1, F.lit(_BLOCK_PARAGRAPHS)
        )
        blocks = F.transform(
            block_starts, lambda first: F.slice(digests, first, _BLOCK_PARAGRAPHS)
        )
        return F.aggregate(
            F.transform(blocks, _sum_block_vectors),
            F.array_repeat(F.lit(0), LANES),
            add,
        )

    return let(
        F.transform(paragraphs, lambda paragraph: F.unhex(F.sha2(paragraph, 256))),
        sum_blocks,
    )


def add(first: Column, second: Column) -> Column:
    """Merge two fingerprints into the fingerprint of their combined paragraphs."""
    return F.zip_with(first, second, lambda a, b: _wrap_lane(a + b))


def subtract_fingerprints(total: Column, subset: Column) -> Column:
    """Return the fingerprint ``total`` with the paragraphs of the fingerprint ``subset`` removed."""
    return F.zip_with(total, subset, lambda a, b: _wrap_lane(a - b))


def update(current: Column, inserted: Column, deleted: Column) -> Column:
    """Update a fingerprint by adding the paragraphs of the ``inserted`` text and removing those of ``deleted``."""
    return subtract_fingerprints(
        add(current, fingerprint(inserted)), fingerprint(deleted)
    )


def aggregate_fingerprints(
    df: DataFrame, key: str, fingerprint_column: str = "fingerprint"
) -> DataFrame:
    """Return the combined ``fingerprint`` of all rows for each value of ``key``, including null.

    Useful for comparing entire sources or copies of a corpus. Lanes are partially aggregated before the shuffle,
    so hot keys do not cause skew.
    """
    lanes_df = df.select(
        F.col(key).alias("key"), F.posexplode(fingerprint_column).alias("lane", "value")
    )
    lane_sums_df = lanes_df.groupBy("key", "lane").agg(
        _wrap_lane(F.sum("value")).cast("int").alias("value")
    )
    ordered_lanes = F.sort_array(F.collect_list(F.struct("lane", "value")))["value"]
    return lane_sums_df.groupBy(F.col("key").alias(key)).agg(
        ordered_lanes.alias("fingerprint")
    )


def estimate_dice_similarity(first: Column, second: Column) -> Column:
    """Estimate the Dice coefficient (0 to 1) of two texts' paragraphs from their fingerprints.

    The result is 1 only for equal fingerprints, and its standard error is about ``1 / sqrt(LANES)``. Repeated
    paragraphs carry more weight, and thousands of repeats overflow the lanes and mask the other paragraphs.
    Paragraphs must match exactly, so two different one-line texts score near 0 even if they are near-duplicates.
    """

    def compute_terms(a: Column, b: Column) -> Column:
        return F.struct((2 * a * b).alias("shared"), (a * a + b * b).alias("all"))

    def sum_array(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)

    def compute_ratio(terms: Column) -> Column:
        return F.greatest(
            F.lit(0.0),
            F.coalesce(
                F.try_divide(sum_array(terms["shared"]), sum_array(terms["all"])),
                F.lit(1.0),
            ),
        )

    return let(
        F.zip_with(
            F.transform(first, _to_signed),
            F.transform(second, _to_signed),
            compute_terms,
        ),
        compute_ratio,
    )


def to_hex(lanes: Column) -> Column:
    """Encode a fingerprint as a lowercase hex string, in lane order."""
    return F.lower(
        F.array_join(
            F.transform(
                lanes, lambda lane: F.lpad(F.hex(lane), _HEX_DIGITS_PER_LANE, "0")
            ),
            "",
        )
    )


def from_hex(hex_string: Column) -> Column:
    """Decode a hex string produced by :func:`to_hex` into a fingerprint."""
    lanes = F.regexp_extract_all(hex_string, F.lit(f".{{{_HEX_DIGITS_PER_LANE}}}"), 0)
    return F.transform(lanes, lambda lane: F.conv(lane, 16, 10).cast("int"))


def _sum_block_vectors(digests: Column) -> Column:
    """Sum the paragraph vectors for one block of paragraph digests."""

    def compute_packed_sums(hashes: Column) -> Column:
        def sum_nibbles_at(shift: int) -> Column:
            zero = F.lit(0).cast("bigint")
            return F.aggregate(
                hashes,
                zero,
                lambda acc, h: acc
                + F.shiftright(h, shift).bitwiseAND(_PACKED_NIBBLES_MASK),
            )

        return F.array(*map(sum_nibbles_at, range(0, 16, 4)))

    def unpack_lanes(packed: Column) -> Column:
        fields = (
            F.shiftright(packed, shift).bitwiseAND(0xFFFF).cast("int")
            for shift in range(0, 64, 16)
        )
        return F.array(
            *(2 * field - _NIBBLE_MASK * F.size(digests) for field in fields)
        )

    seeds = F.lit(list(range(_HASHES_PER_PARAGRAPH)))
    hashes = F.transform(
        seeds,
        lambda seed: F.transform(digests, lambda digest: F.xxhash64(seed, digest)),
    )
    return F.flatten(
        F.transform(F.flatten(F.transform(hashes, compute_packed_sums)), unpack_lanes)
    )


def _wrap_lane(value: Column) -> Column:
    return value.bitwiseAND(_MODULUS - 1)


def _to_signed(lane: Column) -> Column:
    return (_wrap_lane(lane + _MODULUS // 2) - _MODULUS // 2).cast("double")
