"""Composable fingerprints for sequences of conversation turns, using only built-in Spark functions.

Each turn is hashed to an affine map ``x -> hash + base * x`` modulo a prime, and a sequence to the product of its
turns' maps (Karp and Rabin, 1987). Products form a monoid, so the fingerprint of a concatenation can be computed
from the fingerprints of its parts. Each product also has an inverse, which removes a prefix. Neither operation
needs the original text.

A product is a struct of ``n_turns``, ``n_chars`` and one hash value per independent lane.
"""

import json
import random
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

PRIME = 2**31 - 1
LANES = 4


class TurnMonoid:
    """A seeded set of hash functions and bases. Different seeds give independent fingerprints."""

    def __init__(self, seed: int, prime: int = PRIME, lanes: int = LANES):
        self._seed, self._prime = seed, prime
        rng = random.Random(seed)
        self._bases = {f"lane_{lane}": rng.randrange(2, prime) for lane in range(lanes)}

    def identity(self) -> Column:
        """Return the product of the empty sequence."""
        return self._product(F.lit(0), F.lit(0), (F.lit(0) for _ in self._bases))

    def turn_hashes(self, role: Column, text: Column) -> Column:
        """Return an array of hashes for a single turn, one per lane."""
        return F.array(
            *(
                F.xxhash64(F.lit(f"{self._seed} {lane}"), role, text)
                for lane in self._bases
            )
        )

    def terms(self, hashes: Column, position: Column) -> dict[str, Column]:
        """Return, for each lane, the polynomial term contributed by the turn at a 1-based position.

        In this expanded form, the products of all prefixes of a conversation are running sums of the terms.
        """
        return {
            lane: self._reduced(hashes[index])
            * self._power(base, position - 1)
            % self._prime
            for index, (lane, base) in enumerate(self._bases.items())
        }

    def from_sums(self, n_turns: Column, n_chars: Column) -> Column:
        """Build a product from columns that hold the summed :meth:`terms` and are named after their lanes."""
        return self._product(n_turns, n_chars, map(F.col, self._bases))

    def compose(self, first: Column, second: Column) -> Column:
        """Return the product of the concatenation of two sequences."""
        lanes = (
            first[lane] + self._power(base, first.n_turns) * second[lane]
            for lane, base in self._bases.items()
        )
        return self._product(
            first.n_turns + second.n_turns, first.n_chars + second.n_chars, lanes
        )

    def inverse(self, product: Column) -> Column:
        """Return the left inverse of a product, so that composing the two gives the identity."""
        lanes = (
            -product[lane] * self._power(base, -product.n_turns)
            for lane, base in self._bases.items()
        )
        return self._product(-product.n_turns, -product.n_chars, lanes)

    def _product(
        self, n_turns: Column, n_chars: Column, lanes: Iterable[Column]
    ) -> Column:
        fields = {
            "n_turns": n_turns,
            "n_chars": n_chars,
            **dict(zip(self._bases, map(self._reduced, lanes))),
        }
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in fields.items())
        )

    def _reduced(self, value: Column) -> Column:
        return F.pmod(value, F.lit(self._prime))

    def _power(self, base: int, exponent: Column) -> Column:
        """Raise ``base`` to any integer power modulo the prime, using one lookup table per exponent byte."""
        exponent = F.pmod(exponent, F.lit(self._prime - 1)).cast("int")
        power = F.lit(1)
        for shift in range(0, self._prime.bit_length(), 8):
            table = json.dumps(
                [pow(base, byte << shift, self._prime) for byte in range(256)]
            )
            factor = F.from_json(F.lit(table), "array<bigint>")[
                F.shiftright(exponent, shift).bitwiseAND(255)
            ]
            power = power * factor % self._prime
        return power
