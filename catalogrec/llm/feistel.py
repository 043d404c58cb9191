"""A keyed permutation of mixed-radix numbers, implemented with built-in column expressions.

This is the alternating Feistel network of Black and Rogaway (2002). Each round adds a keyed hash of
one half of the digits to the other half, digit by digit and modulo each radix, so it permutes
exactly the given domain and needs no cycle walking.
"""

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    lit,
    pmod,
    sequence,
    sha2,
    transform,
    when,
    xxhash64,
)

from catalogrec.llm.corpus import let
from catalogrec.schemas import LONG_ARRAY

ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """A permutation defined by a ``key`` and a ``tweak`` that identifies the value type.

    Set ``inverse`` to reverse the permutation.
    """

    key: str = field(repr=False)
    tweak: str
    inverse: bool = False

    def permute(self, digits: Column, radices: Column) -> Column:
        """Apply the permutation to an array of digits, each of which must be below its radix."""
        first_round, last_round = (ROUNDS - 1, 0) if self.inverse else (0, ROUNDS - 1)
        return let(
            radices.cast(LONG_ARRAY),
            lambda radix_array: aggregate(
                sequence(lit(first_round), lit(last_round)),
                digits.cast(LONG_ARRAY),
                lambda state, round_index: self._round(state, radix_array, round_index),
            ),
        )

    def _round(self, digits: Column, radices: Column, round_index: Column) -> Column:
        fixed_half = F.filter(digits, lambda _, i: (i + round_index) % 2 == 1)
        hash_inputs = [lit(self.key), lit(self.tweak), round_index, radices, fixed_half]
        digest = sha2(concat_ws("|", *[col.cast("string") for col in hash_inputs]), 256)

        def shift_digit(seed: Column, digit: Column, i: Column) -> Column:
            shift = pmod(xxhash64(seed, i), radices[i]) * (-1 if self.inverse else 1)
            shifted_digit = pmod(digit + shift, radices[i])
            return when((i + round_index) % 2 == 0, shifted_digit).otherwise(digit)

        return let(
            digest,
            lambda seed: transform(
                digits, lambda digit, i: shift_digit(seed, digit, i)
            ),
        )
