"""A keyed permutation of mixed-radix numbers, as a column expression.

It is an alternating Feistel network with digit-wise addition, as in Bellare, Rogaway and Spies, "The FFX
Mode of Operation for Format-Preserving Encryption" (2010), with keyed SHA-256 as the round function.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    concat_ws,
    conv,
    lit,
    pmod,
    sequence,
    sha2,
    size,
    substring,
    transform,
    when,
)

from orderloom.llm.columns import bind_once

ROUNDS = 12


def permute_digits(
    digits: Column, radices: Column, key: Column, tweak: Column, inverse: bool = False
) -> Column:
    """Bijectively map an array of ``digits``, each less than its radix, to another such array.

    Each round adds a hash of the odd-indexed digits to the even-indexed digits, or vice versa.
    ``inverse`` subtracts the same hashes in reverse order. Each ``tweak`` selects a different permutation.
    """

    def apply_round(state: Column, round_index: Column) -> Column:
        unchanged_digits = F.filter(
            state, lambda _, index: (index + round_index) % 2 == 1
        )
        message = concat_ws(
            ":", tweak, round_index, size(state), unchanged_digits.cast("array<string>")
        )

        def shift_digit(round_hash: Column, digit: Column, index: Column) -> Column:
            shift = conv(
                substring(sha2(concat_ws(":", key, round_hash, index), 256), 1, 15),
                16,
                10,
            ).cast("long")
            shifted = pmod(digit - shift if inverse else digit + shift, radices[index])
            return when((index + round_index) % 2 == 0, shifted).otherwise(digit)

        return bind_once(
            sha2(concat(key, message), 256),
            lambda round_hash: transform(
                state, lambda digit, index: shift_digit(round_hash, digit, index)
            ),
        )

    first_round, last_round = (ROUNDS - 1, 0) if inverse else (0, ROUNDS - 1)
    return aggregate(
        sequence(lit(first_round), lit(last_round)),
        digits.cast("array<long>"),
        apply_round,
    )
