"""A keyed permutation of short digit arrays, implemented as a Spark expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat_ws,
    conv,
    lit,
    pmod,
    sha2,
    size,
    struct,
    substring,
    transform,
    when,
)

ROUNDS = 10


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once no matter how often ``func`` references it."""
    return transform(array(value), lambda x: func(x))[0]


def permute(
    digits: Column, radices: Column, key: Column, inverse: bool = False
) -> Column:
    """Apply a keyed bijection to an array of mixed-radix ``digits``, each less than its entry in ``radices``.

    Uses an alternating Feistel network whose halves are the even and odd positions. Each round shifts the digits
    of one half by a SHA-256 hash of ``key`` and the other half. Set ``inverse`` to reverse the permutation.
    """

    def apply_rounds(params: Column) -> Column:
        def apply_round(state: Column, round_no: Column) -> Column:
            def shift_digit(seed: Column, digit: Column, pos: Column) -> Column:
                offset = conv(
                    substring(sha2(concat_ws("|", seed, pos), 256), 1, 12), 16, 10
                ).cast("long")
                shifted = pmod(
                    digit - offset if inverse else digit + offset,
                    params["radices"][pos],
                ).cast("int")
                return when(pos % 2 == round_no % 2, shifted).otherwise(digit)

            other_half = F.filter(state, lambda _, pos: pos % 2 != round_no % 2).cast(
                "array<string>"
            )
            seed_expr = concat_ws("|", params["key"], size(state), round_no, other_half)
            return bind(
                seed_expr,
                lambda seed: transform(
                    state, lambda digit, pos: shift_digit(seed, digit, pos)
                ),
            )

        rounds = list(range(ROUNDS))
        return aggregate(
            lit(rounds[::-1] if inverse else rounds),
            digits.cast("array<int>"),
            apply_round,
        )

    return bind(struct(radices.alias("radices"), key.alias("key")), apply_rounds)
