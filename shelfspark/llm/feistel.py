"""A keyed, format-preserving permutation implemented as a Spark SQL expression."""

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfspark.llm.columns import let

ROUNDS = 10


def _to_comma_separated(numbers: Column) -> Column:
    return F.array_join(numbers.cast("array<string>"), ",")


class FeistelCipher:
    """An alternating Feistel network over mixed-radix symbols.

    The two halves are the symbols at even and odd indices. Each round shifts one half by amounts derived from a
    keyed SHA-256 digest of the other, so the mapping is invertible and collision-free. Every symbol stays below
    its radix, which preserves the format without cycle walking. Set ``inverse`` to decrypt with the same key.

    A digest of the key appears in the query plan, so treat plans and event logs as being as sensitive as the key.
    """

    def __init__(self, key: str, inverse: bool = False) -> None:
        if not key:
            raise ValueError("the key must not be empty")
        self._key = hashlib.sha256(key.encode()).hexdigest()
        self._direction = -1 if inverse else 1

    def permute(self, symbols: Column, radices: Column, tweak: Column) -> Column:
        """Permute an array of integers, each below its corresponding radix. The tweak selects the permutation."""

        def run_rounds(moduli: Column) -> Column:
            def apply_round(state: Column, round_num: Column) -> Column:
                def is_active(index: Column) -> Column:
                    return (index + round_num) % 2 == 0

                def shift_active_half(digest: Column) -> Column:
                    def shift_symbol(symbol: Column, index: Column) -> Column:
                        shift = F.when(
                            is_active(index),
                            F.pmod(F.xxhash64(digest, index), moduli[index]),
                        ).otherwise(0)
                        return F.pmod(symbol + self._direction * shift, moduli[index])

                    return F.transform(state, shift_symbol)

                fixed_half = F.filter(state, lambda _, index: ~is_active(index))
                message = [
                    F.lit(self._key),
                    round_num.cast("string"),
                    _to_comma_separated(moduli),
                    _to_comma_separated(fixed_half),
                    tweak,
                ]
                return let(F.sha2(F.concat_ws("|", *message), 256), shift_active_half)

            first, last = (1, ROUNDS)[:: self._direction]
            return F.aggregate(
                F.sequence(F.lit(first), F.lit(last)),
                symbols.cast("array<bigint>"),
                apply_round,
            )

        return let(radices, run_rounds)

    def permute_characters(self, characters: Column, tweak: Column) -> Column:
        """Permute a string of digits and letters (a-z), mapping digits to digits and letters to letters."""

        def permute_codes(codes: Column) -> Column:
            def base_code(code: Column) -> Column:
                return F.when(code <= ord("9"), ord("0")).otherwise(ord("a"))

            symbols = F.transform(codes, lambda code: code - base_code(code))
            radices = F.transform(
                codes, lambda code: F.when(code <= ord("9"), 10).otherwise(26)
            )
            permuted = self.permute(symbols, radices, tweak)
            return F.array_join(
                F.zip_with(
                    codes,
                    permuted,
                    lambda code, symbol: F.char(base_code(code) + symbol),
                ),
                "",
            )

        return let(
            F.transform(F.regexp_extract_all(characters, F.lit("."), 0), F.ascii),
            permute_codes,
        )
