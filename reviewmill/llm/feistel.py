"""A keyed permutation of short vectors of bounded integers, implemented as a column expression."""

import hashlib
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewmill.llm.frames import evaluate_once

_ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """An alternating Feistel network whose two halves are the even and the odd positions of a vector.

    Each round adds a keyed SHA-256 of one half to the other, modulo each position's radix. This gives an exact
    permutation of any mixed-radix domain without cycle walking. ``inverse`` decrypts by subtracting in reverse order.
    """

    key: str = field(repr=False)
    inverse: bool = False

    def permute(
        self, values: Column, lows: Column, highs: Column, tweak: Column | str
    ) -> Column:
        """Map an array to one within the same inclusive bounds, or to null if any value is out of bounds.

        Each tweak selects an independent permutation.
        """
        tweak = F.lit(tweak)

        def permute_if_in_bounds(inputs: Column) -> Column:
            in_bounds = F.zip_with(
                inputs.digits,
                inputs.sizes,
                lambda digit, radix: (digit >= 0) & (digit < radix),
            )
            permuted = self._rounds(inputs.digits, inputs.sizes, tweak)
            return F.when(
                F.forall(in_bounds, lambda x: x),
                F.zip_with(permuted, lows, lambda digit, low: digit + low),
            )

        digits = F.zip_with(values, lows, lambda value, low: value.cast("long") - low)
        radices = F.zip_with(highs, lows, lambda high, low: high - low + 1)
        return evaluate_once(
            F.struct(digits.alias("digits"), radices.alias("sizes")),
            permute_if_in_bounds,
        )

    def permute_characters(self, text: Column, tweak: Column | str) -> Column:
        """Map digits to digits and ASCII letters to letters of the same case. The mapping is case-insensitive."""

        def get_bounds(chars: Column, bound_index: int) -> Column:
            def get_class_bound(char: Column) -> Column:
                cases = [
                    F.when(char.between(*bounds), ord(bounds[bound_index]))
                    for bounds in ("09", "AZ", "az")
                ]
                return F.coalesce(*cases, F.ascii(char))

            return F.transform(chars, get_class_bound)

        def replace_chars(chars: Column) -> Column:
            codes = F.transform(chars, lambda char: F.ascii(char))
            permuted = self.permute(
                codes, get_bounds(chars, 0), get_bounds(chars, 1), tweak
            )
            replaced = F.zip_with(
                chars,
                permuted,
                lambda char, code: F.when(code < 128, F.char(code)).otherwise(char),
            )
            return F.array_join(replaced, "")

        return evaluate_once(F.split(text, ""), replace_chars)

    def _rounds(self, digits: Column, radices: Column, tweak: Column) -> Column:
        key_digest = F.lit(hashlib.sha256(self.key.encode()).hexdigest())

        def apply_round(state: Column, round_num: Column) -> Column:
            fixed_half = F.filter(
                state, lambda _, index: (index + round_num) % 2 == 0
            ).cast("array<string>")
            digest = F.sha2(
                F.concat_ws(
                    ",", key_digest, tweak, round_num, F.size(state), fixed_half
                ),
                256,
            )

            def shift_digit(digit: Column, index: Column, seed: Column) -> Column:
                radix = F.get(radices, index)
                shift = F.pmod(F.xxhash64(seed, index), radix) * (
                    (index + round_num) % 2
                )
                return F.pmod(digit - shift if self.inverse else digit + shift, radix)

            return evaluate_once(
                digest,
                lambda seed: F.transform(
                    state, lambda digit, index: shift_digit(digit, index, seed)
                ),
            )

        round_nums = F.sequence(F.lit(1), F.lit(_ROUNDS))
        return F.aggregate(
            F.reverse(round_nums) if self.inverse else round_nums,
            digits.cast("array<long>"),
            apply_round,
        )
