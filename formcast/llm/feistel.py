"""Keyed permutations over arbitrary integer ranges (Black and Rogaway, 2002)."""

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

_ROUNDS = 10


@dataclass(frozen=True)
class Permutation:
    """A family of permutations, one per ``tweak`` and bound. Set ``reverse`` to invert them.

    A Feistel network arranges all values in a secret cycle, and each value maps to its successor.
    Unlike a plain Feistel network, this avoids fixed points, where a value is its own pseudonym.
    """

    key: bytes = field(repr=False)
    reverse: bool = False

    def number(self, tweak: str, value: int, bound: int) -> int:
        """Permute ``value`` within the range 0 to ``bound - 1``."""
        keyed_hash = hashlib.blake2b(
            f"{tweak}|{bound}|".encode(), key=hashlib.sha256(self.key).digest()
        )
        position = _permute_with_cycle_walking(
            keyed_hash, value, bound, backward=False
        ) + (-1 if self.reverse else 1)
        return _permute_with_cycle_walking(
            keyed_hash, position % bound, bound, backward=True
        )

    def symbols(
        self, tweak: str, symbols: Sequence, alphabets: Sequence[Sequence]
    ) -> list:
        """Permute a sequence as a mixed-radix number, preserving the alphabet at each position."""
        value = 0
        for symbol, alphabet in zip(symbols, alphabets):
            value = value * len(alphabet) + alphabet.index(symbol)
        value = self.number(tweak, value, math.prod(map(len, alphabets)))
        permuted = []
        for alphabet in reversed(alphabets):
            value, index = divmod(value, len(alphabet))
            permuted.append(alphabet[index])
        return permuted[::-1]


def _permute_with_cycle_walking(
    keyed_hash: hashlib.blake2b, value: int, bound: int, backward: bool
) -> int:
    """Permute over the smallest square domain covering ``bound``, repeating until in range."""
    radix = math.isqrt(bound - 1) + 1

    def round_function(round_index: int, half: int) -> int:
        hasher = keyed_hash.copy()
        hasher.update(f"{round_index}|{half}".encode())
        return int.from_bytes(hasher.digest())

    while True:
        left, right = divmod(value, radix)
        if backward:
            for round_index in reversed(range(_ROUNDS)):
                left, right = (right - round_function(round_index, left)) % radix, left
        else:
            for round_index in range(_ROUNDS):
                left, right = right, (left + round_function(round_index, right)) % radix
        value = left * radix + right
        if value < bound:
            return value
