"""Keyed permutations of any integer range: a Feistel network with cycle walking (Black and Rogaway, CT-RSA 2002)."""

import hashlib
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from itertools import batched

_ROUNDS = 10
# Keeps each half-block within the 512-bit round hash, even for the largest alphabets.
_SYMBOLS_PER_BLOCK = 48


@dataclass(frozen=True)
class Feistel:
    """A cipher with one permutation per ``tweak`` and range. Reversible with the key, and weak on very small ranges."""

    key: bytes = field(repr=False)
    backwards: bool = False

    def inverse(self) -> "Feistel":
        """Return the inverse cipher."""
        return replace(self, backwards=not self.backwards)

    def number(
        self,
        value: int,
        size: int,
        tweak: str,
        allowed: Callable[[int], bool] = lambda _: True,
    ) -> int:
        """Permute ``value`` within the set of ``allowed`` integers below ``size``. The input must be in that set."""
        modulus = math.isqrt(size - 1) + 1
        base_hash = hashlib.blake2b(
            f"{tweak}:{size}:".encode(), key=hashlib.blake2b(self.key).digest()
        )
        while True:
            halves = list(divmod(value, modulus))
            for round_index in (
                reversed(range(_ROUNDS)) if self.backwards else range(_ROUNDS)
            ):
                round_hash = base_hash.copy()
                round_hash.update(
                    f"{round_index}:{halves[1 - round_index % 2]}".encode()
                )
                shift = int.from_bytes(round_hash.digest())
                halves[round_index % 2] = (
                    halves[round_index % 2] + (-shift if self.backwards else shift)
                ) % modulus
            value = halves[0] * modulus + halves[1]
            if value < size and allowed(value):
                return value

    def symbols(
        self, symbols: Sequence, alphabets: Sequence[Sequence], tweak: str
    ) -> list:
        """Apply the cipher to a sequence, keeping each symbol within the alphabet for its position.

        Long sequences are processed in chained blocks: each block's tweak includes the previous block's ciphertext.
        """
        output, block_tweak = [], tweak
        for block in batched(zip(symbols, alphabets, strict=True), _SYMBOLS_PER_BLOCK):
            value, size = 0, 1
            for symbol, alphabet in block:
                value = value * len(alphabet) + alphabet.index(symbol)
                size = size * len(alphabet)
            permuted = self.number(value, size, block_tweak)
            block_tweak = f"{tweak} after {value if self.backwards else permuted}"
            for _, alphabet in block:
                symbol_index, permuted = divmod(permuted, size := size // len(alphabet))
                output.append(alphabet[symbol_index])
        return output
