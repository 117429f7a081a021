"""Keyed permutations of ``range(size)`` using a Feistel network with cycle walking (Black and Rogaway, 2002)."""

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

_ROUNDS = 10


@dataclass(frozen=True)
class Feistel:
    """A permutation determined by the key, domain size and ``tweak``. Set ``inverse`` to apply its inverse."""

    key: bytes = field(repr=False)
    inverse: bool = False

    def __post_init__(self):
        if not self.key:
            raise ValueError("The key must not be empty")

    def permute(self, value: int, size: int, tweak: str) -> int:
        """Permute ``value`` within ``range(size)``.

        The network's domain size is a perfect square, so it is reapplied until the result is below
        ``size`` (cycle walking).
        """
        modulus = math.isqrt(size - 1) + 1
        keyed_hash = hashlib.shake_256(
            hashlib.sha256(self.key).digest() + f"{tweak}:{size:x}:".encode()
        )

        def round_function(round_index: int, half: int) -> int:
            state = keyed_hash.copy()
            state.update(f"{round_index}:{half:x}".encode())
            return int.from_bytes(state.digest(modulus.bit_length() // 8 + 16))

        while True:
            left, right = divmod(value, modulus)
            if self.inverse:
                for round_index in reversed(range(_ROUNDS)):
                    left, right = (
                        right - round_function(round_index, left)
                    ) % modulus, left
            else:
                for round_index in range(_ROUNDS):
                    left, right = (
                        right,
                        (left + round_function(round_index, right)) % modulus,
                    )
            value = left * modulus + right
            if value < size:
                return value

    def permute_fields[T](
        self, fields: Sequence[T], domains: Sequence[Sequence[T]], tweak: str
    ) -> list[T]:
        """Permute several fields as one mixed-radix number, keeping each field within its domain."""
        value = 0
        for item, domain in zip(fields, domains):
            value = value * len(domain) + domain.index(item)
        value = self.permute(value, math.prod(map(len, domains)), tweak)
        permuted = []
        for domain in reversed(domains):
            value, digit = divmod(value, len(domain))
            permuted.append(domain[digit])
        return permuted[::-1]
