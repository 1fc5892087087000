"""Deterministic pseudo-random values, computed by hashing a seed and the row's key columns.

Unlike `rand()`, the results are stable across repartitioning and task retries.
Values generated with different salts are independent, even with the same seed.
"""

from __future__ import annotations

from blocklens.functions.sql import Sql, literal

RANDOM_BITS = 63


def seeded_random(seed: int, salt: str, *keys: Sql) -> Sql:
    """Return a uniformly distributed integer in `[0, 2**RANDOM_BITS)`."""
    hashed = f"xxhash64({seed}L, {literal(salt)}, {', '.join(keys)})"
    return f"shiftrightunsigned({hashed}, {64 - RANDOM_BITS})"


def uniform(seed: int, salt: str, *keys: Sql) -> Sql:
    """Return a uniformly distributed double in `[0, 1)`."""
    return f"(shiftright({seeded_random(seed, salt, *keys)}, {RANDOM_BITS - 53}) / {2**53}D)"
