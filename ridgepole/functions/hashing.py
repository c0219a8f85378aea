"""Salted hashes of row keys.

Splits, folds and samples use these instead of a random number generator, so row assignment is
deterministic across engines, partitionings and task retries.
"""

from __future__ import annotations

from ridgepole.functions.sql import literal

HASH_RANGE = 2**32


def key_digest(salt: str, key: str) -> str:
    """Compute the hexadecimal MD5 digest of ``<salt>:<key>``."""
    return f"md5(concat({literal(salt + ':')}, string({key})))"


def key_hash(salt: str, key: str) -> str:
    """Convert the first 32 bits of the digest to an integer in ``[0, HASH_RANGE)``."""
    return f"bigint(conv(substr({key_digest(salt, key)}, 1, 8), 16, 10))"


def is_sampled(salt: str, key: str, fraction: float) -> str:
    """Build a predicate that samples approximately ``fraction`` of all keys."""
    return f"{key_hash(salt, key)} < {literal(float(fraction * HASH_RANGE))}"
