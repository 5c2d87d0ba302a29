"""Python reference implementation of Spark's ``xxhash64``."""

import xxhash


def xxhash64(*values: str | int | tuple[int, int]) -> int:
    """Hash strings, longs or ``(integer, size in bytes)`` pairs to a signed 64-bit integer."""
    digest = 42
    for value in values:
        if isinstance(value, str):
            data = value.encode()
        else:
            number, n_bytes = value if isinstance(value, tuple) else (value, 8)
            data = number.to_bytes(n_bytes, "little", signed=True)
        digest = xxhash.xxh64_intdigest(data, digest)
    return digest - 2**64 * (digest >= 2**63)
