"""Hash expressions for sampling and sketches.

All are built from ``sha1`` and string arithmetic so they run in the JVM.  The
160-bit modulus is folded over five 32-bit pieces,
``acc = (acc * 2^32 + piece) mod n``, which stays inside a signed long for any
``n <= 2^31``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hash_bucket(key, n: int) -> Column:
    """SHA-1 digest of the key's UTF-8 bytes as an unsigned 160-bit big-endian
    integer, modulo ``n``."""
    if not 1 <= n <= 2 ** 31:
        raise ValueError("n must be in 1..2^31")

    def remainder(digest):
        acc = F.lit(0).cast("long")
        for i in range(5):
            acc = (acc * _TWO_32 + F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")) % n
        return acc.cast("int")

    # Inside a lambda the digest is a value, so it is computed once a key.
    return F.get(F.transform(F.array(F.sha1(_col(key))), remainder), 0)


def _reversed_prefix64(key) -> Column:
    """Hex of the first eight digest bytes in reverse order (a little-endian
    unsigned 64-bit word)."""
    digest = F.sha1(_col(key))
    return F.concat(*[F.substring(digest, 2 * i + 1, 2) for i in range(7, -1, -1)])


def loglog_bucket(key, bits: int = 4) -> Column:
    """Bucket of a key: the top ``bits`` bits of the 64-bit word."""
    if bits != 4:
        word = F.conv(_reversed_prefix64(key), 16, 2)
        padded = F.lpad(word, 64, "0")
        return F.conv(F.substring(padded, 1, bits), 2, 10).cast("int")
    return F.conv(F.substring(_reversed_prefix64(key), 1, 1), 16, 10).cast("int")


def loglog_zeros(key, bits: int = 4) -> Column:
    """Leading zeros of the low ``64 - bits`` bits of the word, counted within
    that width; all zero gives the full width."""
    width = 64 - bits
    padded = F.lpad(F.conv(_reversed_prefix64(key), 16, 2), 64, "0")
    rest = F.substring(padded, bits + 1, width)
    first_one = F.instr(rest, "1")
    return F.when(first_one == 0, F.lit(width)).otherwise(first_one - 1).cast("int")
