"""Order-independent fingerprints for comparing groups of strings without collecting or sorting them."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, conv, sha2, substring

# Digests are summed as eight 24-bit segments, so each bigint sum fits 2**39 rows without overflow.
_SEGMENT_DIGITS = 6
_SEGMENT_STARTS = range(1, 8 * _SEGMENT_DIGITS, _SEGMENT_DIGITS)


def digest(text: Column) -> Column:
    """Return the SHA-256 digest of a string, for use with `digest_sum`."""
    return sha2(text, 256)


def digest_sum(hashes: Column) -> Column:
    """Aggregate a group's digests into a fingerprint of its multiset of strings.

    Sums are order-independent and partially aggregated map-side, so the strings are never shuffled.
    The probability that two different groups collide on all 192 bits is about 1 in 10**57.
    """
    segments = (
        conv(substring(hashes, start, _SEGMENT_DIGITS), 16, 10).cast("bigint")
        for start in _SEGMENT_STARTS
    )
    return array(*map(F.sum, segments))
