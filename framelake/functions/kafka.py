"""Kafka conventions as column expressions: the default partitioner and
decimal entity ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Constants of the 32-bit MurmurHash2 used by Kafka's default partitioner.
MURMUR2_SEED = 0x9747B28C
MURMUR2_M = 0x5BD1E995
MURMUR2_R = 24

_MASK32 = 0xFFFFFFFF


def _mul32(a: Column, m: int) -> Column:
    """(a * m) mod 2**32 for a in [0, 2**32), without 64-bit overflow."""
    lo = a.bitwiseAND(F.lit(0xFFFF)) * F.lit(m)
    hi = F.shiftleft((F.shiftrightunsigned(a, 16) * F.lit(m)).bitwiseAND(F.lit(0xFFFF)), 16)
    return (lo + hi).bitwiseAND(F.lit(_MASK32))


def _u32_le(b: Column, pos: Column) -> Column:
    """Unsigned little-endian 32-bit word at 1-based ``pos``."""
    h = F.hex(b.substr(pos, F.lit(4)))
    swapped = F.concat(F.substring(h, 7, 2), F.substring(h, 5, 2), F.substring(h, 3, 2), F.substring(h, 1, 2))
    return F.conv(swapped, 16, 10).cast("bigint")


def _byte(b: Column, pos: Column) -> Column:
    return F.coalesce(F.conv(F.hex(b.substr(pos, F.lit(1))), 16, 10).cast("bigint"), F.lit(0).cast("bigint"))


def _let(value: Column, body) -> Column:
    """``body(v)`` with ``v`` bound to ``value``, evaluated once.

    Spark SQL has no let-binding; a one-element ``aggregate`` gives one, so
    a value used several times by the next mixing step is not copied into
    the expression tree again at every step.
    """
    return F.aggregate(F.array(value), F.lit(0).cast("bigint"), lambda _acc, v: body(v))


def murmur2(key: Column) -> Column:
    """Kafka's murmur2 hash of a binary key, as an unsigned 32-bit value."""
    n = F.octet_length(key).cast("bigint")
    h0 = F.lit(MURMUR2_SEED).cast("bigint").bitwiseXOR(n).bitwiseAND(F.lit(_MASK32))
    blocks = F.shiftright(n, 2)
    idx = F.when(blocks > 0, F.sequence(F.lit(0).cast("bigint"), blocks - 1)).otherwise(
        F.array().cast("array<bigint>")
    )

    def mix(h: Column, i: Column) -> Column:
        word = _u32_le(key, (i * 4 + 1).cast("int"))
        return _let(
            _mul32(word, MURMUR2_M),
            lambda k1: _let(
                k1.bitwiseXOR(F.shiftrightunsigned(k1, MURMUR2_R)),
                lambda k2: _mul32(h, MURMUR2_M).bitwiseXOR(_mul32(k2, MURMUR2_M)),
            ),
        )

    tail_at = (F.shiftleft(blocks, 2) + 1).cast("int")
    rem = n.bitwiseAND(F.lit(3))
    zero = F.lit(0).cast("bigint")
    tail = (
        F.when(rem >= 3, F.shiftleft(_byte(key, tail_at + 2), 16)).otherwise(zero)
        .bitwiseXOR(F.when(rem >= 2, F.shiftleft(_byte(key, tail_at + 1), 8)).otherwise(zero))
        .bitwiseXOR(F.when(rem >= 1, _byte(key, tail_at)).otherwise(zero))
    )

    def finish(h: Column) -> Column:
        return _let(
            F.when(rem >= 1, _mul32(h.bitwiseXOR(tail), MURMUR2_M)).otherwise(h),
            lambda x2: _let(
                x2.bitwiseXOR(F.shiftrightunsigned(x2, 13)),
                lambda x3: _let(_mul32(x3, MURMUR2_M), lambda x4: x4.bitwiseXOR(F.shiftrightunsigned(x4, 15))),
            ),
        )

    return F.aggregate(idx, h0, mix, finish)


def default_partition(key: Column, partitions: Column | int) -> Column:
    """Partition the default producer picks for a non-null key."""
    parts = F.lit(partitions) if isinstance(partitions, int) else partitions
    return (murmur2(key).bitwiseAND(F.lit(0x7FFFFFFF)) % parts.cast("bigint")).cast("int")


# Decimal text of a signed 64-bit integer: optional '-', then digits.
DECIMAL_ID_PATTERN = r"^-?[0-9]+\z"


def strip_spaces(text: Column) -> Column:
    """Remove surrounding ASCII spaces."""
    return F.regexp_replace(text, r"^ +| +\z", "")


def strip_ascii_whitespace(text: Column) -> Column:
    """Remove surrounding ASCII white space (space, tab, line breaks, FF, VT)."""
    return F.regexp_replace(text, r"^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+\z", "")


def decimal_id(text: Column) -> Column:
    """The 64-bit integer written as decimal text, or null.

    Accepts an optional '-' then digits (leading zeros allowed), within the
    signed 64-bit range; anything else, including '+', spaces or fractions,
    gives null.
    """
    return F.when(text.rlike(DECIMAL_ID_PATTERN), text.try_cast("bigint"))
