"""Column expressions over binary values.

All of these compile to Spark's built-in expressions, so they run inside
whole-stage code generation on the executors.  Spark runs with ANSI
arithmetic, where integer overflow throws; 64-bit arithmetic on raw bytes is
therefore done with bit operators, which wrap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A varint is a run of bytes with the high bit set, closed by one without it.
# Matched on upper-case hex, two characters per byte; at most ten bytes.
VARINT_HEX_PATTERN = r"^((?:[89A-F][0-9A-F])*[0-7][0-9A-F])"
MAX_VARINT_BYTES = 10


def lit_int(value: int) -> Column:
    return F.lit(value).cast("int")


def byte_at(b: Column, pos: Column | int) -> Column:
    """Unsigned byte at 1-based ``pos`` (null when out of range)."""
    pos = lit_int(pos) if isinstance(pos, int) else pos
    return F.conv(F.hex(b.substr(pos, lit_int(1))), 16, 10).cast("int")


def uint_be(b: Column, pos: int, length: int) -> Column:
    """Unsigned big-endian integer of ``length`` (at most 7) bytes at ``pos``."""
    return F.conv(F.hex(b.substr(lit_int(pos), lit_int(length))), 16, 10).cast("bigint")



def utf8_text(b: Column) -> Column:
    """Bytes read as UTF-8, each invalid sequence replaced by U+FFFD."""
    return F.make_valid_utf8(b.cast("string"))


def varint_digits_sql(body: str, pos: str) -> str:
    """SQL text of the hex digits of the varint at ``pos`` ('' when the body
    ends first or the varint runs past ten bytes)."""
    return f"regexp_extract(hex(substr({body}, {pos}, {MAX_VARINT_BYTES})), '{VARINT_HEX_PATTERN}', 1)"


def varint_from_digits_sql(digits: str) -> tuple[str, str]:
    """(zigzag, nbytes) SQL text from a column of matched varint digits.

    The 7-bit groups are folded with ``aggregate`` over just the bytes the
    varint has, which keeps the generated code per varint small.
    """
    nbytes = f"shiftright(length({digits}), 1)"
    zigzag = (
        f"aggregate(sequence(0, greatest({nbytes} - 1, 0)), 0L, (acc, i) -> acc | "
        f"shiftleft(coalesce(CAST(conv(substr({digits}, 2 * i + 1, 2), 16, 10) AS BIGINT), 0L) & 127L, 7 * i))"
    )
    return zigzag, nbytes


def unzigzag_sql(zigzag: str) -> str:
    """SQL text of the signed value of a zigzag-coded 64-bit integer."""
    return f"(shiftrightunsigned({zigzag}, 1) ^ (0L - ({zigzag} & 1L)))"


def sql_string(text: str) -> str:
    """A SQL string literal holding ``text``."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"



def zigzag(value: Column) -> Column:
    """Zigzag coding of a signed 64-bit integer (as a bit pattern in a long)."""
    v = value.cast("bigint")
    return F.shiftleft(v, 1).bitwiseXOR(F.shiftright(v, 63))


def varint_hex(unsigned: Column) -> Column:
    """Upper-case hex of the base-128 varint of a 64-bit bit pattern.

    One step per byte that the number has.  Spelling out all ten would repeat the number so often
    that Spark's generated code gets too long for the JVM to compile.
    """
    last = F.floor((F.length(F.bin(unsigned)) - 1) / 7).cast("int")

    def byte(i: Column) -> Column:
        rest = F.call_function("shiftrightunsigned", unsigned, i * 7)
        more = F.shiftrightunsigned(rest, 7) != 0
        return F.lpad(F.hex(F.when(more, rest.bitwiseAND(F.lit(0x7F)).bitwiseOR(F.lit(0x80))).otherwise(rest)), 2, "0")

    return F.array_join(F.transform(F.sequence(F.lit(0), last), byte), "")


def long_bytes(value: Column) -> Column:
    """Avro binary encoding of a ``long``; null for null."""
    return F.when(value.isNotNull(), F.unhex(varint_hex(zigzag(value))))


def string_bytes(text: Column) -> Column:
    """Avro binary encoding of a ``string``: byte length, then UTF-8."""
    raw = text.cast("binary")
    return F.concat(long_bytes(F.octet_length(raw)), raw)


def int_be_hex(value: int, width: int) -> str:
    """Hex of a fixed integer written big-endian over ``width`` bytes."""
    return value.to_bytes(width, "big").hex().upper()
