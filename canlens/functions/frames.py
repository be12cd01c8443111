"""Column expressions for raw frames: paths, hex IDs and payloads.

Validation is `unhex`, which gives NULL for a bad digit, since `conv` silently
stops there (`12ZZ` reads as 18). It is much faster than a regular expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The first eight bytes of a payload, as 16 hex digits.
WORD_DIGITS = 16


def sensor_from_path(path: Column) -> Column:
    """Logger name of a log file: the last path segment (either slash) with
    every `.csv` removed."""
    last = F.substring_index(F.replace(path, F.lit("\\"), F.lit("/")), "/", -1)
    return F.replace(last, F.lit(".csv"), F.lit(""))


def valid_id(ide: Column) -> Column:
    return F.coalesce(F.length(ide).between(1, 8), F.lit(False)) & F.unhex(ide).isNotNull()


def valid_payload(data: Column) -> Column:
    return F.coalesce(F.length(data) % 2 == 0, F.lit(False)) & F.unhex(data).isNotNull()


def hex_to_id(ide: Column) -> Column:
    """Frame ID of an unprefixed hex string of one to eight digits, else NULL.
    Leading zeros do not matter: `00000123` and `123` are both 291."""
    return F.when(valid_id(ide), F.conv(ide, 16, 10).cast("long"))


def payload_word(data_norm: Column, little_endian: bool) -> Column:
    """The first eight payload bytes (zero-filled) as a 64-bit word.

    `conv` to base -10 keeps the top bit as the sign, since Spark has no
    unsigned long. Little-endian reads the digits in reverse, then swaps the
    two digits of each byte.
    """
    padded = F.rpad(F.substring(data_norm, 1, WORD_DIGITS), WORD_DIGITS, "0")
    if not little_endian:
        return F.conv(padded, 16, -10).cast("long")
    word, low = F.conv(F.reverse(padded), 16, -10).cast("long"), F.lit(0x0F0F0F0F0F0F0F0F)
    return F.shiftleft(word.bitwiseAND(low), 4).bitwiseOR(F.shiftrightunsigned(word, 4).bitwiseAND(low))


def lowest_bit(bit_start: Column, bit_length: Column, little_endian: Column) -> Column:
    """Position of a field's lowest bit in the word.

    Little-endian fields start at their lowest bit. A big-endian start bit
    names the field's top bit in the DBC's byte-wise numbering.
    """
    big = F.lit(64) - (F.lit(8) * F.floor(bit_start / 8) + F.lit(7) - F.pmod(bit_start, F.lit(8))) - bit_length
    return F.when(little_endian, bit_start).otherwise(big.cast("int"))


def bytes_needed(lsb: Column, bit_length: Column, little_endian: Column) -> Column:
    """Fewest payload bytes that hold the whole field; 99 if none can."""
    le_bytes = F.ceil((lsb + bit_length) / 8)
    be_bytes = F.when(lsb < 0, F.lit(99)).otherwise(F.ceil((F.lit(64) - lsb) / 8))
    return F.when(little_endian, le_bytes).otherwise(be_bytes).cast("int")


def extract_field(word: Column, lsb: Column, bit_length: Column, signed: Column) -> Column:
    """Bits lsb..lsb+length-1 of the word, two's complement when signed.

    Shifting the field to the top and back avoids masks, whose shift counts
    would wrap at 64.
    """
    top = F.call_function("shiftleft", word, F.lit(64) - lsb - bit_length)
    down = F.lit(64) - bit_length
    return F.when(signed, F.call_function("shiftright", top, down)).otherwise(
        F.call_function("shiftrightunsigned", top, down)
    )


def physical_value(raw: Column, signed: Column, multiplier: Column, offset: Column) -> Column:
    """raw * multiplier + offset. An unsigned raw with the top bit set is a
    value of 2^63 or more; it goes through an exact decimal so that it is
    rounded to a double once."""
    unsigned_big = (raw.cast("decimal(20,0)") + F.lit("18446744073709551616").cast("decimal(20,0)")).cast("double")
    as_double = F.when(~signed & (raw < 0), unsigned_big).otherwise(raw.cast("double"))
    return as_double * multiplier + offset
