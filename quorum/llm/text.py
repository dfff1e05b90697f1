"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Separators of whitespace-delimited words.
WHITESPACE = " \t\n\x0b\f\r"
# Every ASCII character but digits and lower-case letters.
NOT_ALPHANUMERIC = "".join(chr(c) for c in range(128) if not (48 <= c <= 57 or 97 <= c <= 122))
# Size of the bitmap that is broadcast to tell rows apart; at most 16 MB.
_BITS_PER_HASH = 16
_MOST_BITS = 1 << 27


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character alone."""
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))


def split_words(text: Column, separators: str) -> Column:
    """The maximal runs of characters outside ``separators``, in order; an
    empty array for a null or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(separators))
    pattern = "[" + "".join(f"\\x{ord(c):02x}" for c in separators) + "]+"
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, pattern))


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names
    it and wherever the optimizer moves the expression."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast of ``df`` if it has at most ``max_rows`` rows; beyond
    that the planner joins it by a shuffle."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def split_by_hashes(df: DataFrame, row_hash: Column, hashes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` whose ``row_hash`` may be in ``hashes``, a table of one
    column of longs, and the rows where it surely is not.

    Joins that can only change the first need not shuffle the others. They are told
    apart by a bitmap, so about one in 16 of the others comes with the first, and
    more where the bitmap has reached its full size. Reads ``hashes`` twice.
    """
    bits = F.lit(min(_MOST_BITS, _BITS_PER_HASH * hashes.count() + 1))
    bit = (F.pmod(F.col(hashes.columns[0]), bits) + 1).alias("_bit")
    bitmaps = F.broadcast(
        hashes.select(bit)
        .groupBy(F.bitmap_bucket_number("_bit").alias("_bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_bit")).alias("_bitmap"))
    )
    own = F.pmod(row_hash, bits) + 1
    at = F.bitmap_bit_position(own)
    byte = F.substring(bitmaps["_bitmap"], F.floor(at / 8).cast("int") + 1, F.lit(1))
    is_set = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (at % 8).cast("int")) == 1
    found = (F.bitmap_bucket_number(own) == bitmaps["_bucket"]) & is_set
    return df.join(bitmaps, found, "left_semi"), df.join(bitmaps, found, "left_anti")


class OtherColumns:
    """The columns of a table that an operator only passes on, kept together in
    one, so that their names cannot clash with its own."""

    NAME = "_others"

    def __init__(self, df: DataFrame, *used: str):
        self.columns = df.columns
        self.used = used
        others = [F.col(f"`{c}`") for c in df.columns if c not in used]
        packed = F.struct(*others) if others else F.lit(None).cast("string")
        self.packed = df.select(*used, packed.alias(self.NAME))

    def restored(self, *replaced: str) -> list[Column]:
        """The columns of the table in their order, without those ``replaced``."""
        return [
            F.col(c) if c in self.used else F.col(self.NAME)[c].alias(c) for c in self.columns if c not in replaced
        ]
