"""Column expressions for cleaning, parsing and formatting strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    format_string,
    lit,
    lower,
    regexp_extract_all,
    when,
)

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Unicode letters and decimal digits, for use inside a regex character class.
WORD_CHARACTERS = r"\p{L}\p{Nd}"

BYTE_UNITS = ("B", "KB", "MB", "GB", "TB")


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def or_default(value: Column | str, default: object) -> Column:
    """Replace nulls in `value` with the literal `default`."""
    return coalesce(value, lit(default))


def tokenize_words(text: Column | str) -> Column:
    """Split text into lowercase tokens of Unicode letters and decimal digits. Null yields an empty array."""
    return regexp_extract_all(
        lower(or_default(text, "")), lit(f"[{WORD_CHARACTERS}]+"), 0
    )


def to_int32(text: Column) -> Column:
    """Parse a plain decimal 32-bit integer. Returns null for whitespace-padded, fractional or out-of-range input."""
    return when(text.rlike(r"\A-?[0-9]+\z"), text).try_cast("int")


def format_bytes(size: Column) -> Column:
    """Format a byte count in the largest applicable base-1024 unit, such as '1.50 KB'. Zero becomes '0 B'."""
    text = when(size.isNull(), None).when(size == 0, "0 B")
    for power in range(len(BYTE_UNITS) - 1, 0, -1):
        text = text.when(
            size >= 1024**power,
            format_string(f"%.2f {BYTE_UNITS[power]}", size / 1024**power),
        )
    return text.otherwise(format_string("%.2f B", size.cast("double")))
