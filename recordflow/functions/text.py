"""Text expressions on keys and values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf16_length(value: Column) -> Column:
    """Length in UTF-16 code units: characters outside the BMP count 2; NULL stays NULL."""
    return (F.octet_length(F.encode(value, "UTF-16BE")) / 2).cast("int")


def longer_than(value: Column, units: int = 5) -> Column:
    """True when ``value`` is not NULL and has more than ``units`` UTF-16 code units.

    A NULL value gives FALSE, so a filter drops it instead of failing.
    """
    return F.coalesce(utf16_length(value) > F.lit(units), F.lit(False))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _shown(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("null"))


def audit_line(
    topic: Column | str = "topic",
    partition: Column | str = "partition",
    offset: Column | str = "offset",
    key: Column | str = "key",
    value: Column | str = "value",
) -> Column:
    """One line of audit text: ``topic-partition@offset key=K value=V``, NULL shown as null."""
    return F.concat(
        _shown(_col(topic)),
        F.lit("-"),
        _shown(_col(partition)),
        F.lit("@"),
        _shown(_col(offset)),
        F.lit(" key="),
        _shown(_col(key)),
        F.lit(" value="),
        _shown(_col(value)),
    )


def utf8_bytes(text: Column) -> Column:
    """UTF-8 bytes of a string, no byte-order mark or terminator; NULL stays NULL."""
    return text.cast("binary")


def utf8_text(data: Column) -> Column:
    """Bytes decoded as UTF-8, invalid sequences replaced by U+FFFD; NULL stays NULL."""
    return F.make_valid_utf8(data.cast("string"))


# Unicode White_Space at both ends of a string.
_EDGE_WHITE_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"


def normal_key(key: Column) -> Column:
    """Key with surrounding Unicode white space removed, then lower-cased."""
    return F.lower(F.regexp_replace(key, _EDGE_WHITE_SPACE, ""))
