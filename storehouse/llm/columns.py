"""Column expressions and row access that the text operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: The six ASCII white-space characters.
BLANKS = " \t\n\x0b\x0c\r"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z alone. ``lower`` does just that for texts without other letters, and is faster."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower()))


def row_identity(row_id: Column, text: Column) -> Column:
    """A 128-bit identity of a document from its id and text, so that missing or reused ids do no harm."""
    return F.unhex(F.md5(F.concat(F.coalesce(row_id.cast("string"), F.lit("")), F.lit("\0"),
                                  F.coalesce(text, F.lit("")))))


def each_bytes(column: pa.Array, step: int = 256) -> Iterator[bytes]:
    """The values of a string column as UTF-8 bytes, a few at a time; missing ones as empty."""
    for start in range(0, len(column), step):
        for value in column.slice(start, step).cast(pa.binary()).to_pylist():
            yield value or b""


#: Makes every ASCII character but letters and digits a space.
_BETWEEN_WORDS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text, A-Z lower-cased: runs of ASCII letters and digits and non-ASCII characters."""
    return text.lower().translate(_BETWEEN_WORDS).split()
