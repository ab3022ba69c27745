"""Content hashes and fingerprints of rows, as JVM-side column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _text(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("string")


def loose_text(cols: Sequence[str | Column], sep: str = ".") -> Column:
    """Fields as text joined with ``sep``; NULL fields are skipped.

    Different rows can give the same text: ``('a.b', 'c')`` and ``('a', 'b.c')``,
    or ``('a', NULL)`` and ``(NULL, 'a')``.
    """
    return F.concat_ws(sep, *[_text(c) for c in cols])


def strict_text(cols: Sequence[str | Column], sep: str = ".") -> Column:
    """Fields written as ``<characters>:<value>`` or ``-`` for NULL, joined with ``sep``.

    The length prefix makes the encoding injective, so distinct rows always give
    distinct text and NULL differs from empty text.
    """
    parts = []
    for c in cols:
        t = _text(c)
        parts.append(F.when(t.isNull(), F.lit("-"))
                     .otherwise(F.concat(F.char_length(t).cast("string"), F.lit(":"), t)))
    return F.concat_ws(sep, *parts)


def row_hash(cols: Sequence[str | Column], strict: bool = False) -> Column:
    """Lower-case hex SHA-256 of the joined fields (loose or strict encoding)."""
    text = strict_text(cols) if strict else loose_text(cols)
    return F.sha2(text, 256)


def row_fingerprint(cols: Sequence[str | Column]) -> Column:
    """CRC-32 (0 to 2^32-1, as bigint) of the strict UTF-8 encoding of the fields.

    A 32-bit fingerprint collides at scale; use it to narrow candidates, never
    as an identity test on its own.
    """
    return F.crc32(F.encode(strict_text(cols), "UTF-8"))
