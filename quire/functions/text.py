"""Column builders for text lines: tokens, file base names, postings text and code points."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token separators: space, tab, line feed, carriage return and form feed. Vertical tab and
# no-break space are token characters. A token is a maximal run of non-separators.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(line) -> Column:
    """Array of the line's tokens in order; empty for blank lines, never containing ''."""
    return F.regexp_extract_all(_col(line), F.lit(TOKEN_PATTERN), 0)


def base_name(path) -> Column:
    """Text after the last '/' of a path, exactly as stored (no URL decoding)."""
    return F.substring_index(_col(path), "/", -1)


def decoded_file_name(file_name) -> Column:
    """Base name of a file as Spark's ``_metadata.file_name`` reports it, percent-decoded.

    Spark URL-encodes spaces (``a%20b+c.txt``) but leaves '+', so '+' is protected before decoding.
    """
    return F.url_decode(F.replace(_col(file_name), F.lit("+"), F.lit("%2B")))


def format_postings(entries) -> Column:
    """Render an array of (file, count) structs as ``{f1=n1, f2=n2}``, ordered by file bytes."""
    ordered = F.array_sort(_col(entries))
    rendered = F.transform(ordered, lambda e: F.concat(e["file"], F.lit("="), e["count"].cast("string")))
    return F.concat(F.lit("{"), F.array_join(rendered, ", "), F.lit("}"))


def code_point_at(line, byte_offset: int) -> Column:
    """Code point of the character whose UTF-8 encoding starts at ``byte_offset`` (0-based).

    NULL past the end of the encoded line and on a continuation byte (0x80-0xBF).
    """
    encoded = F.encode(_col(line), "UTF-8")
    lead = F.substring(encoded, byte_offset + 1, 1)
    lead_value = F.conv(F.hex(lead), 16, 10).cast("int")
    tail = F.substring(encoded, byte_offset + 1, 4)
    return (F.when(F.octet_length(encoded) <= F.lit(byte_offset), F.lit(None).cast("int"))
            .when(lead_value.between(0x80, 0xBF), F.lit(None).cast("int"))
            .otherwise(F.ascii(F.substring(tail.cast("string"), 1, 1))))
