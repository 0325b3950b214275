"""Split CSV text stored in a column into records and fields.

``from_csv`` parses one record with a known schema and tolerates malformed input. Uploaded files
each have their own header and must be rejected when malformed, so they are split with regular
expressions instead. A field that starts with a double quote may contain commas, line breaks and
doubled quotes, and any text after its closing quote is appended. The quantifiers are possessive,
which keeps matching linear and avoids stack overflows on long fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    concat,
    left,
    length,
    lit,
    ltrim,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substr,
    when,
)

from spendcurve.functions.columns import ColumnOrName, as_column

_BYTE_ORDER_MARK = "\ufeff"
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!"))[^,\n]*+'
_QUOTED_FIELD = rf'(?s)^"({_QUOTED_CONTENT})"(.*)'
# The first alternative is a fast path for the common case of a record without quotes.
_RECORD_OR_REMAINDER = rf'(?s)([^"\n]*+\n|{_FIELD}(?:,{_FIELD})*+\n)|.+'


def split_records(text: ColumnOrName) -> Column:
    """Split a file into records, keeping line endings and dropping the BOM and blank lines.

    A record with an unclosed quote consumes the rest of the file and becomes an empty string.
    """
    text = as_column(text)
    without_bom = when(
        text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))
    ).otherwise(text)
    lines = regexp_extract_all(
        concat(without_bom, lit("\n")), lit(_RECORD_OR_REMAINDER), 1
    )
    return F.filter(lines, lambda line: ~ltrim(line).isin("\n", "\r\n"))


def has_unclosed_quote(records: ColumnOrName) -> Column:
    """Check whether the result of ``split_records`` ends inside a quoted field."""
    return array_contains(records, "")


def is_complete_record(text: ColumnOrName) -> Column:
    """Check whether text without a line ending is a single record with all quotes closed."""
    return as_column(text).rlike(rf"^{_FIELD}(?:,{_FIELD})*+\z")


def split_fields(record: Column) -> Column:
    """Split a record from ``split_records`` into fields, keeping their quotes."""
    eol_length = when(record.endswith("\r\n"), 2).otherwise(1)
    body = left(record, length(record) - eol_length)
    quote_aware_fields = regexp_extract_all(
        concat(body, lit(",")), lit(f"({_FIELD}),"), 1
    )
    return when(record.contains('"'), quote_aware_fields).otherwise(split(body, ","))


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a ``split_fields`` field and unescape doubled quotes."""
    content = replace(regexp_extract(field, _QUOTED_FIELD, 1), lit('""'), lit('"'))
    suffix = regexp_extract(field, _QUOTED_FIELD, 2)
    return when(field.startswith('"'), concat(content, suffix)).otherwise(field)
