"""Parsing of CSV text stored in a string column.

``from_csv`` pads, truncates and repairs a record to fit its schema. These helpers preserve the raw fields, which is
required when the header is only known per row and malformed records must be reported.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    substring,
    when,
)

# Match up to the next unquoted comma (field) or line feed (record).
_FIELD_PATTERN = r'\G((?:[^",]++|"[^"]*+"?)*+),'
_RECORD_PATTERN = r'\G((?:[^"\n]++|"[^"]*+"?)*+)\n'


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving their quotes."""
    return regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN))


def split_records(text: Column) -> Column:
    """Split CSV text into records, each of which must end with a line feed. Quoted fields may span lines."""
    return regexp_extract_all(text, lit(_RECORD_PATTERN))


def unquote(field: Column) -> Column:
    """Strip a quoted field's enclosing quotes and unescape doubled quotes."""
    inner = substring(field, 2, length(field) - 2)
    return when(field.like('"%"'), replace(inner, lit('""'), lit('"'))).otherwise(field)


def has_open_quote(line: Column) -> Column:
    """Check whether the line has an unclosed quote."""
    return (octet_length(line) - octet_length(replace(line, lit('"')))) % 2 == 1
