"""Column expressions for parsing CSV text whose schema is known only from its header."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring_index,
    transform,
    trim,
    when,
)

from tillhouse.functions.text import matches

# Possessive quantifiers let fields of any length match without recursion in the regex engine.
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(
        matches(field, _QUOTED_FIELD_PATTERN), replace(inner, lit('""'), lit('"'))
    ).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a line into untrimmed fields. Quoted fields may contain commas and quotes escaped by doubling."""
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_QUOTED_FIELD_PATTERN}|[^,]*+),")
    )
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def ends_in_quotes(line: Column, begins_in_quotes: bool = False) -> Column:
    """Return whether the line ends inside a quoted field. Only a quote at the start of a field opens one."""
    unclosed_pattern = rf'\ufeff?+(?:(?:{_QUOTED_FIELD_PATTERN}|(?!"))[^,]*+,)*+{_QUOTED_FIELD_PATTERN[:-1]}'
    normalized_line = concat(lit('"'), line) if begins_in_quotes else line
    return when(
        line.contains('"'), matches(normalized_line, unclosed_pattern)
    ).otherwise(begins_in_quotes)


def parse_header_names(content: Column) -> Column:
    """Parse column names from the file's first line, replacing blank names with `_c<position>`."""
    header_line = regexp_replace(substring_index(content, "\n", 1), r"\r\z", "")
    column_names = transform(
        split_fields(header_line),
        lambda name, position: when(
            trim(name) == "", concat(lit("_c"), position.cast("string"))
        ).otherwise(name),
    )
    return when(content != "", column_names)


def split_record_lines(content: Column) -> Column:
    """Return the non-empty lines after the header. Supports LF and CRLF line endings."""
    return F.filter(
        split(content, r"\r?\n"), lambda line, index: (index > 0) & (line != "")
    )
