"""Parse booleans, numbers and names from raw strings. Unparseable input returns null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    lit,
    lower,
    nullif,
    raise_error,
    trim,
    when,
)

WHITESPACE = " \t\n\v\f\r"

# Stricter than Spark's cast, which also accepts "NaN", "inf" and "1d".
NUMBER_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"


def named(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def matches(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches the regular expression."""
    return text.rlike(rf"^(?:{pattern})\z")


def strip(text: Column) -> Column:
    """Remove all leading and trailing ASCII whitespace; `trim` removes only spaces."""
    return btrim(text, lit(WHITESPACE))


def empty_to_null(text: Column) -> Column:
    return nullif(text, lit(""))


def parse_flag(text: Column) -> Column:
    """Parse 1/t/true/y/yes or 0/f/false/n/no as a boolean, ignoring case and surrounding whitespace."""
    return text.try_cast("boolean")


def parse_number(text: Column) -> Column:
    """Parse a double, ignoring surrounding whitespace. A decimal comma, as in `6,5`, returns null."""
    return when(matches(text, rf"\s*{NUMBER_PATTERN}\s*"), text.try_cast("double"))


def normalize_name_key(name: Column) -> Column:
    """Trim and lowercase a name for use as a matching key. Blank names return null."""
    return empty_to_null(lower(trim(name)))


def fail_if_unparsed(parsed: Column, text: Column, field_name: str) -> Column:
    """Return `parsed`, failing the query if a non-null `text` could not be parsed."""
    message = concat(lit(f"unreadable {field_name}: "), text.cast("string"))
    return when(text.isNotNull() & parsed.isNull(), raise_error(message)).otherwise(
        parsed
    )
