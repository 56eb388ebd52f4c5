"""Helpers for cleaning and parsing multiple columns at once."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, trim

from tillhouse.functions.text import named, fail_if_unparsed, parse_flag, parse_number


def _select_string_columns(rows: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the `names` that are string columns (case-sensitive). Others are skipped, as input schemas vary."""
    dtypes = dict(rows.dtypes)
    return [name for name in names if dtypes.get(name) == "string"]


def trim_columns(rows: DataFrame, names: Iterable[str]) -> DataFrame:
    """Trim leading and trailing spaces from the given columns, preserving tabs and non-breaking spaces."""
    return rows.withColumns(
        {name: trim(named(name)) for name in _select_string_columns(rows, names)}
    )


def parse_columns(
    rows: DataFrame,
    names: Iterable[str],
    parse: Callable[[Column], Column],
    strict: bool = False,
) -> DataFrame:
    """Apply `parse` to each of the given columns that is still string-typed.

    Unparseable values become null, or fail the query if `strict` is set.
    """

    def parse_column(name: str) -> Column:
        text = named(name)
        return fail_if_unparsed(parse(text), text, name) if strict else parse(text)

    return rows.withColumns(
        {name: parse_column(name) for name in _select_string_columns(rows, names)}
    )


def parse_flag_columns(
    rows: DataFrame, names: Iterable[str], strict: bool = False
) -> DataFrame:
    return parse_columns(rows, names, parse_flag, strict)


def parse_number_columns(
    rows: DataFrame, names: Iterable[str], strict: bool = False
) -> DataFrame:
    return parse_columns(rows, names, parse_number, strict)


def nullify_empty_text(rows: DataFrame) -> DataFrame:
    """Replace empty strings with null, since an empty CSV field denotes a missing value."""
    return rows.replace("", None)


def with_column_no_pushdown(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, blocking predicate pushdown so that downstream filters reuse its value.

    Spark pushes a filter below a projection by inlining the expression, which would parse every row
    twice. It cannot push a filter on a generator's output below the generator.
    """
    return rows.withColumn(name, explode(array(value)))
