"""Column expressions for delimited strings and names."""

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_except,
    expr,
    lit,
    sort_array,
    split,
    translate,
    trim,
    when,
)


def split_raw_tokens(column: str, delimiter: str = ";") -> Column:
    """Trim a string and split it on the delimiter, without trimming the individual tokens."""
    return split(trim(column), re.escape(delimiter))


def token_set(
    column: str, delimiter: str = ";", ignore: Sequence[str] = ("NA",)
) -> Column:
    """Return the distinct, trimmed tokens of a delimited string, sorted by code point.

    Empty tokens and those in ``ignore`` are dropped. Null input returns an empty array.
    """
    trimmed = expr(f"trim(coalesce({column}, ''))")
    pattern = re.escape(delimiter)
    # Fast path: splitting on a literal character is several times faster, and most values have no padding.
    is_padded = trimmed.contains(f" {delimiter}") | trimmed.contains(f"{delimiter} ")
    tokens = when(is_padded, split(trimmed, f" *{pattern} *")).otherwise(
        split(trimmed, pattern)
    )
    return sort_array(array_except(tokens, lit(["", *ignore])))


def trim_to_null(column: str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return expr(f"nullif(trim({column}), '')")


def ascii_lower(column: str) -> Column:
    """Lowercase ASCII letters only, preserving the string length and all other code points."""
    return translate(column, string.ascii_uppercase, string.ascii_lowercase)
