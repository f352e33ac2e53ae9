"""Struct helpers that avoid re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, inline


def expand_struct(struct: Column) -> Column:
    """Expand a struct's fields into columns, evaluating the struct once per row.

    With a plain projection, predicate pushdown inlines the whole expression into every downstream
    filter that references one of its fields. The optimizer does not push these filters through a generator.
    """
    return inline(array(struct))
