"""DuckDB SQL helpers for parsing CSV lines, used by the reference queries in the tests."""


def csv_fields(table: str) -> str:
    """Build a subquery that splits each non-blank line of ``table`` into the list ``f``; empty fields are null."""
    return f"""(
        SELECT *, [nullif(regexp_replace(field, '^"(.*)"$', '\\1'), '')
                   FOR field IN regexp_extract_all(',' || line, ',("[^"]*"|[^,]*)', 1)] AS f
        FROM {table} WHERE trim(line, ' ') != '')"""


def is_number(expr: str) -> str:
    return rf"regexp_full_match({expr}, '[+-]?(\d+(\.\d*)?|\.\d+)|NaN')"


def as_float(expr: str) -> str:
    return f"CASE WHEN {is_number(expr)} THEN try_cast({expr} AS float) END"


def as_int(expr: str) -> str:
    return rf"CASE WHEN regexp_full_match({expr}, '[+-]?\d+') THEN try_cast({expr} AS integer) END"
