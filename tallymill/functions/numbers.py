"""Column expressions for measurements and currency amounts."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

# A dollar sign, up to twelve digits and commas, and optional cents. At least one digit must be nonzero.
POSITIVE_DOLLARS_PATTERN = r"^(?=.*[1-9])\$\d[\d,]{0,11}(\.\d\d)?\z"


def is_finite(column: str) -> Column:
    """Check that a number is neither NaN nor infinite. Relies on Spark ordering NaN above infinity."""
    return expr(f"abs({column}) < double('Infinity')")


def is_positive_dollars(column: str) -> Column:
    """Check that a string is a positive dollar amount, such as ``$1,204.50``."""
    return expr(f"{column} RLIKE r'{POSITIVE_DOLLARS_PATTERN}'")


def parse_dollar_amount(column: str) -> Column:
    """Parse a string that passes :func:`is_positive_dollars` as an exact decimal."""
    return expr(f"try_cast(replace(substr({column}, 2), ',') AS decimal(18, 2))")


def round_to_cents(column: str) -> Column:
    """Convert a 32-bit float to a decimal with two places, rounding half away from zero.

    Casting to double first rounds the stored value rather than its shortest string representation.
    """
    return expr(f"CAST(double({column}) AS decimal(18, 2))")


def format_two_decimals(column: str) -> Column:
    """Format a 32-bit float with two decimal places, rounding half to even. Non-finite values become null."""
    value = f"double({column})"
    # Java formats at most 17 significant digits. A larger float is an integer below 2**63 times a power
    # of two, which decimal arithmetic multiplies exactly. The largest floats have 39 digits, one more
    # than Spark's decimal precision, so the last digit is computed separately.
    exponent = f"greatest(floor(log2(abs({value}))) - 61, 0)"
    significand = f"bigint(abs({value}) / pow(2, {exponent}))"
    low_factor, high_factor = (
        f"bigint(pow(2, ({exponent} + {offset}) div 2))" for offset in (0, 1)
    )
    power = f"CAST(CAST({low_factor} AS decimal(11)) * {high_factor} AS decimal(21))"
    ones = f"CAST({significand} % 10 * {power} AS decimal(22))"
    tens = f"CAST({significand} div 10 AS decimal(18)) * {power} + CAST(({ones} - {ones} % 10) / 10 AS decimal(21))"
    large_formatted = f"concat(if({value} < 0, '-', ''), {tens}, {ones} % 10, '.00')"
    formatted = f"if(abs({value}) < 1e15, format_string('%.2f', rint({value} * 100) / 100), {large_formatted})"
    return when(is_finite(column), expr(formatted))


def median_of_sorted(column: str) -> Column:
    """Return the median of a small sorted array as a double, or null if the array is empty."""
    return expr(f"""(double(get({column}, int((size({column}) - 1) div 2)))
             + double(get({column}, int(size({column}) div 2)))) / 2""")
