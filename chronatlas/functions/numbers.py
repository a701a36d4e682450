"""Rounding and formatting of coordinates.

Doubles are rounded half away from zero, based on their shortest decimal representation:
0.0000000005 rounds up, even though the nearest double may be slightly smaller.
"""

from chronatlas.functions.binding import let

# Below this magnitude a decimal has at most 15 digits and round-trips through a double.
_EXACT_LIMIT = 1e14


def round_half_away(number: str, decimals: int) -> str:
    """Round ``number`` to ``decimals`` places, never returning negative zero.

    Comparing against the double nearest to the midpoint gives the same result as decimal rounding
    at a fraction of the cost.
    """
    scale = f"1e{decimals}"
    truncated = f"floor(abs({number}) * {scale})"
    return f"""
        IF(abs({number}) < {_EXACT_LIMIT / 10**decimals}D,
           signum({number}) * ({truncated} + int(abs({number}) >= ({truncated} + 0.5D) / {scale}))
               / {scale} + 0D,
           round({number}, {decimals}))"""


def format_decimal(number: str, decimals: int) -> str:
    """Format ``number`` rounded to ``decimals`` places, with no exponent or trailing zeros."""
    fixed_point = f"try_cast(try_cast({number} AS decimal({16 + decimals}, {decimals})) AS string)"
    return f"""
        IF(abs({number}) < 1e15,
           trim(TRAILING '.' FROM trim(TRAILING '0' FROM {fixed_point})),
           {_format_large_number(number)})"""


def _format_large_number(number: str) -> str:
    """Format ``number`` with the fewest significant digits that round-trip; Java may print more."""
    candidates = ", ".join(
        f"format_string('%.{n}e', abs({number}))" for n in (14, 15, 16)
    )
    shortest = f"filter(array({candidates}), form -> double(form) = abs({number}))[0]"
    digits = "replace(substring_index(shortest, 'e', 1), '.')"
    n_integer_digits = "int(substring_index(shortest, 'e', -1)) + 1"
    fraction = f"trim(TRAILING '.0' FROM concat('.', substring({digits}, {n_integer_digits} + 1)))"
    return let(
        "shortest",
        shortest,
        f"concat(IF({number} < 0, '-', ''), rpad({digits}, {n_integer_digits}, '0'), {fraction})",
    )
