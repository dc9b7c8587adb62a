"""Number formatting for reports, built as Spark SQL strings for use in catalog views."""

from __future__ import annotations

# Display masks. Each # is a digit position.
COUNT_MASK = "###,###,###"
MONEY_MASK = "$###,###,###"
RATE_MASK = "##%"
WIDE_RATE_MASK = "#####%"


def format_number_sql(value: str, mask: str) -> str:
    """Build SQL to format a number with a mask, right-aligned with an extra position for the sign.

    Rounds half away from zero, outputs the mask itself on overflow, and preserves nulls. Spark's
    ``to_char`` is unsuitable because it neither rounds nor keeps the minus sign.
    """
    rounded = f"round({value})"
    prefix, suffix = mask[: mask.index("#")], mask[mask.rindex("#") + 1 :]
    digits = f"format_number(abs({rounded}), '{'#,##0' if ',' in mask else '0'}')"
    formatted = f"concat(if({rounded} < 0, '-', ''), '{prefix}', {digits}, '{suffix}')"
    return f"lpad(if(abs({rounded}) >= {10 ** mask.count('#')}, '{mask}', {formatted}), {len(mask) + 1})"


def exact_percent_sql(numerator: str, denominator: str) -> str:
    """Build SQL for a percentage truncated to one decimal place, or null if ``denominator`` is 0.

    Plain division rounds its last digit, so double rounding can turn 2.4999999 into 2.5 and then 3.
    Subtracting the remainder first makes the division exact, so rounding only happens on display.
    """
    scaled = f"(CAST({numerator} AS DECIMAL(38, 6)) * 1000)"
    return (
        f"try_divide({scaled} - try_mod({scaled}, {denominator}), {denominator}) / 10"
    )
