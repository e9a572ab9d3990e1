"""SQL text for exact, half-away-from-zero means and ratios in DuckDB.

The test queries that restate each job in SQL run on DuckDB, whose decimal
``avg`` and division return doubles. These helpers build the same exact
arithmetic from scaled integers: ``round(a / b)`` is
``sign * ((2 * |A| + |B|) // (2 * |B|))`` for integers A and B.
"""

from __future__ import annotations


def _unit(scale: int) -> str:
    return "1" if scale == 0 else "0." + "0" * (scale - 1) + "1"


def sql_rounded_quotient(num: str, den: str, scale: int, precision: int, num_scale: int = 0, den_scale: int = 0) -> str:
    """``num / den`` rounded half away from zero to ``scale`` decimals; null when ``den`` is 0 or null.

    ``num_scale`` and ``den_scale`` are the decimal scales of the operands.
    """
    shift = max(num_scale, den_scale)
    big_n = f"CAST(({num}) * {10 ** (shift + scale)} AS HUGEINT)"
    big_d = f"CAST(({den}) * {10 ** shift} AS HUGEINT)"
    body = (
        f"sign({big_n}) * sign({big_d}) * "
        f"((2 * abs({big_n}) + abs({big_d})) // (2 * abs({big_d})))"
    )
    return (
        f"CAST(CASE WHEN ({den}) IS NULL OR ({den}) = 0 OR ({num}) IS NULL THEN NULL "
        f"ELSE CAST({body} AS DECIMAL(38,0)) * {_unit(scale)} END AS DECIMAL({precision},{scale}))"
    )


def sql_mean(expr: str, scale: int, precision: int, input_scale: int = 0) -> str:
    """Exact mean of the non-null values of ``expr`` (an aggregate expression)."""
    return sql_rounded_quotient(f"sum({expr})", f"count({expr})", scale, precision, num_scale=input_scale)
