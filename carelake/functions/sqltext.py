"""Text builders for exact rounding in the DuckDB SQL used by the tests.

DuckDB divides decimals as doubles, so the SQL that checks the
marts rounds with integer arithmetic instead: ``num / den`` where ``num`` is
an integer count of ``10**-num_decimals`` units and ``den`` a row count.
"""

from __future__ import annotations


def _parts(num: str, den: str, scale: int, num_decimals: int) -> tuple[str, str, str, str]:
    a = f"(CAST({num} AS HUGEINT) * {10 ** scale})"
    b = f"(CAST({den} AS HUGEINT) * {10 ** num_decimals})"
    m = f"((({a} % {b}) + {b}) % {b})"
    q = f"(({a} - {m}) // {b})"
    return a, b, m, q


def half_even(num: str, den: str, scale: int = 2, num_decimals: int = 0) -> str:
    """SQL text: num / den rounded half-even to ``scale`` places, as DOUBLE (null on 0)."""
    _, b, m, q = _parts(num, den, scale, num_decimals)
    bump = f"CASE WHEN 2 * {m} > {b} THEN 1 WHEN 2 * {m} = {b} AND {q} % 2 <> 0 THEN 1 ELSE 0 END"
    return f"(CASE WHEN CAST({den} AS HUGEINT) = 0 THEN NULL ELSE CAST({q} + {bump} AS DOUBLE) / {10 ** scale} END)"


def half_up(num: str, den: str, scale: int = 2, num_decimals: int = 0) -> str:
    """SQL text: num / den rounded half away from zero to ``scale`` places, as DOUBLE."""
    a, b, m, q = _parts(num, den, scale, num_decimals)
    up = f"CASE WHEN {a} >= 0 AND 2 * {m} >= {b} THEN 1 WHEN {a} < 0 AND 2 * {m} > {b} THEN 1 ELSE 0 END"
    return f"(CASE WHEN CAST({den} AS HUGEINT) = 0 THEN NULL ELSE CAST({q} + {up} AS DOUBLE) / {10 ** scale} END)"


def iso_date(col: str) -> str:
    """SQL text: the date written exactly as yyyy-MM-dd, else NULL."""
    return (
        f"(CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) END)"
    )


def cents(col: str) -> str:
    """SQL text: a two-place amount as an integer number of cents."""
    return f"CAST(round({col} * 100) AS HUGEINT)"
