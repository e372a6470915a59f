"""Helpers that spell out, in DuckDB SQL, the exact rounding and view definitions the reports use.

The reference SQL of each report states its result in plain relational form over the ten tables, with the
one-to-many joins written out. DuckDB's decimal division yields doubles, so exact half-away-from-zero rounding
is done in 128-bit integers.
"""

from __future__ import annotations


def exact_round(num: str, den: str, places: int, num_scale: int = 0, den_scale: int = 0) -> str:
    """SQL for round(num / den, places), half away from zero, exact; NULL when den is 0 or NULL."""
    a = f"(CAST(({num}) * {10 ** num_scale} AS HUGEINT) * {10 ** (places + den_scale)})"
    b = f"(CAST(({den}) * {10 ** den_scale} AS HUGEINT) * {10 ** num_scale})"
    unit = "0." + "0" * (places - 1) + "1" if places > 0 else "1"
    return (
        f"(CASE WHEN {b} = 0 THEN NULL ELSE CAST(sign({a}) * sign({b}) * "
        f"((2 * abs({a}) + abs({b})) // (2 * abs({b}))) AS HUGEINT) * {unit} END)"
    )


def money(expr: str) -> str:
    return f"CAST(({expr}) AS DECIMAL(38,2))"
