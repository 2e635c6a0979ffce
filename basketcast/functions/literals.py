"""SQL text for model-sized constants (centres, cluster means, per-product terms).

Iterative fits rebuild their per-step query from a handful of numbers. Writing those
numbers into one SQL text costs one parse in the JVM, where building them column by
column from Python would cost a call per number.
"""

from __future__ import annotations

import math
import uuid


def sql_double(x: float) -> str:
    x = float(x)
    if math.isnan(x):
        return "CAST('NaN' AS DOUBLE)"
    if math.isinf(x):
        return "CAST('Infinity' AS DOUBLE)" if x > 0 else "CAST('-Infinity' AS DOUBLE)"
    return f"CAST({x!r} AS DOUBLE)" if ("e" in repr(x) or "n" in repr(x)) else f"{x!r}D"


def sql_string(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double_array(xs) -> str:
    return "array(" + ", ".join(sql_double(x) for x in xs) + ")" if len(xs) else "CAST(array() AS ARRAY<DOUBLE>)"


def nested_double_array(rows) -> str:
    return "array(" + ", ".join(double_array(r) for r in rows) + ")"


def string_array(xs) -> str:
    return "array(" + ", ".join(sql_string(x) for x in xs) + ")" if len(xs) else "CAST(array() AS ARRAY<STRING>)"


def string_map(d: dict, value) -> str:
    """``map(key, value, ...)`` with string keys; ``value`` renders one value as SQL."""
    if not d:
        return "map()"
    return "map(" + ", ".join(f"{sql_string(k)}, {value(v)}" for k, v in sorted(d.items())) + ")"


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def view_name(prefix: str) -> str:
    """A temp view name unique to one fit."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
