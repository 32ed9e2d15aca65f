"""Compare a Spark result with rows from an independent SQL statement."""

from __future__ import annotations

import math
from decimal import Decimal
from pathlib import Path

import martsmith

SQL_DIR = Path(martsmith.__file__).parent


def oracle_sql(name: str) -> str:
    """The independent SQL of a query, stored beside its code."""
    for path in SQL_DIR.rglob(f"{name}.sql"):
        return path.read_text()
    raise FileNotFoundError(name)


def _sort_key(value):
    if value is None:
        return (0, "")
    if isinstance(value, float):
        return (1, "nan") if math.isnan(value) else (1, f"{value:+025.6f}")
    if isinstance(value, (int, Decimal)):
        return (1, f"{Decimal(value):+040.10f}")
    return (2, str(value))


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    if isinstance(a, (int, Decimal)) and isinstance(b, (int, Decimal)):
        return Decimal(a) == Decimal(b)
    return a == b


def assert_rows_match(df, expected_rows, columns, rel: float = 1e-9, skip=()):
    """Spark rows of ``df`` and ``expected_rows`` (tuples in ``columns`` order) are equal as multisets."""
    keep = [c for c in columns if c not in skip]
    idx = [columns.index(c) for c in keep]
    actual = [tuple(r[c] for c in keep) for r in df.select(*keep).collect()]
    expected = [tuple(row[i] for i in idx) for row in expected_rows]
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    actual.sort(key=lambda t: tuple(_sort_key(v) for v in t))
    expected.sort(key=lambda t: tuple(_sort_key(v) for v in t))
    for a, e in zip(actual, expected):
        for column, x, y in zip(keep, a, e):
            assert _same(x, y, rel), f"{column}: {x!r} != {y!r}\nactual {a}\nexpected {e}"


def check_against_oracle(df, con, name: str, rel: float = 1e-9, skip=()):
    result = con.execute(oracle_sql(name))
    columns = [d[0] for d in result.description]
    rows = result.fetchall()
    missing = set(columns) - set(df.columns)
    assert not missing, f"missing columns {missing}"
    assert_rows_match(df, rows, columns, rel=rel, skip=skip)
    return rows
