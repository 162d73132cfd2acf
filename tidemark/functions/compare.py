"""Change tests between an incoming value and a stored one."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def differs(new: Column, old: Column, null_safe: bool = True) -> Column:
    """True when ``new`` and ``old`` differ.

    Null-safe (default): NULL equals NULL and NULL differs from a value, so a
    column becoming or leaving NULL counts as a change. Plain: the SQL ``<>``
    rule, where a comparison with NULL is never a change.
    """
    if null_safe:
        return ~new.eqNullSafe(old)
    return F.coalesce(new != old, F.lit(False))


def plain_differs(new: Column, old: Column) -> Column:
    return differs(new, old, null_safe=False)


def any_differs(pairs: Iterable[tuple[Column, Column]], null_safe: bool = True) -> Column:
    """OR of :func:`differs` over ``(new, old)`` pairs; never NULL."""
    tests = [differs(n, o, null_safe) for n, o in pairs]
    return reduce(lambda a, b: a | b, tests) if tests else F.lit(False)


def rows_equal(pairs: Iterable[tuple[Column, Column]]) -> Column:
    """Null-safe equality of whole rows given as ``(left, right)`` pairs."""
    return ~any_differs(pairs, null_safe=True)


def changed_columns(names: list[str], pairs: list[tuple[Column, Column]],
                    null_safe: bool = True) -> Column:
    """ARRAY<STRING> of the names whose pair differs, in the given order."""
    items = [F.when(differs(n, o, null_safe), F.lit(name)) for name, (n, o) in zip(names, pairs)]
    return F.filter(F.array(*items), lambda x: x.isNotNull())
