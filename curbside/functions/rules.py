"""Ordered text rewrite rules, compiled into one column expression.

A rule table has rows ``(step, action, pattern, replacement, whole_value)``.  Rules run
in step order and each sees the previous step's output:

* ``drop`` removes the row when the current value equals ``pattern``;
* ``replace`` with ``whole_value`` turns a value equal to ``pattern`` into
  ``replacement``;
* ``replace`` without ``whole_value`` rewrites every non-overlapping occurrence of
  ``pattern`` inside the value, left to right, case-sensitive.

Rule tables are small configuration, so they are read to the driver once and turned
into built-in expressions that run inside code generation on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    step: int
    action: str
    pattern: str
    replacement: str | None
    whole_value: bool


def load_rules(rules: DataFrame, preset: str) -> list[Rule]:
    """The rules of one preset, in step order; a step listed more than once is a copy
    and runs once."""
    rows = (
        rules.filter(F.col("preset") == preset)
        .select("step", "action", "pattern", "replacement", "whole_value")
        .dropDuplicates(["step"])
        .orderBy("step")
        .collect()
    )
    return [Rule(r.step, r.action, r.pattern, r.replacement, bool(r.whole_value)) for r in rows]


_DROPPED = object()


def _outcome(value: str, rules: Sequence[Rule]):
    """Run whole-value rules on one value; ``_DROPPED`` when a drop rule matches."""
    for r in rules:
        if value == r.pattern:
            if r.action == "drop":
                return _DROPPED
            value = r.replacement
    return value


def compile_rules(c: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """``(value, dropped)`` columns for ``c`` after ``rules``.  ``dropped`` is true when a
    drop rule matched; for a NULL input both are NULL."""
    if all(r.whole_value for r in rules):
        # Only values equal to some pattern can change, so running the rules on every
        # pattern gives the whole mapping; it becomes one CASE expression.
        outcomes = {r.pattern: _outcome(r.pattern, rules) for r in rules}
        dropped_values = sorted(p for p, o in outcomes.items() if o is _DROPPED)
        value = None
        for pattern, out in sorted(outcomes.items()):
            if out is _DROPPED or out == pattern:
                continue
            value = (F.when if value is None else value.when)(c == pattern, F.lit(out))
        value = c if value is None else value.otherwise(c)
        dropped = c.isin(dropped_values) if dropped_values else F.when(c.isNotNull(), False)
        return value, dropped
    value, dropped = c, F.when(c.isNotNull(), False)
    for r in rules:
        if r.action == "drop":
            dropped = dropped | (value == r.pattern)
        elif r.whole_value:
            value = F.when(value == r.pattern, F.lit(r.replacement)).otherwise(value)
        else:
            value = F.replace(value, F.lit(r.pattern), F.lit(r.replacement))
    return value, dropped


def apply_rules(c: Column, rules: Sequence[Rule]) -> Column:
    """The value after ``rules``, NULL when a drop rule matched or the input is NULL."""
    value, dropped = compile_rules(c, rules)
    return F.when(~dropped, value)
