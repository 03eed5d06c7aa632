"""Field maps: a profile's per-entity rules compiled into one ``select``.

Rules are resolved against the table's columns while the plan is built, so
a missing column or an unknown transform becomes a typed null column at plan
time and never an error on data.  When lines of several districts with
different profiles share one DataFrame, each target becomes a single
``CASE profile WHEN ...`` expression: one pass over the data, no union.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.registry import get_transform
from rollcall.functions.rules import email_template, enroll_status
from rollcall.functions.text import null_str
from rollcall.profiles import source_column

log = logging.getLogger(__name__)


class MappingContext:
    """Per-row values that rules may refer to: the school year and its dates."""

    def __init__(self, year: Column | None = None, start_date: Column | None = None, end_date: Column | None = None):
        self.year = year
        self.start_date = start_date
        self.end_date = end_date


def _column(df_columns: list[str], name: str) -> Column | None:
    key = source_column(name)
    return F.col(f"`{key}`") if key in df_columns else None


def compile_rule(entity: str, target: str, rule, df_columns: list[str], ctx: MappingContext) -> Column:
    """One target column from one rule; nulls for anything that cannot apply."""
    if entity == "Students" and target == "EnrollStatus":
        return enroll_status(df_columns)
    if isinstance(rule, dict):
        if entity == "Students" and "format" in rule:
            return email_template(rule["format"], df_columns)
        if "value" in rule:
            return F.lit(rule["value"]).cast("string")
        if rule.get("use_academic_year"):
            c = ctx.start_date if target == "Start Date" else ctx.end_date
            return c.cast("string") if c is not None else null_str()
        if "column" in rule:
            src = _column(df_columns, rule["column"])
            if src is None:
                return null_str()
            if rule.get("append_year_to_id"):
                if ctx.year is None:
                    return null_str()
                return F.when(src != "", F.concat(src, F.lit("_"), ctx.year.cast("string"))).otherwise(F.lit(""))
            name = rule.get("transform")
            if name:
                fn = get_transform(name)
                if fn is None:
                    log.warning("unknown transform %r for %s.%s; the column is null", name, entity, target)
                    return null_str()
                return fn(src).cast("string")
            return src.cast("string")
        return null_str()
    if isinstance(rule, str):
        src = _column(df_columns, rule)
        return src.cast("string") if src is not None else null_str()
    return null_str()


def field_columns(entity: str, field_map: dict, df_columns: list[str], ctx: MappingContext) -> list[tuple[str, Column]]:
    """(target, Column) for every target of a field map, in its order."""
    return [(t, compile_rule(entity, t, r, df_columns, ctx)) for t, r in field_map.items()]


def apply_field_map(
    df: DataFrame,
    entity: str,
    field_map: dict,
    ctx: MappingContext | None = None,
    keep: list[str] = (),
    rename: dict[str, str] | None = None,
) -> DataFrame:
    """Select the field map's targets (renamed through ``rename``), after the ``keep`` columns."""
    ctx = ctx or MappingContext()
    rename = rename or {}
    cols = [F.col(f"`{k}`") for k in keep]
    for target, c in field_columns(entity, field_map, df.columns, ctx):
        cols.append(c.alias(rename.get(target, target)))
    return df.select(*cols)


def apply_field_maps_by_profile(
    df: DataFrame,
    entity: str,
    field_maps: dict[str, dict],
    profile_col: Column,
    default_profile: str,
    ctx: MappingContext | None = None,
    keep: list[str] = (),
    rename: dict[str, str] | None = None,
) -> DataFrame:
    """Like apply_field_map, with each row mapped by the profile named in ``profile_col``.

    All profiles must list the same targets in the same order.  Rows whose
    profile is not in ``field_maps`` use ``default_profile``.
    """
    ctx = ctx or MappingContext()
    rename = rename or {}
    targets = list(field_maps[default_profile].keys())
    for name, fm in field_maps.items():
        if list(fm.keys()) != targets:
            raise ValueError(f"profile {name!r} lists other {entity} targets than {default_profile!r}")
    compiled = {name: dict(field_columns(entity, fm, df.columns, ctx)) for name, fm in field_maps.items()}
    cols = [F.col(f"`{k}`") for k in keep]
    for t in targets:
        expr = None
        for name in field_maps:
            if name == default_profile:
                continue
            cond = profile_col == F.lit(name)
            expr = F.when(cond, compiled[name][t]) if expr is None else expr.when(cond, compiled[name][t])
        default = compiled[default_profile][t]
        expr = default if expr is None else expr.otherwise(default)
        cols.append(expr.alias(rename.get(t, t)))
    return df.select(*cols)
