"""Reshaping operators: flag unpivot, ordered nesting and sub-type splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def true_flags(behaviours: Sequence[str], with_last_time: Sequence[str]) -> Column:
    """What happened by a row's flags, as an array of (flag, type, happened_first_time, happened_last_time); see ``unpivot_flags``."""
    entries = []
    for b in behaviours:
        if b in with_last_time:
            first, last = F.col(f"{b}_first_time_at"), F.col(f"{b}_last_time_at")
        else:
            first, last = F.col(f"{b}_at"), F.lit(None).cast("timestamp")
        entries.append(
            F.struct(
                F.coalesce(F.col(f"is_{b}"), F.lit(False)).alias("flag"),
                F.lit(b).alias("type"),
                first.alias("happened_first_time"),
                last.alias("happened_last_time"),
            )
        )
    return F.filter(F.array(*entries), lambda e: e["flag"])


def unpivot_flags(
    df: DataFrame,
    id_cols: Sequence[str],
    behaviours: Sequence[str],
    with_last_time: Sequence[str],
) -> DataFrame:
    """One row per row and true ``is_<b>`` flag, with the behaviour's first and last time.

    The first time is ``<b>_first_time_at`` for behaviours listed in
    ``with_last_time`` (which also give ``<b>_last_time_at``), else ``<b>_at``.
    False and null flags give no row; a true flag with no time gives a row with
    a null time. One scan: an array of eight structs is filtered and inlined.
    """
    return df.select(*id_cols, F.inline(true_flags(behaviours, with_last_time))).drop("flag")


def nest(
    df: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
    order: Sequence[Column],
    name: str,
) -> DataFrame:
    """Child rows as an ordered array of structs per key.

    ``order`` are sort expressions evaluated per child row (ascending; put an
    is-null flag first for nulls-last). The array is sorted on a struct led by
    them and then projected to ``fields``.
    """
    sort_fields = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    packed = F.struct(*sort_fields, *[F.col(f) for f in fields])
    nested = df.groupBy(*keys).agg(F.sort_array(F.collect_list(packed)).alias("_nested"))
    return nested.select(
        *keys,
        F.transform("_nested", lambda e: F.struct(*[e[f].alias(f) for f in fields])).alias(name),
    )


def with_empty_default(df: DataFrame, col: str, element_type: str) -> DataFrame:
    """Replace a missing array with an empty one of the given element type."""
    return df.withColumn(col, F.coalesce(F.col(col), F.array().cast(f"array<{element_type}>")))
