"""Shards cut from a Hilbert curve over document metadata.

Several dimensions are quantised to a few bits each, rows are sorted by their
cell's index on a Hilbert curve through the grid, and the order is cut into
runs of equal row count. Neighbouring cells differ in one dimension by one
step, so every shard covers a compact box and a reader can skip files by the
minimum and maximum of any of the dimensions.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.tables import with_running_totals
from marketlens.session import written_once


def hilbert_index(cell: Sequence[int], bits: int) -> int:
    """Position of a grid cell on the Hilbert curve through a cube of ``2**bits`` cells a side.

    Undoes the rotations of each level from the top bit down, Gray-decodes the
    axes and interleaves their bits.
    """
    axes = list(cell)
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for i, value in enumerate(axes):
            if value >> level & 1:
                axes[0] ^= below
            else:
                swap = (axes[0] ^ axes[i]) & below
                axes[0] ^= swap
                axes[i] ^= swap
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    flips = 0
    for level in range(bits - 1, 0, -1):
        if axes[-1] >> level & 1:
            flips ^= (1 << level) - 1
    index = 0
    for level in range(bits - 1, -1, -1):
        for value in axes:
            index = index << 1 | (value ^ flips) >> level & 1
    return index


def text_rank(column: str) -> Column:
    """A number that orders strings as their first seven UTF-8 bytes do."""
    start = F.rpad(F.hex(F.substring(F.col(column).cast("binary"), 1, 7)), 14, "0")
    return F.conv(start, 16, 10).cast("double")


def hilbert_shards(
    df: DataFrame, dimensions: dict[str, Column], shards: int, ties: Sequence[str], bits: int = 4
) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (its place there, from 0).

    ``dimensions`` are named numeric expressions over ``df``. Each is cut at its
    quantiles into at most ``2**bits`` steps; nulls take the first step. Rows of
    one cell are ordered by ``ties``, which should tell most rows apart. Shards
    hold equal numbers of rows, give or take one, whatever the values. The
    grid has ``2**(bits * len(dimensions))`` cells; their curve indexes are
    joined as a table. Columns of ``df`` named ``shard`` or ``slot`` are replaced.
    """
    spark = df.sparkSession
    measured = df.select(
        F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("_row"),
        *[value.cast("double").alias(f"_dim_{name}") for name, value in dimensions.items()],
        *[F.col(name).alias(f"_tie_{i}") for i, name in enumerate(ties)],
    )
    measured = written_once(measured, "hilbert-rows")
    shares = [step / (1 << bits) for step in range(1, 1 << bits)]
    summary = measured.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.percentile_approx(f"_dim_{name}", shares, 10_000).alias(name) for name in dimensions],
    ).first()
    steps = {}
    for name in dimensions:
        cuts = sorted(set(summary[name] or []))
        steps[f"_dim_{name}"] = sum(
            (F.coalesce(F.col(f"_dim_{name}") > cut, F.lit(False)).cast("int") for cut in cuts), F.lit(0)
        )
    cells = [(*cell, hilbert_index(cell, bits)) for cell in product(range(1 << bits), repeat=len(dimensions))]
    grid = spark.createDataFrame(cells, ", ".join([*(f"{c} int" for c in steps), "_curve int"]))
    on_curve = measured.withColumns(steps).join(F.broadcast(grid), list(steps)).drop(*steps)
    ranked = with_running_totals(on_curve.withColumn("_one", F.lit(1)), ["_curve", *[f"_tie_{i}" for i in range(len(ties))]], {"_rank": "_one"}, "hilbert-order")
    rows = max(summary["rows"], 1)
    shard = F.expr(f"_rank * {shards} div {rows}")
    return ranked.select(
        *[F.col("_row").getField(c).alias(c) for c in df.columns if c not in ("shard", "slot")],
        shard.cast("int").alias("shard"),
        (F.col("_rank") - F.expr(f"((_rank * {shards} div {rows}) * {rows} + {shards} - 1) div {shards}")).alias("slot"),
    )
