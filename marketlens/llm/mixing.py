"""Mixing of sources to target weights by block index.

The words of each source form one stream, cut into blocks of fixed length. The
mix is a list of slots, grouped into output shards; each shard's sources are a
multinomial draw by target share. The k-th slot of a source takes the block
that a pseudorandom permutation of the source's blocks gives for k, with a new
permutation for every pass over the source, and slots and documents meet in an
equi-join on (source, block). Slots that a draw gives a source beyond its
target go to the sources the draw left short, so every source ends at its
target to the word.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.tables import SPACE, WORD, let, set_aside, with_running_totals
from marketlens.operators.joins import broadcast_if_small
from marketlens.session import written_once

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
BLOCK_WORDS = 512
SLOTS_PER_SHARD = 1024
#: Equal parts of probability that sources are drawn from; bounds the table that slots are joined with.
CHANCES = 1 << 14
#: Multipliers of the block permutations: primes, so each is coprime to a block count that it doesn't divide.
MULTIPLIERS = (1_000_003, 1_299_709, 1_499_977)


@dataclass(frozen=True)
class Mixture:
    """``sources``: size and target of each; ``rows``: the input with its source number
    ``source_no`` and place ``at``; ``pieces``: what the mix takes, in words of a row;
    ``columns``: what gives back the columns of the input from ``rows``."""

    sources: DataFrame
    rows: DataFrame
    pieces: DataFrame
    columns: dict[str, Column]


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Target of each row of ``sizes`` (source, source_size).

    Sources in code-point order, null last, take ``weights`` in turn and share
    the sum of all sizes by weight. A target stops at ``max_repeats`` times its
    source's size; what lies above is shared again by weight. With sources in
    order of size per weight, all up to some point are at their limit, and the
    rest share what is left at one common level, found here in one pass.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    number = F.row_number().over(by_name) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(F.col("source_no"), F.lit(len(weights))) + 1)
    limit = F.col("source_size") * float(max_repeats)
    numbered = sizes.withColumn("source_no", number).withColumn("_weight", weight).withColumn("_limit", limit)
    by_ratio = Window.orderBy(F.col("_limit") / F.col("_weight"), "source_no")
    everything = Window.partitionBy()
    limited_before = F.coalesce(F.sum("_limit").over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("_weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing))
    levelled = numbered.withColumn("_level", (F.sum("source_size").over(everything) - limited_before) / weight_left)
    open_level = F.when(F.col("_limit") > F.col("_level") * F.col("_weight"), F.col("_level"))
    level = F.coalesce(F.max(open_level).over(everything), F.lit(float("inf")))
    return levelled.withColumn("target", F.least("_limit", F.col("_weight") * level)).select(
        "source", "source_no", "source_size", "target"
    )


def _permuted(place: Column, blocks: Column, source: Column, epoch: Column) -> Column:
    """The block at ``place`` of the source's permutation for this pass."""
    turn = F.pmod(F.xxhash64(source, epoch), F.lit(len(MULTIPLIERS)))
    factors = [F.lit(m) for m in MULTIPLIERS]
    usable = F.filter(F.array(*factors), lambda m: F.pmod(blocks, m) != 0)
    factor = F.element_at(usable, (F.pmod(turn, F.size(usable)) + 1).cast("int"))
    return F.pmod(place * factor + F.pmod(F.xxhash64(epoch, source), blocks), blocks)


def _slots(sources: DataFrame, block_words: int, shard_slots: int) -> DataFrame:
    """One row per slot of the mix: shard, slot, source_no, epoch, block, words."""
    spark = sources.sparkSession
    block = F.lit(block_words)
    take = F.round("target").cast("long")
    plan = (
        sources.where("source_size > 0")
        .withColumn("_take", take)
        .withColumn("_full", F.expr(f"source_size div {block_words}"))
        .withColumn("_per_pass", F.expr(f"(source_size + {block_words - 1}) div {block_words}"))
        .withColumn("_passes", F.expr("_take div source_size"))
        .withColumn("_rest", F.expr("_take % source_size"))
        .withColumn("_quota", F.col("_passes") * F.col("_per_pass") + F.expr(f"(_rest + {block_words - 1}) div {block_words}"))
        .withColumn("_after", F.sum("_quota").over(Window.orderBy("source_no")))
        .withColumn("_total", F.sum("_quota").over(Window.partitionBy()))
    )
    plan = written_once(plan, "mixture-sources")
    total = plan.agg(F.max("_total")).first()[0] or 0
    first_chance = F.ceil((F.col("_after") - F.col("_quota")) / F.col("_total") * CHANCES)
    end_chance = F.ceil(F.col("_after") / F.col("_total") * CHANCES)
    chances = plan.select("source_no", first_chance.alias("_from"), end_chance.alias("_to")).where("_from < _to")
    chances = chances.select("source_no", F.explode(F.sequence("_from", F.col("_to") - 1)).alias("_chance"))
    drawn = (
        spark.range(total)
        .select(F.expr(f"id div {shard_slots}").alias("shard"), (F.col("id") % shard_slots).alias("slot"))
        .withColumn("_chance", F.pmod(F.xxhash64("shard", "slot"), F.lit(CHANCES)))
        .join(F.broadcast(chances), "_chance")
        .drop("_chance")
    )
    counts = drawn.groupBy("source_no", "shard").agg(F.count(F.lit(1)).alias("_drawn"))
    earlier = Window.partitionBy("source_no").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    counts = written_once(counts.withColumn("_before", F.coalesce(F.sum("_drawn").over(earlier), F.lit(0))), "mixture-draws")
    in_shard = F.row_number().over(Window.partitionBy("source_no", "shard").orderBy("slot")) - 1
    numbered = (
        drawn.withColumn("_in_shard", in_shard)
        .join(counts, ["source_no", "shard"])
        .withColumn("_turn", F.col("_before") + F.col("_in_shard"))
        .select("shard", "slot", "source_no", "_turn")
    )
    # Slots beyond a source's quota, numbered over all sources, go to the missing turns of the others.
    balance = plan.join(counts.groupBy("source_no").agg(F.sum("_drawn").alias("_got")), "source_no", "left").withColumn(
        "_excess", F.coalesce("_got", F.lit(0)) - F.col("_quota")
    )
    by_source = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)
    balance = balance.withColumn("_excess_before", F.coalesce(F.sum(F.greatest("_excess", F.lit(0))).over(by_source), F.lit(0)))
    balance = balance.withColumn("_lack_before", F.coalesce(F.sum(F.greatest(-F.col("_excess"), F.lit(0))).over(by_source), F.lit(0)))
    balance = written_once(balance, "mixture-balance")
    missing = balance.where("_excess < 0").select(
        F.posexplode(F.sequence(F.col("_quota") + F.col("_excess"), F.col("_quota") - 1)).alias("_i", "_turn"),
        "source_no",
        "_lack_before",
    )
    missing = missing.select((F.col("_lack_before") + F.col("_i")).alias("_spare"), "source_no", "_turn")
    limits = broadcast_if_small(balance.select("source_no", "_quota", "_excess_before"))
    placed = numbered.join(limits, "source_no")
    kept = placed.where("_turn < _quota").select("shard", "slot", "source_no", "_turn")
    spare = placed.where("_turn >= _quota").select("shard", "slot", (F.col("_excess_before") + F.col("_turn") - F.col("_quota")).alias("_spare"))
    turns = kept.unionByName(spare.join(missing, "_spare").select("shard", "slot", "source_no", "_turn"))
    geometry = broadcast_if_small(plan.select("source_no", "source_size", "_full", "_per_pass", "_passes", "_rest"))
    turns = turns.join(geometry, "source_no").withColumn("epoch", F.expr("_turn div _per_pass")).withColumn("_place", F.expr("_turn % _per_pass"))
    # The short last block of a source always comes last in a pass, so a cut pass takes whole blocks and one part.
    chosen = F.when(
        F.col("_place") < F.col("_full"), _permuted(F.col("_place"), F.col("_full"), F.col("source_no"), F.col("epoch"))
    ).otherwise(F.col("_full"))
    in_pass = F.when(F.col("epoch") < F.col("_passes"), F.col("source_size")).otherwise(F.col("_rest"))
    words = F.least(block, in_pass - F.col("_place") * block)
    return turns.select("shard", "slot", "source_no", "epoch", chosen.alias("block"), words.cast("long").alias("words"))


def mix_sources(
    docs: DataFrame,
    size: Column | str = "size",
    weights: Sequence[float] = WEIGHTS,
    max_repeats: float = MAX_REPEATS,
    block_words: int = BLOCK_WORDS,
    shard_slots: int = SLOTS_PER_SHARD,
) -> Mixture:
    """Mix the rows of ``docs``, which must hold ``doc_id`` and ``source``; ``size`` is their number of words, never null.

    All columns are carried along, whatever their names. A null source is a source of its own.
    Rows of size 0 take no part. ``pieces`` has a row for each run of words of
    one input row in one slot: ``shard, slot, epoch, at, first_word, n_words``;
    ``at`` names the row. The same input gives the same mix.
    """
    docs, columns = set_aside(docs, "doc_id", "source", size=F.col(size) if isinstance(size, str) else size)
    rows = docs.withColumn("_order", F.xxhash64("doc_id", "size"))
    rows = with_running_totals(rows, ["source", "_order", "doc_id", "size"], {"at": "size"}, "mixture-rows")
    stats = rows.groupBy("source").agg(F.sum("size").cast("long").alias("source_size"), F.min("at").alias("_start"))
    stats = written_once(stats, "mixture-sizes")
    sources = written_once(source_targets(stats.drop("_start"), weights, max_repeats), "mixture-targets")
    starts = stats.select(F.col("source").alias("_source"), "_start").join(sources, F.col("_source").eqNullSafe(F.col("source")))
    starts = broadcast_if_small(starts.select("_source", "_start", "source_no"))
    rows = rows.join(starts, F.col("source").eqNullSafe(F.col("_source"))).drop("_source", "_order")
    inside = (F.col("at") - F.col("_start")).alias("_first")
    spans = rows.where("size > 0").select("source_no", "at", "size", inside)
    blocks = spans.withColumn(
        "block", F.explode(F.sequence(F.expr(f"_first div {block_words}"), F.expr(f"(_first + size - 1) div {block_words}")))
    )
    slots = _slots(sources, block_words, shard_slots)
    start = F.greatest(F.col("_first"), F.col("block") * block_words)
    end = F.least(F.col("_first") + F.col("size"), F.col("block") * block_words + F.col("words"))
    pieces = (
        blocks.join(slots, ["source_no", "block"])
        .select("shard", "slot", "epoch", "at", (start - F.col("_first")).alias("first_word"), (end - start).alias("n_words"))
        .where("n_words > 0")
    )
    return Mixture(sources, rows.drop("_start"), pieces, columns)


def words_taken(mixture: Mixture) -> DataFrame:
    """The mixed rows with ``source_size``, ``target`` and ``taken``, the words the mix takes from each.

    Columns of the rows with these names are replaced.
    """
    taken = mixture.pieces.groupBy("at").agg(F.sum("n_words").alias("_taken")).withColumnRenamed("at", "_at")
    # A row of size 0 shares its place with the row after it.
    same_row = (F.col("at") == F.col("_at")) & (F.col("size") > 0)
    facts = broadcast_if_small(mixture.sources.select("source_no", "source_size", "target"))
    own = [column for name, column in mixture.columns.items() if name not in ("source_size", "target", "taken")]
    return (
        mixture.rows.join(facts, "source_no")
        .join(taken, same_row, "left")
        .select(*own, "source_size", "target", F.coalesce("_taken", F.lit(0)).cast("long").alias("taken"))
    )


def mixed_documents(mixture: Mixture) -> DataFrame:
    """The mix as documents, with the columns of those that were mixed, among them ``text``; ``n_chars`` follows the text.

    Each pass over a document gives one row with the words taken in it, white
    space between them kept; a pass that takes the whole text keeps it as it is.
    """
    pieces = mixture.pieces.groupBy("at", "epoch").agg(
        F.sort_array(F.collect_list(F.struct("first_word", "n_words"))).alias("_pieces"), F.sum("n_words").alias("_words")
    )
    whole = F.col("rest.text")
    tokens = F.regexp_extract_all(whole, F.lit(f"{SPACE}*{WORD}"), F.lit(0))
    cut = let(
        tokens,
        lambda all_words: F.array_join(
            F.flatten(
                F.transform("_pieces", lambda p: F.slice(all_words, (p["first_word"] + 1).cast("int"), p["n_words"].cast("int")))
            ),
            "",
        ),
    )
    text = F.when(F.col("_words") == F.col("size"), whole).otherwise(F.ltrim(cut))
    columns = {**mixture.columns, "text": text.alias("text")}
    out = mixture.rows.where("size > 0").join(pieces, "at").select(*columns.values())
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in out.columns else out
