"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected in the mix target / size-of-source
times. Running sums of these expected copies are taken within the source; a
random offset is added, and a document is emitted once for each whole number
its stretch of the sum crosses. A source's documents stand in order of size, so
what one misses an equally long neighbour makes up. Documents that hold much of
their source have no such neighbour: they are placed first, and the expected
copies of the others follow from what is left of the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catchflow.llm.neighbours import numbered
from catchflow.llm.tables import written

WEIGHTS = (1, 2, 3)
#: A source gives at most so many times its own size.
MOST_REPEATS = 3
#: Blocks that documents of like size in one source are dealt into.
BLOCKS = 64
#: Documents of at least this share of their source are placed first.
LARGE_SHARE = 1 / 32
#: Random offsets tried for each source.
OFFSETS = 32


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, most_repeats: float = MOST_REPEATS) -> DataFrame:
    """(source, source_size, target) from ``sizes`` (source, size).

    Sources get the weights in turn, in the order of their code points, null
    last, and share the total size by them. A target stops at ``most_repeats``
    times its source's size; what is left over is shared by weight among the
    others until none is above.
    """
    totals = sizes.groupBy("source").agg(F.coalesce(F.sum("size"), F.lit(0)).alias("source_size"))
    weight = F.array(*(F.lit(float(w)) for w in weights))[(F.col("number") % len(weights)).cast("int")]
    sources = numbered(totals, [F.col("source").isNull(), F.col("source")]).select("source", "source_size", weight.alias("weight"))
    sources = sources.checkpoint()
    limit = F.col("source_size") * float(most_repeats)
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, capped = 0.0, -1
    while True:
        # At this level the sources that would exceed their limit are held at it.
        over = F.col("weight") * level >= limit if level else F.lit(False)
        held = sources.agg(
            F.sum(F.when(over, 1).otherwise(0)), F.sum(F.when(over, limit)), F.sum(F.when(~over, F.col("weight")))
        ).first()
        if held[0] == capped or not held[2]:
            break
        capped, level = held[0], (total - (held[1] or 0.0)) / held[2]
    return sources.select("source", "source_size", F.least(F.col("weight") * level, limit).alias("target"))


def mix_sources(
    docs: DataFrame, weights: tuple = WEIGHTS, most_repeats: int = MOST_REPEATS, seed: int = 7, into: str = "mix"
) -> DataFrame:
    """``docs`` (with source, text and any other columns) with a struct column
    named ``into``: size, source_size, target, copies.

    Size is the number of words; null texts have none. copies says how often
    the mix takes the document, never more than ``most_repeats`` times. The
    result is the same for the same rows and ``seed``, however they are
    partitioned. Rows that are equal in all that orders them are
    interchangeable.
    """
    key = F.xxhash64(*(F.col(c) for c in docs.columns if c != "text"), F.length("text"), F.lit(seed))
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    # Sizes within a quarter of a power of two stand together, dealt into
    # blocks, so that no source has to be sorted in one task.
    band = F.struct(F.floor(4 * F.log2(F.col("__own.size") + 1.0)).alias("band"), F.pmod("__own.key", F.lit(BLOCKS)).alias("part"))
    sized = docs.select("*", F.struct(size.alias("size"), key.alias("key")).alias("__own")).withColumn("__block", band)
    own = written(sized.select("source", "__own", "__block"), "sizes")
    blocks = own.groupBy("source", "__block").agg(F.count("*").alias("n"), F.sum("__own.size").alias("size")).checkpoint()
    targets = source_targets(blocks.select("source", "size"), weights, most_repeats)
    starts = _joined(blocks, targets, ["source"])
    large = F.pow(F.lit(2.0), F.col("__block.band") / 4) >= LARGE_SHARE * F.col("source_size")
    starts = starts.withColumn("large", large)
    within = Window.partitionBy("source", "large").orderBy("__block")
    starts = starts.withColumn("before", F.sum("n").over(within) - F.col("n")).checkpoint()
    groups = starts.groupBy("source", "target", "source_size", "large").agg(F.sum("size").alias("size"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    first = groups.where("large").select("source", rate.alias("rate"), (F.col("size") * rate).alias("aim"))
    first = _with_offset(own, starts.where("large"), first, seed)
    # The other documents make up for what the large ones miss or exceed.
    taken = _joined(groups.where("not large"), first.select("source", "taken"), ["source"], "left")
    aim = F.col("target") - F.coalesce("taken", F.lit(0))
    rest_rate = F.when(F.col("size") > 0, F.greatest(F.lit(0.0), F.least(aim / F.col("size"), F.lit(float(most_repeats))))).otherwise(0.0)
    rest = taken.select("source", rest_rate.alias("rate"), aim.alias("aim"))
    rest = _with_offset(own, starts.where("not large"), rest, seed)
    chosen = first.withColumn("large", F.lit(True)).union(rest.withColumn("large", F.lit(False))).drop("taken")
    starts = _joined(starts, chosen, ["source", "large"])
    starts = starts.select("source", "__block", F.struct("before", "source_size", "target", "rate", "offset").alias("__start"))
    copies = F.least(_copies(F.col("__start.offset"), "__start."), F.lit(most_repeats))
    mix = F.struct(F.col("__own.size").alias("size"), "__start.source_size", "__start.target", copies.alias("copies"))
    return _placed(sized, starts).select(*docs.columns, mix.alias(into))


def _with_offset(own: DataFrame, starts: DataFrame, rates: DataFrame, seed: int) -> DataFrame:
    """(source, rate, offset, taken): of several random offsets, the one by which
    the documents in the blocks of ``starts`` come nearest to the source's aim.
    ``rates`` has source, rate and aim."""
    offsets = [F.pmod(F.xxhash64("source", F.lit(seed), F.lit(n)), F.lit(1 << 30)) / float(1 << 30) for n in range(OFFSETS)]
    placed = _placed(own, _joined(starts.select("source", "__block", "before"), rates, ["source"]))
    tried = placed.groupBy("source", "rate", "aim").agg(
        *(F.sum(F.col("__own.size") * _copies(offset)).alias(f"taken_{n}") for n, offset in enumerate(offsets))
    )
    misses = [
        F.struct(F.abs(F.col(f"taken_{n}") - F.col("aim")).alias("miss"), o.alias("offset"), F.col(f"taken_{n}").alias("taken"))
        for n, o in enumerate(offsets)
    ]
    best = tried.select("source", "rate", F.array_min(F.array(*misses)).alias("best"))
    return best.select("source", "rate", "best.offset", "best.taken").checkpoint()


def _placed(rows: DataFrame, starts: DataFrame) -> DataFrame:
    """``rows`` with their rank in their block and the block's columns of ``starts``."""
    rank = F.row_number().over(Window.partitionBy("source", "__block").orderBy("__own.size", "__own.key"))
    return _joined(rows.withColumn("__rank", rank), starts, ["source", "__block"])


def _copies(offset: Column, start: str = "") -> Column:
    """Whole numbers crossed between the running sum before a row and after it."""
    rate = F.col(f"{start}rate")
    place = F.col(f"{start}before") + F.col("__rank")
    return F.floor(place * rate + offset) - F.floor((place - 1) * rate + offset)


def _joined(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """A join in which null keys are equal."""
    right = right.withColumnsRenamed({k: f"__right_{k}" for k in keys})
    same = F.lit(True)
    for k in keys:
        same &= left[k].eqNullSafe(right[f"__right_{k}"])
    return left.join(right, same, how).drop(*(f"__right_{k}" for k in keys))
