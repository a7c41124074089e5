"""Mix sources of documents to target weights.

Each source's documents fall into random blocks. A mixture draws whole passes
over a source plus a share of its blocks without replacement; the last block is
cut at the document that brings the source nearest its target. A splitting tree
halves the output shards again and again and deals the exact number of drawn
blocks of every source to the two halves by a multivariate hypergeometric draw,
so each shard holds a fair random sample of the whole mixture.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.llm.words import WORD

# Most blocks of one source. The plan of a mixture has one row per block, and
# is the only part that passes through the driver.
BLOCKS_PER_SOURCE = 1024


def capped_targets(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Split ``total`` by ``weights``, giving no source more than ``most`` times its size.

    What a capped source cannot take is shared again by weight until none is above its cap.
    """
    targets = [0.0] * len(sizes)
    open_sources, left = set(range(len(sizes))), float(total)
    while open_sources:
        unit = left / sum(weights[i] for i in open_sources)
        full = {i for i in open_sources if unit * weights[i] >= most * sizes[i]}
        for i in full or open_sources:
            targets[i] = most * sizes[i] if full else unit * weights[i]
            left -= targets[i] if full else 0
        if not full:
            break
        open_sources -= full
    return targets


def deal_to_shards(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """How many of each source's drawn blocks every shard gets: one row per shard.

    Splits the shards into halves down to single ones; at each node the left half
    gets its proportional number of blocks, chosen at random among all of the node's.
    """
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    taken = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return np.concatenate([deal_to_shards(taken, left, rng), deal_to_shards(quotas - taken, shards - left, rng)])


def _order_key(seed: int) -> Column:
    """A document's place in its block: random, but the same in every run."""
    return F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))


def plan_mixture(
    documents: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    block_words: int = 20_000,
    shard_blocks: int = 64,
    seed: int = 17,
) -> DataFrame:
    """Every document with its part in the mixture; columns of ``documents`` keep their names.

    ``weights`` repeat over the sources in code-point order, a null source last. The
    mixture has ``share`` times the words of the input and at most ``most`` times those of
    any source. The added struct ``mixing`` holds ``size`` (words; 0 for a null text),
    ``source_size``, ``target`` and ``shards``: one output shard for each copy the mixture
    takes, at most ``ceil(most)``. The same input always gives the same mixture. An empty
    table gives an empty one; a source without words takes no copies. Equal rows share
    their fate.
    """
    spark, documents = documents.sparkSession, documents.drop("mixing")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    cell = F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id")), F.lit(BLOCKS_PER_SOURCE)).cast("int")
    narrow = documents.select("doc_id", "text", "source", cell.alias("cell"))
    # Cells are counted once; blocks of the wanted size are then runs of cells.
    cells = narrow.groupBy("source", "cell").agg(F.sum(size).alias("words")).collect()

    by_source: dict[str | None, np.ndarray] = {}
    for row in cells:
        by_source.setdefault(row.source, np.zeros(BLOCKS_PER_SOURCE, dtype=np.int64))[row.cell] += row.words
    names = sorted(by_source, key=lambda s: (s is None, s or ""))
    sizes = [int(by_source[s].sum()) for s in names]
    targets = capped_targets(sizes, [weights[i % len(weights)] for i in range(len(names))], share * sum(sizes), most)

    rng = np.random.default_rng(seed)
    draws: list[list[int]] = []  # for each source its drawn blocks in permuted order
    cuts = []  # (source, first cell, end cell, words wanted) of the block that is taken in part
    block_cells = []
    for name, total, target in zip(names, sizes, targets, strict=True):
        blocks = 1 << min(int(math.log2(BLOCKS_PER_SOURCE)), max(0, math.ceil(math.log2(max(1, total / block_words)))))
        width = BLOCKS_PER_SOURCE // blocks
        words = by_source[name].reshape(blocks, width).sum(axis=1)
        drawn: list[int] = []
        left = target if total else 0.0
        while left >= 1:
            order = rng.permutation(blocks)
            reached = np.cumsum(words[order])
            whole = int(np.searchsorted(reached, left + 1e-6, side="right"))
            drawn += order[:whole].tolist()
            left -= float(reached[whole - 1]) if whole else 0.0
            if whole < blocks:
                if left >= 1:
                    cuts.append((name, int(order[whole]), width, left))
                    drawn.append(int(order[whole]))
                break
        draws.append(drawn)
        block_cells.append(width)

    shards = max(1, math.ceil(sum(map(len, draws)) / shard_blocks))
    quotas = deal_to_shards(np.array([len(d) for d in draws], dtype=np.int64), shards, rng) if names else []
    cut_at = _cut_keys(narrow, size, seed, cuts)
    plan = []
    for i, name in enumerate(names):
        dealt = np.repeat(np.arange(shards), [int(q[i]) for q in quotas])
        rng.shuffle(dealt)
        shards_of: dict[int, list[int]] = {}
        for block, shard in zip(draws[i], dealt.tolist(), strict=True):
            shards_of.setdefault(block, []).append(shard)
        for block in range(BLOCKS_PER_SOURCE // block_cells[i]):
            key = cut_at.get((name, block))
            for member in range(block * block_cells[i], (block + 1) * block_cells[i]):
                plan.append((name, member, sizes[i], targets[i], shards_of.get(block, []), (name, block) in cut_at, key))
    schema = "source string, cell int, source_size long, target double, shards array<int>, cut boolean, last_key long"
    plan_df = F.broadcast(spark.createDataFrame(plan, schema))  # at most BLOCKS_PER_SOURCE rows per source

    d = documents.select("*", F.struct(size.alias("size"), cell.alias("cell"), _order_key(seed).alias("key")).alias("mixing"))
    d, p = d.alias("d"), plan_df.alias("p")
    beyond = F.col("p.cut") & (F.col("p.last_key").isNull() | (F.col("d.mixing.key") > F.col("p.last_key")))
    # The copy from a block that is taken in part is the last one drawn.
    taken = F.slice("p.shards", 1, F.size("p.shards") - beyond.cast("int"))
    joined = d.join(p, F.col("d.source").eqNullSafe(F.col("p.source")) & (F.col("d.mixing.cell") == F.col("p.cell")))
    return joined.select(
        *[F.col(f"d.`{c}`") for c in documents.columns],
        F.struct("d.mixing.size", "p.source_size", "p.target", taken.alias("shards")).alias("mixing"),
    )


def _cut_keys(narrow: DataFrame, size: Column, seed: int, cuts: list[tuple]) -> dict[tuple, int | None]:
    """For each block taken in part, the order key of its last document taken, or None if none is.

    There is at most one such block per source, and its documents are ranked within it.
    """
    if not cuts:
        return {}
    spark = narrow.sparkSession
    cells = [(s, b * w + c, b, left) for s, b, w, left in cuts for c in range(w)]
    wanted = F.broadcast(spark.createDataFrame(cells, "source string, cell int, block int, words_left double"))
    n, w = narrow.alias("n"), wanted.alias("w")
    rows = n.join(w, F.col("n.source").eqNullSafe(F.col("w.source")) & (F.col("n.cell") == F.col("w.cell"))).select(
        "n.source", "block", "words_left", _order_key(seed).alias("key"), size.alias("size")
    )
    # Summing by key first keeps equal rows together.
    keys = rows.groupBy("source", "block", "words_left", "key").agg(F.sum("size").alias("size"))
    reached = keys.withColumn("reached", F.sum("size").over(Window.partitionBy("source", "block").orderBy("key")))
    miss = F.abs(F.col("reached") - F.col("words_left"))
    best = reached.groupBy("source", "block", "words_left").agg(
        F.min(F.struct(miss.alias("miss"), F.col("key").alias("key"))).alias("best")
    )
    # Taking nothing may come nearer the target than taking the first document.
    return {(r.source, r.block): r.best.key if r.best.miss < r.words_left else None for r in best.collect()}


def mix(documents: DataFrame, **options) -> DataFrame:
    """The mixture itself: the documents taken, repeated as often as the plan says, with ``shard``.

    Rows are dealt to their shard and shuffled within it. Options are those of
    ``plan_mixture``; a column of ``documents`` named ``shard`` or ``mixing`` is not kept.
    """
    planned = plan_mixture(documents.drop("shard", "mixing"), **options)
    copy = F.transform("mixing.shards", lambda shard, number: F.struct(shard.alias("shard"), number.alias("number")))
    copies = planned.withColumn("mixing", F.explode(copy)).withColumn("shard", F.col("mixing.shard"))
    place = F.xxhash64("doc_id", "mixing.number", "shard")
    return copies.repartition("shard").sortWithinPartitions("shard", place).drop("mixing")


def mixture_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the standard mixture takes from every document, and the output shard of each copy."""
    planned = plan_mixture(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return planned.select(
        "doc_id",
        "mixing.size",
        "mixing.source_size",
        "mixing.target",
        (F.col("mixing.size") * F.size("mixing.shards")).cast("long").alias("taken"),
        "mixing.shards",
    )
