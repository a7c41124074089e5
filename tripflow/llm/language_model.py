"""Score texts with a smoothed bigram model learned from the same table.

The model is a weighted automaton. Its states are the words (and text ends) a
text may have just read, and each has an arc for every word seen after it. A word
without an arc takes the failure arc to the shared bottom state, which knows
single words. A text is read once from left to right, each token adding the log
probability of the arcs it takes.

The automaton grows with the texts, so no task ever holds all of it. Documents
are dealt to blocks. A block counts its words and word pairs and sends them to
buckets of the automaton; each bucket adds up what it gets and answers every
block with the totals of just the states and arcs the block's texts can reach.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.tokens import frequent_pre_tokens
from tripflow.llm.words import mix, text_slices, words_of

# Text in one block, in bytes.
BLOCK_BYTES = 12 << 20
# Added to every word's count; one further word stands for all unknown ones.
ADDED = 0.1

_END = np.uint64(0x5851F42D4C957F2D)  # the token at the end of each text, and the state before its first word
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Paths(NamedTuple):
    """States and arcs that the texts of a block reach, dealt to the buckets of the automaton."""

    sizes: np.ndarray  # tokens of each text
    tokens: np.ndarray  # word number of each token
    pairs: np.ndarray  # arc number of each token
    words: np.ndarray  # hash of each word
    sources: np.ndarray  # word number of the state each arc leaves
    arcs: np.ndarray  # hash of each arc
    arc_order: np.ndarray  # arcs by bucket and state
    arc_ends: np.ndarray  # where each bucket's arcs end in that order
    entries: np.ndarray  # word numbers of the states each bucket is asked for
    entry_ends: np.ndarray
    fans: np.ndarray  # arcs of each entry in its bucket
    home: np.ndarray  # whether the entry's bucket counts the word itself


def _paths(block: pa.Table, buckets: int, frequent: np.ndarray) -> Paths:
    """Paths of a block's texts; arcs from ``frequent`` words are spread over all buckets."""
    hashes, counts = [], []
    for batch in block.select(["text"]).to_batches():
        for part in text_slices(batch, "text"):
            found = words_of(part.column("text"), lower=True)
            hashes.append(found.hashes)
            counts.append(np.diff(found.bounds))
    hashes, counts = np.concatenate(hashes), np.concatenate(counts)
    ends = np.cumsum(counts + 1) - 1
    tokens = np.full(len(hashes) + len(counts), _END)
    inside = np.ones(len(tokens), dtype=bool)
    inside[ends] = False
    tokens[inside] = hashes
    words, tokens = np.unique(tokens, return_inverse=True)
    # The token before a text's first one is the end of the text before.
    before = np.roll(tokens, 1)
    arcs, pairs = np.unique(before * len(words) + tokens, return_inverse=True)
    sources = arcs // len(words)
    arc_hashes = mix(words[sources] * _STEP + words[arcs % len(words)])
    home = ((words >> np.uint64(20)) % np.uint64(buckets)).astype(np.int64)
    spread = np.isin(words, frequent)
    bucket = np.where(spread[sources], ((arc_hashes >> np.uint64(20)) % np.uint64(buckets)).astype(np.int64), home[sources])
    arc_order = np.argsort(bucket, kind="stable")
    plain, wide = np.flatnonzero(~spread), np.flatnonzero(spread)
    places = np.concatenate([home[plain], np.repeat(np.arange(buckets), len(wide))])
    entries = np.concatenate([plain, np.tile(wide, buckets)])
    keys = places * len(words) + entries
    order = np.argsort(keys)
    entries, places, keys = entries[order], places[order], keys[order]
    fans = np.bincount(np.searchsorted(keys, bucket * len(words) + sources), minlength=len(keys))
    edges = np.arange(1, buckets + 1)
    return Paths(
        counts + 1,
        tokens,
        pairs,
        words,
        sources,
        arc_hashes,
        arc_order,
        np.searchsorted(bucket[arc_order], edges),
        entries,
        np.searchsorted(places, edges),
        fans,
        home[entries] == places,
    )


def _bytes(values: np.ndarray, kind: str) -> bytes:
    return values.astype(kind).tobytes()


def _joined(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(v.as_py() for v in column), dtype=kind)


def _ask(buckets: int, frequent: np.ndarray) -> Callable[[pa.Table], pa.Table]:
    """For one block: the states and arcs it needs of each bucket, with its own training counts."""

    def ask(block: pa.Table) -> pa.Table:
        paths = _paths(block, buckets, frequent)
        learn = np.repeat(block.column("learn").to_numpy(), paths.sizes).astype(np.int64)
        word_counts = np.bincount(paths.tokens, learn, len(paths.words))
        arc_counts = np.bincount(paths.pairs, learn, len(paths.arcs))
        rows, entry, arc = [], 0, 0
        for bucket in range(buckets):
            e, a = slice(entry, paths.entry_ends[bucket]), slice(arc, paths.arc_ends[bucket])
            entry, arc = e.stop, a.stop
            order = paths.arc_order[a]
            rows.append(
                {
                    "block": block.column("block")[0].as_py(),
                    "bucket": bucket,
                    "states": _bytes(paths.words[paths.entries[e]], "<u8"),
                    "state_counts": _bytes(word_counts[paths.entries[e]] * paths.home[e], "<u4"),
                    "fans": _bytes(paths.fans[e], "<u4"),
                    "arcs": _bytes(paths.arcs[order], "<u8"),
                    "arc_counts": _bytes(arc_counts[order], "<u4"),
                }
            )
        return pa.Table.from_pylist(rows, schema=_QUESTION)

    return ask


_QUESTION = pa.schema(
    [("block", pa.int32()), ("bucket", pa.int32())]
    + [(name, pa.binary()) for name in ("states", "state_counts", "fans", "arcs", "arc_counts")]
)
_ANSWER = pa.schema(
    [("block", pa.int32()), ("bucket", pa.int32())]
    + [(name, pa.binary()) for name in ("state_counts", "followers", "arc_counts")]
    + [("totals", pa.list_(pa.int64()))]
)


def _answer(questions: pa.Table) -> pa.Table:
    """For one bucket: totals over all blocks, in the order in which each block asked."""
    states, arcs = _joined(questions.column("states"), "<u8"), _joined(questions.column("arcs"), "<u8")
    known, state = np.unique(states, return_inverse=True)
    counts = np.bincount(state, _joined(questions.column("state_counts"), "<u4"), len(known)).astype(np.int64)
    sources = np.repeat(state, _joined(questions.column("fans"), "<u4"))
    _, at, arc = np.unique(arcs, return_index=True, return_inverse=True)
    arc_counts = np.bincount(arc, _joined(questions.column("arc_counts"), "<u4"), len(at)).astype(np.int64)
    followers = np.bincount(sources[at], arc_counts > 0, len(known)).astype(np.int64)
    totals = [int(counts.sum()), int((counts > 0).sum()), int((arc_counts == 1).sum()), int((arc_counts == 2).sum())]
    rows, s, a = [], 0, 0
    for i in range(questions.num_rows):
        s_end = s + len(questions.column("states")[i].as_py()) // 8
        a_end = a + len(questions.column("arcs")[i].as_py()) // 8
        rows.append(
            {
                "block": questions.column("block")[i].as_py(),
                "bucket": questions.column("bucket")[i].as_py(),
                "state_counts": _bytes(counts[state[s:s_end]], "<i8"),
                "followers": _bytes(followers[state[s:s_end]], "<i8"),
                "arc_counts": _bytes(arc_counts[arc[a:a_end]], "<i8"),
                "totals": totals,
            }
        )
        s, a = s_end, a_end
    return pa.Table.from_pylist(rows, schema=_ANSWER)


def _read(buckets: int, frequent: np.ndarray) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """For one block: follow the automaton through its texts with the totals the buckets sent."""

    def read(block: pa.Table, answers: pa.Table) -> pa.Table:
        paths = _paths(block, buckets, frequent)
        answers = answers.sort_by("bucket")
        size = len(paths.words)
        seen = np.bincount(paths.entries, _joined(answers.column("state_counts"), "<i8"), size)
        followers = np.bincount(paths.entries, _joined(answers.column("followers"), "<i8"), size)
        arc_counts = np.empty(len(paths.arcs))
        arc_counts[paths.arc_order] = _joined(answers.column("arc_counts"), "<i8")
        total, distinct, once, twice = np.array(answers.column("totals").to_pylist()).sum(axis=0)

        # Each arc's count gives up a discount, which the failure arc hands to the bottom state.
        discount = once / (once + 2 * twice) if once else 0.5
        bottom = (seen + ADDED) / (total + ADDED * (distinct + 1))
        failure = np.where(seen > 0, discount * followers / np.maximum(seen, 1), 1.0)
        explicit = np.maximum(arc_counts - discount, 0) / np.maximum(seen[paths.sources], 1)
        weights = np.log10(explicit[paths.pairs] + failure[paths.sources[paths.pairs]] * bottom[paths.tokens])
        starts = np.cumsum(paths.sizes) - paths.sizes
        return pa.table(
            {
                "doc_id": block.column("doc_id"),
                "learned": block.column("learn"),
                "n_tokens": pa.array(paths.sizes, pa.int64()),
                "n_known": pa.array(np.add.reduceat((seen > 0)[paths.tokens].astype(np.int64), starts)),
                "train_tokens": pa.array(np.full(len(starts), int(total))),
                "base_score": pa.array(np.add.reduceat(np.log10(bottom)[paths.tokens], starts)),
                "score": pa.array(np.add.reduceat(weights, starts)),
            }
        )

    return read


def score_texts(documents: DataFrame, learn: Column) -> DataFrame:
    """Log10 probability of every text under the model learned from the rows where ``learn`` is true.

    Tokens are the words, with A-Z lowered, and one end. Returns ``doc_id``, ``learned``,
    ``n_tokens``, ``n_known`` (tokens the training texts have), ``train_tokens``,
    ``base_score`` (each token by its own frequency) and ``score``. A null text is empty: one
    end token. A null ``learn`` counts as false. Each row, repeated ones included, gets its own
    result. Without training texts every word is equally unlikely.
    """
    rows = documents.select(
        "doc_id",
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(learn, F.lit(False)).alias("learn"),
    )
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    # Spreading the most frequent states evens out the buckets; it changes no result.
    top = frequent_pre_tokens(rows.select(F.lower("text").alias("text")), max(32, blocks // 4))
    frequent = np.unique(np.append(words_of(pa.array(top, pa.string())).hashes, _END))
    # Both uses of the dealt rows share one shuffle.
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int"))
    dealt = dealt.repartition(blocks, "block")
    asked = dealt.groupBy("block").applyInArrow(
        _ask(blocks, frequent),
        "block int, bucket int, states binary, state_counts binary, fans binary, arcs binary, arc_counts binary",
    )
    answered = asked.groupBy("bucket").applyInArrow(
        _answer,
        "block int, bucket int, state_counts binary, followers binary, arc_counts binary, totals array<long>",
    )
    return (
        dealt.groupBy("block")
        .cogroup(answered.groupBy("block"))
        .applyInArrow(
            _read(blocks, frequent),
            "doc_id long, learned boolean, n_tokens long, n_known long, train_tokens long,"
            " base_score double, score double",
        )
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents under a model of nine tenths of them, chosen by a checksum of the id."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 10 == 0
    scores = score_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"), ~held_out)
    return scores.withColumn("learned", ~F.col("learned")).withColumnRenamed("learned", "held_out")
