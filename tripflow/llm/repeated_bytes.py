"""Remove long byte strings that occur more than once in a collection of texts.

Every string of ``LENGTH`` bytes that starts at two or more places is cut at each
of them. As in prefix-free parsing, a rolling hash picks trigger positions, and the
starts that lie before the same trigger form a phrase. Equal strings have equal
triggers, so whole phrases are compared by hash first, together with the text that
all strings starting in them reach. Only in phrases that share a part with others
but are not equal are single starts compared; on very repetitive text these are few.

Documents are dealt to blocks. A block asks buckets of hashes how often each of its
hashes occurs in all blocks, naming each once, so frequent strings overload no task.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.words import hash_sums, mix, text_bytes, text_slices

LENGTH = 400
# A trigger is the lowest hash among the GRAM-byte strings at WINDOW neighbouring places.
WINDOW = 200
GRAM = 16
# Text in one block, in bytes.
BLOCK_BYTES = 12 << 20

_PLACE_BITS = np.uint64(32)
_SALTS = {name: np.uint64(salt) for name, salt in (("reach", 0x243F6A8885A308D3), ("phrase", 0x13198A2E03707344))}


class Phrases(NamedTuple):
    """Runs of string starts with one trigger, in a slice of texts."""

    data: np.ndarray
    offsets: np.ndarray
    first: np.ndarray  # first start of each phrase
    count: np.ndarray  # starts in it
    reach: np.ndarray  # hash of what all strings starting in the phrase hold from the trigger on
    phrase: np.ndarray  # hash of the bytes of all strings starting in the phrase
    sums: np.ndarray
    inverse: np.ndarray

    def strings(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts in the ``chosen`` phrases and the hashes of the strings there."""
        count = self.count[chosen]
        starts = np.arange(count.sum()) + np.repeat(self.first[chosen] - (np.cumsum(count) - count), count)
        return starts, mix((self.sums[starts + LENGTH] - self.sums[starts]) * self.inverse[starts])


def phrases_of(texts: pa.Array) -> Phrases:
    """The phrases of ``texts``; texts shorter than ``LENGTH`` bytes have none."""
    data, offsets = text_bytes(texts)
    sums, inverse = hash_sums(data)
    starts_in = np.maximum(np.diff(offsets) - LENGTH + 1, 0)
    total = int(starts_in.sum())
    if not total:
        none = np.zeros(0, dtype=np.int64)
        return Phrases(data, offsets, none, none, none.astype(np.uint64), none.astype(np.uint64), sums, inverse)
    grams = mix((sums[GRAM:] - sums[:-GRAM]) * inverse[: len(data) - GRAM + 1])
    ranked = (grams >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
    # The lowest value of each window, from running minima over blocks of its width.
    filled = np.full((len(ranked) // WINDOW + 2) * WINDOW, ~np.uint64(0))
    filled[: len(ranked)] = ranked
    grid = filled.reshape(-1, WINDOW)
    ahead = np.minimum.accumulate(grid, axis=1).ravel()
    behind = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    lowest = np.minimum(behind[: len(ranked)], ahead[WINDOW - 1 : WINDOW - 1 + len(ranked)])
    text = np.repeat(np.arange(len(starts_in)), starts_in)
    starts = np.arange(total) + np.repeat(offsets[:-1] - (np.cumsum(starts_in) - starts_in), starts_in)
    trigger = (lowest[starts] & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
    new = np.ones(total, dtype=bool)
    new[1:] = (trigger[1:] != trigger[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(new)
    count = np.diff(np.append(at, total))
    first, trigger = starts[at], trigger[at]
    reach = (sums[trigger + LENGTH - WINDOW] - sums[trigger]) * inverse[trigger]
    phrase = (sums[first + count - 1 + LENGTH] - sums[first]) * inverse[first]
    return Phrases(
        data, offsets, first, count, mix(reach ^ _SALTS["reach"]), mix(phrase ^ _SALTS["phrase"]), sums, inverse
    )


_QUESTION = "block int, bucket int, keys binary, counts binary"
_ANSWER = "block int, bucket int, totals binary, owned binary"


def _ask(block: int, keys: np.ndarray, counts: np.ndarray, buckets: int) -> pa.Table:
    """A block's distinct sorted ``keys`` with their counts, dealt to the buckets."""
    bucket = (keys >> np.uint64(20)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    ends = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
    parts = [order[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
    return pa.table(
        {
            "block": pa.array([block] * buckets, pa.int32()),
            "bucket": pa.array(range(buckets), pa.int32()),
            "keys": pa.array([keys[p].astype("<u8").tobytes() for p in parts], pa.binary()),
            "counts": pa.array([counts[p].astype("<u4").tobytes() for p in parts], pa.binary()),
        }
    )


def _answer(questions: pa.Table) -> pa.Table:
    """For one bucket: each key's total, and whether the block is the one to speak for the key."""
    questions = questions.sort_by("block")
    keys = np.frombuffer(b"".join(questions.column("keys").to_pylist()), dtype="<u8")
    counts = np.frombuffer(b"".join(questions.column("counts").to_pylist()), dtype="<u4")
    known, first, at = np.unique(keys, return_index=True, return_inverse=True)
    totals = np.minimum(np.bincount(at, counts, len(known)), 2**32 - 1).astype("<u4")[at]
    owned = np.zeros(len(keys), dtype=np.uint8)
    owned[first] = 1
    ends = np.cumsum([len(k.as_py()) // 8 for k in questions.column("keys")])
    return pa.table(
        {
            "block": questions.column("block"),
            "bucket": questions.column("bucket"),
            "totals": pa.array([t.tobytes() for t in np.split(totals, ends[:-1])], pa.binary()),
            "owned": pa.array([o.tobytes() for o in np.split(owned, ends[:-1])], pa.binary()),
        }
    )


def _totals(answers: pa.Table, keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Totals and ownership in the order of ``keys``, as they were asked for."""
    answers = answers.sort_by("bucket")
    order = np.argsort((keys >> np.uint64(20)) % np.uint64(buckets), kind="stable")
    totals, owned = np.empty(len(keys), dtype=np.int64), np.empty(len(keys), dtype=bool)
    totals[order] = np.frombuffer(b"".join(answers.column("totals").to_pylist()), dtype="<u4")
    owned[order] = np.frombuffer(b"".join(answers.column("owned").to_pylist()), dtype=np.uint8)
    return totals, owned


def _distinct(parts: list[np.ndarray], weights: list[np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
    keys = np.concatenate([np.zeros(0, dtype=np.uint64), *parts])
    known, at = np.unique(keys, return_inverse=True)
    return known, np.bincount(at, np.concatenate(weights) if weights else None, len(known))


def _slices(block: pa.Table) -> list[pa.RecordBatch]:
    return [part for batch in block.to_batches() for part in text_slices(batch, "text")]


class _Block:
    """A block's phrases with what is known of their totals."""

    def __init__(self, block: pa.Table, answers: pa.Table, buckets: int):
        self.slices = _slices(block)
        self.phrases = [phrases_of(part.column("text")) for part in self.slices]
        keys, _ = _distinct([k for p in self.phrases for k in (p.reach, p.phrase)])
        totals, owned = _totals(answers, keys, buckets)
        self.repeated, self.open, self.speaks = [], [], []
        spoken = np.zeros(len(keys), dtype=bool)
        for p in self.phrases:
            at = np.searchsorted(keys, p.phrase)
            same, reach = totals[at], totals[np.searchsorted(keys, p.reach)]
            self.repeated.append(same > 1)
            # Others share a part of the phrase but not all of it.
            mixed = reach > same
            self.open.append(mixed & (same == 1))
            _, first = np.unique(at, return_index=True)
            once = np.zeros(len(at), dtype=bool)
            once[first] = True
            self.speaks.append(mixed & (same > 1) & owned[at] & once & ~spoken[at])
            spoken[at] = True

    def strings(self) -> tuple[np.ndarray, np.ndarray]:
        """Strings to compare one by one; those of a repeated phrase come once and count twice."""
        keys, weights = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)]
        for phrases, is_open, speaks in zip(self.phrases, self.open, self.speaks, strict=True):
            for chosen, weight in ((is_open, 1), (speaks, 2)):
                keys.append(phrases.strings(np.flatnonzero(chosen))[1])
                weights.append(np.full(len(keys[-1]), weight))
        return _distinct(keys, weights)


def _cut(part: pa.RecordBatch, phrases: Phrases, starts: np.ndarray) -> pa.Table:
    """Each text without the strings at ``starts``."""
    data, offsets = phrases.data, phrases.offsets
    marks = np.zeros(len(data) + 1, dtype=np.int64)
    marks[starts + 1] = 1
    sums = np.cumsum(marks)
    covered = sums[1:] > sums[np.maximum(np.arange(len(data)) + 1 - LENGTH, 0)]
    kept, spans = [], []
    for begin, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        gone = covered[begin:end]
        edges = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0))
        kept.append(data[begin:end][~gone].tobytes())
        spans.append([{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()])
    return pa.table(
        {
            "doc_id": part.column("doc_id"),
            "n_bytes": pa.array(np.diff(offsets)),
            "kept": pa.array(kept, pa.binary()),
            "removed": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        }
    )


def remove_repeated_bytes(documents: DataFrame) -> DataFrame:
    """Every text's bytes without strings of ``LENGTH`` bytes that start anywhere else too.

    Returns ``doc_id``, ``n_bytes``, ``kept`` (the remaining UTF-8 bytes, which may lack part
    of a character at a cut) and ``removed`` (``start`` and ``end`` of each maximal run cut).
    Strings never span two texts and are judged on the input; all places lose a repeated
    string, also within one text. A null text is empty. Repeated rows are repeats of each other.
    """
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    # All uses of the dealt rows share one shuffle.
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int"))
    dealt = dealt.repartition(blocks, "block").groupBy("block")

    def ask_phrases(block: pa.Table) -> pa.Table:
        phrases = [phrases_of(part.column("text")) for part in _slices(block)]
        keys, counts = _distinct([k for p in phrases for k in (p.reach, p.phrase)])
        return _ask(block.column("block")[0].as_py(), keys, counts, blocks)

    def ask_strings(block: pa.Table, answers: pa.Table) -> pa.Table:
        keys, counts = _Block(block, answers, blocks).strings()
        return _ask(block.column("block")[0].as_py(), keys, counts, blocks)

    def cut(block: pa.Table, answers: pa.Table) -> pa.Table:
        about_phrases = answers.filter(pc.equal(answers.column("round"), 1))
        about_strings = answers.filter(pc.equal(answers.column("round"), 2))
        known = _Block(block, about_phrases, blocks)
        keys, _ = known.strings()
        twice = keys[_totals(about_strings, keys, blocks)[0] > 1]
        tables = []
        for part, phrases, repeated, is_open in zip(known.slices, known.phrases, known.repeated, known.open, strict=True):
            starts, strings = phrases.strings(np.flatnonzero(is_open))
            whole, _ = phrases.strings(np.flatnonzero(repeated))
            tables.append(_cut(part, phrases, np.concatenate([whole, starts[np.isin(strings, twice)]])))
        return pa.concat_tables(tables)

    phrase_totals = dealt.applyInArrow(ask_phrases, _QUESTION).groupBy("bucket").applyInArrow(_answer, _ANSWER)
    string_totals = (
        dealt.cogroup(phrase_totals.groupBy("block"))
        .applyInArrow(ask_strings, _QUESTION)
        .groupBy("bucket")
        .applyInArrow(_answer, _ANSWER)
    )
    answers = phrase_totals.withColumn("round", F.lit(1)).union(string_totals.withColumn("round", F.lit(2)))
    return dealt.cogroup(answers.groupBy("block")).applyInArrow(
        cut, "doc_id long, n_bytes long, kept binary, removed array<struct<start:long,end:long>>"
    )


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is repeated elsewhere, a digest of the rest, and where the cuts are."""
    rows = remove_repeated_bytes(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return rows.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        "removed",
    )
