"""Remove passages that repeat across documents, wherever they begin and end.

A run is ``RUN_WORDS`` words in a row, over line and sentence ends, compared without
regard to case and white space. The document with the lowest id keeps a run; all words
of its other occurrences are removed, so a longer passage goes from its first word to its last.

Every run has a trigger: the lowest hash among the ``GRAM_WORDS``-word strings in it.
Equal runs have equal triggers, so only runs whose trigger occurs twice are compared.

Documents are dealt to blocks. A block asks buckets of hashes about each of its
hashes once, so passages that very many documents share overload no task.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tripflow.llm.words import Words, mix, text_slices, words_of

# Fewest words of a repeated passage. Shorter repeats, such as licence lines and set
# phrases, are normal in documents that are not copied.
RUN_WORDS = 20
GRAM_WORDS = 8
# Text in one block, in bytes.
BLOCK_BYTES = 8 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_PLACE_BITS = np.uint64(32)
_NO_ID = np.iinfo(np.int64).max


def _string_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """The hash of the ``width`` words from each place on, also across texts."""
    total = np.zeros(max(len(words) - width + 1, 0), dtype=np.uint64)
    for k in range(width):
        total = total * _BASE + words[k : k + len(total)]
    return mix(total)


class _Runs(NamedTuple):
    """All runs of a block's texts."""

    starts: np.ndarray  # first word of each run, counted through the block
    rows: np.ndarray
    keys: np.ndarray
    triggers: np.ndarray  # hash of each run's trigger
    places: np.ndarray  # first word of the trigger


def _runs(words: list[Words]) -> _Runs:
    hashes = np.concatenate([np.zeros(0, dtype=np.uint64), *(w.hashes for w in words)])
    counts = np.concatenate([np.zeros(0, dtype=np.int64), *(np.diff(w.bounds) for w in words)])
    runs = np.maximum(counts - RUN_WORDS + 1, 0)
    rows = np.repeat(np.arange(len(counts)), runs)
    starts = np.arange(runs.sum()) + np.repeat(np.cumsum(counts) - counts - (np.cumsum(runs) - runs), runs)
    grams = _string_hashes(hashes, GRAM_WORDS)
    ranked = (grams >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
    lowest = ranked[: max(len(hashes) - RUN_WORDS + 1, 0)].copy()
    for k in range(1, RUN_WORDS - GRAM_WORDS + 1):
        np.minimum(lowest, ranked[k : k + len(lowest)], out=lowest)
    places = (lowest[starts] & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
    return _Runs(starts, rows, _string_hashes(hashes, RUN_WORDS)[starts], grams[places], places)


_QUESTION = "block int, bucket int, keys binary, ids binary"
_ANSWER = "block int, bucket int, others binary, first binary"


def _dealt(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of ``keys`` by bucket, and where each bucket begins."""
    bucket = (keys >> np.uint64(20)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    return order, np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))


def _ask(block: int, keys: np.ndarray, ids: np.ndarray, buckets: int) -> pa.Table:
    """A block's distinct ``keys``, each with the lowest id that has it, dealt to the buckets."""
    order, ends = _dealt(keys, buckets)
    parts = [order[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
    return pa.table(
        {
            "block": pa.array([block] * buckets, pa.int32()),
            "bucket": pa.array(range(buckets), pa.int32()),
            "keys": pa.array([keys[p].astype("<u8").tobytes() for p in parts], pa.binary()),
            "ids": pa.array([ids[p].astype("<i8").tobytes() for p in parts], pa.binary()),
        }
    )


def _answer(questions: pa.Table) -> pa.Table:
    """For one bucket: whether other blocks have a key too, and whether the asking block has its lowest id."""
    questions = questions.sort_by("block")
    keys = np.frombuffer(b"".join(questions.column("keys").to_pylist()), dtype="<u8")
    ids = np.frombuffer(b"".join(questions.column("ids").to_pylist()), dtype="<i8")
    order = np.lexsort((ids, keys))
    new = np.diff(keys[order], prepend=~keys[order[:1]]) != 0
    first = np.zeros(len(keys), dtype=np.uint8)
    first[order] = new
    others = np.zeros(len(keys), dtype=np.uint8)
    others[order] = ~new | ~np.append(new[1:], True)
    ends = np.cumsum([len(k.as_py()) // 8 for k in questions.column("keys")])[:-1]
    return pa.table(
        {
            "block": questions.column("block"),
            "bucket": questions.column("bucket"),
            "others": pa.array([x.tobytes() for x in np.split(others, ends)], pa.binary()),
            "first": pa.array([x.tobytes() for x in np.split(first, ends)], pa.binary()),
        }
    )


def _told(answers: pa.Table, column: str, keys: np.ndarray, buckets: int) -> np.ndarray:
    """One column of the answers in the order of ``keys``, as they were asked for."""
    told = np.empty(len(keys), dtype=bool)
    parts = answers.sort_by("bucket").column(column).to_pylist()
    told[_dealt(keys, buckets)[0]] = np.frombuffer(b"".join(parts), dtype=np.uint8)
    return told


def _slices(block: pa.Table) -> list[pa.RecordBatch]:
    return [part for batch in block.to_batches() for part in text_slices(batch, "text")]


def _trigger_keys(runs: _Runs) -> tuple[np.ndarray, np.ndarray]:
    """The distinct triggers of a block, and whether each occurs twice in it."""
    _, first = np.unique(runs.places, return_index=True)
    keys, counts = np.unique(runs.triggers[first], return_counts=True)
    return keys, counts > 1


class _Compared(NamedTuple):
    """The runs of a block that may occur twice."""

    starts: np.ndarray
    rows: np.ndarray
    ids: np.ndarray  # of the run's document
    keys: np.ndarray  # distinct
    at: np.ndarray  # each run's place in ``keys``
    lowest: np.ndarray  # lowest id in the block for each of ``keys``


def _compared(block: pa.Table, runs: _Runs, answers: pa.Table, buckets: int) -> _Compared:
    triggers, twice = _trigger_keys(runs)
    twice = twice | _told(answers, "others", triggers, buckets)
    chosen = np.flatnonzero(twice[np.searchsorted(triggers, runs.triggers)])
    ids = block.column("doc_id").combine_chunks().fill_null(_NO_ID).to_numpy(zero_copy_only=False)[runs.rows[chosen]]
    keys, at = np.unique(runs.keys[chosen], return_inverse=True)
    lowest = np.full(len(keys), _NO_ID)
    np.minimum.at(lowest, at, ids)
    return _Compared(runs.starts[chosen], runs.rows[chosen], ids, keys, at, lowest)


def _repeated_words(compared: _Compared, first: np.ndarray, count: int) -> np.ndarray:
    """Which of a block's ``count`` words go; ``first`` tells the keys whose lowest id is in the block."""
    begin = compared.starts.copy()
    # A document keeps a run that no earlier one has where it comes first; a later
    # occurrence that overlaps this place loses only what lies after it.
    order = np.lexsort((compared.starts, compared.at, compared.rows))
    new = np.ones(len(order), dtype=bool)
    row, key = compared.rows[order], compared.at[order]
    new[1:] = (row[1:] != row[:-1]) | (key[1:] != key[:-1])
    source = np.empty_like(begin)
    source[order] = begin[order][np.flatnonzero(new)][np.cumsum(new) - 1]
    own = first[compared.at] & (compared.ids == compared.lowest[compared.at])
    begin[own] = np.maximum(begin, source + RUN_WORDS)[own]
    end = compared.starts + RUN_WORDS
    gone = (begin < end) & ~(own & (source == compared.starts))
    steps = np.bincount(begin[gone], minlength=count + 1) - np.bincount(end[gone], minlength=count + 1)
    return np.cumsum(steps)[:count] > 0


def _without(words: Words, row: int, gone: np.ndarray) -> tuple[str, list]:
    """A text without the words in ``gone``, and the original spans of its passages in code points."""
    begin, end = words.offsets[row], words.offsets[row + 1]
    data = words.data[begin:end]
    starts, ends = (x[words.bounds[row] : words.bounds[row + 1]] - begin for x in (words.starts, words.ends))
    keep = np.ones(len(data), dtype=bool)
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    spans = []
    for a, b in np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0)).reshape(-1, 2).tolist():
        start, stop = starts[a], ends[b - 1]
        spans.append({"start": int(chars[start]), "end": int(chars[stop])})
        # A passage takes along the white space after it, or before it if it begins within a line.
        if a == 0 or (data[ends[a - 1] : start] == ord("\n")).any():
            stop = starts[b] if b < len(starts) else len(data)
        else:
            start = ends[a - 1]
        keep[start:stop] = False
    return "" if gone.all() else data[keep].tobytes().decode(), spans


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """``documents`` with repeated passages cut from ``text``, and ``removed``, their original places.

    ``removed`` lists ``start`` and ``end`` of every passage cut, in code points of the original
    text; a column of that name is replaced. Documents count in the order of ``doc_id``, nulls last.
    Repeats within a text go too. Null texts stay null, texts without repeats stay as they are, and
    rows with equal ids count as one document, so they lose no passage to each other.
    """
    documents = documents.drop("removed")
    names = documents.columns
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    # All uses of the dealt rows share one shuffle.
    block = F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int").alias("block")
    others = F.struct(*[F.col(f"`{n}`") for n in names if n != "text"]).alias("others")
    rows = documents.select(block, "doc_id", "text", others)
    dealt = rows.repartition(blocks, "block").groupBy("block")

    def words_in(block: pa.Table) -> list[Words]:
        return [words_of(part.column("text"), lower=True) for part in _slices(block)]

    def ask_triggers(block: pa.Table) -> pa.Table:
        keys, _ = _trigger_keys(_runs(words_in(block)))
        return _ask(block.column("block")[0].as_py(), keys, np.zeros(len(keys), dtype=np.int64), blocks)

    def ask_runs(block: pa.Table, answers: pa.Table) -> pa.Table:
        compared = _compared(block, _runs(words_in(block)), answers, blocks)
        return _ask(block.column("block")[0].as_py(), compared.keys, compared.lowest, blocks)

    def cut(block: pa.Table, answers: pa.Table) -> pa.Table:
        words = words_in(block)
        about_triggers, about_runs = (answers.filter(pc.equal(answers.column("pass"), n)) for n in (1, 2))
        compared = _compared(block, _runs(words), about_triggers, blocks)
        first = _told(about_runs, "first", compared.keys, blocks)
        gone = _repeated_words(compared, first, sum(len(w.hashes) for w in words))
        texts, removed, at = [], [], 0
        for part, known in zip(_slices(block), words, strict=True):
            for row, text in enumerate(part.column("text")):
                here = gone[at + known.bounds[row] : at + known.bounds[row + 1]]
                shorter, spans = _without(known, row, here) if here.any() else (text.as_py(), [])
                texts.append(shorter)
                removed.append(spans)
            at += len(known.hashes)
        span_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        others = block.column("others").combine_chunks()
        columns = {n: pa.array(texts, pa.string()) if n == "text" else others.field(n) for n in names}
        return pa.table(columns | {"removed": pa.array(removed, span_type)})

    about_triggers = dealt.applyInArrow(ask_triggers, _QUESTION).groupBy("bucket").applyInArrow(_answer, _ANSWER)
    about_runs = (
        dealt.cogroup(about_triggers.groupBy("block"))
        .applyInArrow(ask_runs, _QUESTION)
        .groupBy("bucket")
        .applyInArrow(_answer, _ANSWER)
    )
    answers = about_triggers.withColumn("pass", F.lit(1)).union(about_runs.withColumn("pass", F.lit(2)))
    span = StructType().add("start", "integer").add("end", "integer")
    schema = StructType(documents.schema.fields).add("removed", ArrayType(span))
    return dealt.cogroup(answers.groupBy("block")).applyInArrow(cut, schema)


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without passages that an earlier document has, and where they stood."""
    return remove_repeated_passages(
        spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    )
