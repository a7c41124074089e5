"""Order MinHash fingerprints: document signatures that follow edit distance.

A document's k-mers are its runs of ``k`` words, each numbered by occurrence so
that repeats count. Every hash function picks the ``picks`` k-mers it maps
lowest, puts them back in text order and hashes them together. Two texts agree
on such a tuple only if they share the k-mers and their order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.words import mix, window_hashes, words_of

K = 3  # words in a k-mer
PICKS = 2  # k-mers in a tuple
TUPLES = 128  # hash functions
_COLUMNS = 4096  # k-mers ranked at once

_MULTIPLIERS = (mix(np.arange(1, TUPLES + 1, dtype=np.uint64)) | np.uint64(1))[:, None]


def _numbered(kmers: np.ndarray) -> np.ndarray:
    """``kmers`` made distinct by adding how often each has occurred before."""
    order = np.argsort(kmers, kind="stable")
    ranked = kmers[order]
    new = np.empty(len(ranked), dtype=bool)
    new[0], new[1:] = True, ranked[1:] != ranked[:-1]
    place = np.arange(len(ranked))
    occurrence = np.empty(len(ranked), dtype=np.uint64)
    occurrence[order] = place - np.maximum.accumulate(np.where(new, place, 0))
    return mix(kmers + occurrence * np.uint64(0x9E3779B97F4A7C15))


def order_minhash(kmers: np.ndarray) -> np.ndarray:
    """One 32-bit value per hash function for a text's k-mers in text order; zeros if it has none."""
    if not len(kmers):
        return np.zeros(TUPLES, dtype=np.uint32)
    kmers = _numbered(kmers)
    rows = np.arange(TUPLES)
    best = np.full((TUPLES, 0), 0, dtype=np.uint64)
    at = np.full((TUPLES, 0), 0, dtype=np.int64)
    for start in range(0, len(kmers), _COLUMNS):
        ranks = _MULTIPLIERS * kmers[None, start : start + _COLUMNS]
        for _ in range(min(PICKS, ranks.shape[1])):
            low = ranks.argmin(axis=1)
            best = np.column_stack([best, ranks[rows, low]])
            at = np.column_stack([at, low + start])
            ranks[rows, low] = np.uint64(0xFFFFFFFFFFFFFFFF)
        if best.shape[1] > PICKS:
            keep = np.argsort(best, axis=1, kind="stable")[:, :PICKS]
            best, at = np.take_along_axis(best, keep, 1), np.take_along_axis(at, keep, 1)
    at.sort(axis=1)
    value = np.full(TUPLES, len(at[0]), dtype=np.uint64)
    for column in at.T:
        value = mix(value * np.uint64(0x9E3779B97F4A7C15) + kmers[column])
    return (value >> np.uint64(32)).astype(np.uint32)


def fingerprint_texts(texts: list[str]) -> np.ndarray:
    """Signatures of ``texts``, one row each."""
    words = words_of(pa.array(texts, pa.large_string()))
    kmers, bounds = window_hashes(words.hashes, words.bounds, K)
    rows = [order_minhash(kmers[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return np.array(rows, dtype=np.uint32).reshape(len(texts), TUPLES)


def with_next_text(documents: DataFrame) -> tuple[DataFrame, str]:
    """All rows dealt to sorted runs of ascending ``doc_id``, each run followed by the row after it.

    Returns the rows with a long column of a free name that holds the run, twice as far
    apart as needed: an odd number marks the following row. Nulls come first, and equal ids
    are ordered by text. The table's first row follows the last run.
    """
    spark = documents.sparkSession
    runs = int(spark.conf.get("spark.sql.shuffle.partitions"))
    steps = [i / runs for i in range(1, runs)]
    row = documents.agg(
        F.min("doc_id").alias("first"),
        F.percentile_approx("doc_id", steps or [0.5], 100 * runs).alias("bounds"),
        F.count(F.when(F.col("doc_id").isNull(), 1)).alias("nulls"),
    ).first()
    first = None if row.nulls else row["first"]
    bounds = sorted(set(row.bounds or []) - {row["first"] if not row.nulls else None}) if steps else []
    at = F.array(*[F.lit(b) for b in bounds]) if bounds else F.array().cast("array<long>")
    shared = F.coalesce(F.size(F.filter(at, lambda b: b <= F.col("doc_id"))), F.lit(0))
    is_bound = F.coalesce(F.array_contains(at, F.col("doc_id")), F.lit(False))
    is_first = F.col("doc_id").eqNullSafe(F.lit(first))
    runs_of = F.array_compact(
        F.array(
            2 * shared,
            F.when(is_bound, 2 * shared - 1),
            F.when(is_first, F.lit(2 * len(bounds) + 1)),
        )
    )
    name = "run"
    while name in documents.columns:
        name += "_"
    dealt = documents.select("*", F.explode(runs_of).alias(name))
    return dealt.repartitionById(len(bounds) + 1, F.floor(F.col(name) / 2).cast("int")).sortWithinPartitions(
        name, "doc_id", "text"
    ), name


def _hex(signature: np.ndarray) -> str:
    return signature.astype(">u4").tobytes().hex()


def compare_with_edits(documents: DataFrame) -> DataFrame:
    """Fingerprint every text, its edited text and the next document's text, and compare them.

    The edited text has its last ``n_chars // 2`` code points replaced by the first as many
    (or all) of the next document by ascending ``doc_id``; the first follows the last.
    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, the two fingerprints in hex, and
    ``near_edited`` and ``near_next``: the share of tuples on which fingerprints agree.
    A null text is empty; texts without words are all alike. Equal ids are ordered by text,
    null ids come first, and every row keeps a result.
    """
    dealt, run = with_next_text(documents.select("doc_id", "text"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple | None = None  # the row that waits for its successor
        done = False
        for batch in batches:
            rows: list[tuple] = []
            ids, texts, runs = (batch.column(c).to_pylist() for c in ("doc_id", "text", run))
            for start in range(0, len(ids), 256):
                if done:
                    break
                part = [t or "" for t in texts[start : start + 256]]
                prints = fingerprint_texts(part)
                pairs, edits = [], []
                for i, text in enumerate(part):
                    if done:
                        break
                    if held is not None:
                        half = len(held[1]) // 2
                        edits.append(held[1][: len(held[1]) - half] + text[:half])
                        pairs.append((held, prints[i]))
                    held = (ids[start + i], text, prints[i])
                    done = runs[start + i] % 2 == 1
                for (doc, following), edit, other in zip(pairs, edits, fingerprint_texts(edits), strict=True):
                    rows.append(
                        (
                            doc[0],
                            len(doc[1]),
                            hashlib.sha256(edit.encode()).hexdigest(),
                            _hex(doc[2]),
                            _hex(other),
                            float((doc[2] == other).mean()),
                            float((doc[2] == following).mean()),
                        )
                    )
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema
                )

    schema = pa.schema(
        [
            ("doc_id", pa.int64()),
            ("n_chars", pa.int64()),
            ("edited_sha256", pa.string()),
            ("fingerprint", pa.string()),
            ("edited_fingerprint", pa.string()),
            ("near_edited", pa.float64()),
            ("near_next", pa.float64()),
        ]
    )
    return dealt.mapInArrow(
        compare,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,"
        " near_edited double, near_next double",
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order MinHash fingerprints of all documents, compared with an edited text and the next document."""
    return compare_with_edits(spark.read.parquet(f"{tables_dir}/documents.parquet"))
