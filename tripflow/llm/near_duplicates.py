"""Near-duplicate documents by ProbMinHash, banding and verification.

A text is the weighted set of its five-word shingles. Each shingle sends out a
Poisson stream of arrivals whose rate is its weight; every arrival falls into a
random slot, and a slot keeps the shingle that arrives first. Two texts agree on
a slot with their probability Jaccard similarity. A stream ends as soon as its
next arrival is later than the latest slot. Texts that agree on a whole band of
slots are candidates, and candidates are compared by their shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.storage import stored
from tripflow.llm.words import mix, text_slices, window_hashes, words_of

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# At similarity 0.8 all bands differ for one pair in 14,000.
BANDS = 24
BAND_SLOTS = 5
# Rounds in which each text is compared with one other in a bucket.
ONE_PARTNER_ROUNDS = 2
# Texts and bytes of shingles in a block; two blocks are compared at once.
BLOCK_TEXTS = 500
BLOCK_BYTES = 8 << 20
_SLOTS = BANDS * BAND_SLOTS
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _weighted(shingles: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct shingles with the text's number and their weight, 1 + ln(occurrences)."""
    texts = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((shingles, texts))
    shingles, texts = shingles[order], texts[order]
    new = np.ones(len(shingles), dtype=bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (texts[1:] != texts[:-1])
    at = np.flatnonzero(new)
    counts = np.diff(np.append(at, len(shingles)))
    return texts[at], shingles[at], 1.0 + np.log(counts)


def prob_minhash(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For every text the shingle that reaches each slot first; zeros for a text without shingles."""
    count = len(bounds) - 1
    texts, shingles, weights = _weighted(shingles, bounds)
    first = np.full(count * _SLOTS, np.inf)
    winner = np.zeros(count * _SLOTS, dtype=np.uint64)
    times, drawn = np.zeros(len(shingles)), 0
    while len(shingles):
        # The fewer streams go on, the more of their arrivals are drawn at once.
        block = int(np.clip(200_000 // len(shingles), 1, 64))
        numbers = np.arange(drawn + 1, drawn + block + 1, dtype=np.uint64)
        random = mix(shingles[:, None] + numbers * _STEP)
        drawn += block
        gaps = -np.log(((random >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53)
        arrivals = times[:, None] + np.cumsum(gaps, axis=1) / weights[:, None]
        slots = texts[:, None] * _SLOTS + (mix(random) % np.uint64(_SLOTS)).astype(np.int64)
        np.minimum.at(first, slots.ravel(), arrivals.ravel())
        won = first[slots] == arrivals
        winner[slots[won]] = np.broadcast_to(shingles[:, None], won.shape)[won]
        times = arrivals[:, -1]
        latest = first.reshape(count, _SLOTS).max(axis=1)
        going = times < latest[texts]
        texts, shingles, weights, times = texts[going], shingles[going], weights[going], times[going]
    return winner.reshape(count, _SLOTS)


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each signature."""
    keys = np.zeros((len(signatures), BANDS), dtype=np.uint64)
    for slot in range(BAND_SLOTS):
        keys = mix(keys * _STEP + signatures[:, slot::BAND_SLOTS])
    return keys


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            words = words_of(part.column("text"), lower=True)
            shingles, bounds = window_hashes(words.hashes, words.bounds, SHINGLE_WORDS)
            keys = band_keys(prob_minhash(shingles, bounds)).view(np.int64)
            offsets = pa.array(np.concatenate([[0], np.cumsum((np.diff(bounds) > 0) * BANDS)]), pa.int32())
            bands = pa.ListArray.from_arrays(offsets, pa.array(keys[np.diff(bounds) > 0].ravel()))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("key"), part.column("key2"), bands],
                names=["doc_id", "key", "key2", "bands"],
            )


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            words = words_of(part.column("text"), lower=True)
            shingles, bounds = window_hashes(words.hashes, words.bounds, SHINGLE_WORDS)
            short = (shingles >> np.uint64(32)).astype(np.uint32)
            sets = [np.unique(short[a:b]).tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(sets, pa.binary())], names=["doc_id", "shingles"]
            )


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        similar = []
        for a, b in zip(batch.column("shingles"), batch.column("other"), strict=True):
            x, y = (np.frombuffer(s.as_buffer(), dtype=np.uint32) for s in (a, b))
            common = len(np.intersect1d(x, y, assume_unique=True))
            similar.append(common >= SIMILARITY * (len(x) + len(y) - common))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("other_id"), pa.array(similar, pa.bool_())],
            names=["doc_id", "other_id", "similar"],
        )


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two different ones of ``sets`` share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, code, texts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = texts[code] > 1
    owner, code = owner[shared], np.unique(code[shared], return_inverse=True)[1]
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], code[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    width = 4096
    for low in range(0, int(code[-1]) + 1 if len(code) else 0, width):
        start, stop = np.searchsorted(code, [low, low + width])
        holds = np.zeros((len(sets), width), dtype=np.float32)
        holds[owner[start:stop], code[start:stop] - low] = 1
        common += holds @ holds.T
    return common


def _link_blocks(block: pa.Table) -> pa.Table:
    """Link each text of two blocks with the lowest of those it is similar to, directly or through others."""
    ids = block.column("doc_id").to_numpy()
    order = np.argsort(ids)
    column = block.column("shingles").combine_chunks()
    sets = [np.frombuffer(column[int(i)].as_buffer(), dtype=np.uint32) for i in order]
    sizes = np.array([len(s) for s in sets])
    common = _common(sets)
    similar = common >= SIMILARITY * (sizes[:, None] + sizes - common)
    np.fill_diagonal(similar, True)
    lowest = np.arange(len(sets))
    while True:
        lower = np.where(similar, lowest, len(sets)).min(axis=1)
        if (lower == lowest).all():
            break
        lowest = lower
    linked = lowest != np.arange(len(sets))
    return pa.table({"doc_id": ids[order][linked], "other_id": ids[order][lowest[linked]]})


def _links_in_blocks(left: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between texts of a bucket whose groups differ.

    ``left`` holds the buckets' members with their ``group`` and ``low``, the bucket's lowest
    group. A bucket is split into blocks, those of its lowest group apart. Every two blocks
    meet in a task of bounded size, except two of the lowest group, which is linked already.
    """
    sized = left.join(sets.select("doc_id", F.octet_length("shingles").alias("bytes")), "doc_id")
    rest, spread = F.col("group") != F.col("low"), F.xxhash64("doc_id")

    def blocks(chosen: Column) -> Column:
        return F.ceil(F.greatest(F.count_if(chosen) / BLOCK_TEXTS, F.sum(F.when(chosen, F.col("bytes"))) / BLOCK_BYTES))

    # The same texts often meet in several buckets; one of these is enough.
    buckets = sized.groupBy("bucket").agg(
        blocks(rest).alias("rest"), blocks(~rest).alias("main"), F.count("*").alias("n"), F.bit_xor(spread).alias("texts")
    ).dropDuplicates(["n", "texts"])
    own = F.when(rest, F.pmod(spread, "rest")).otherwise(F.col("rest") + F.pmod(spread, "main"))
    last = F.when(rest, F.col("rest") + F.col("main")).otherwise(F.col("rest")) - 1
    placed = left.join(buckets, "bucket").select(
        "bucket", "doc_id", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("other")
    )
    met = placed.select("bucket", "doc_id", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"))
    return met.join(sets, "doc_id").groupBy("bucket", "one", "two").applyInArrow(_link_blocks, "doc_id long, other_id long")


def similar_links(texts: DataFrame, banded: DataFrame) -> DataFrame:
    """Links (``doc_id``, ``other_id``) that connect every group of similar texts.

    In the first rounds each member of a bucket is compared with one other only, so a group
    costs as many comparisons as it has members. Linked texts count as one group from then
    on. Buckets whose groups still differ hold texts just below the similarity sought, and
    those linked through few others; these are compared in blocks.
    """
    rows = banded.select("doc_id", F.posexplode("bands").alias("band", "key")).select(
        "doc_id", F.xxhash64("band", "key").alias("bucket")
    )
    shared = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    pending = stored(rows.join(shared, "bucket"), "near-duplicate-buckets")
    # Stored first, so that Spark knows their size and shuffles no texts where the ids are few.
    candidates = stored(pending.select("doc_id").distinct(), "near-duplicate-candidates")
    chosen = texts.join(candidates, "doc_id", "left_semi")
    sets = stored(chosen.mapInArrow(_shingle_sets, "doc_id long, shingles binary"), "near-duplicate-shingles")
    others = sets.select(F.col("doc_id").alias("other_id"), F.col("shingles").alias("other"))
    grouped, found = pending.withColumn("group", F.col("doc_id")), None
    for round_ in range(ONE_PARTNER_ROUNDS):
        # The first partner is the lowest id, later ones are random.
        order = F.xxhash64(F.lit(round_), "bucket", "doc_id") if round_ else F.col("doc_id")
        partner = F.min_by(F.struct(F.col("doc_id").alias("other_id"), F.col("group").alias("other_group")), order)
        partners = grouped.groupBy("bucket").agg(partner.alias("partner")).select("bucket", "partner.*")
        differ = grouped.join(partners, "bucket").where(F.col("group") != F.col("other_group"))
        pairs = differ.select(
            F.greatest("doc_id", "other_id").alias("doc_id"), F.least("doc_id", "other_id").alias("other_id")
        ).distinct()
        compared = pairs.join(sets, "doc_id").join(others, "other_id").select("doc_id", "other_id", "shingles", "other")
        judged = compared.mapInArrow(_compare, "doc_id long, other_id long, similar boolean").where("similar")
        similar = stored(judged.select("doc_id", "other_id"), "near-duplicate-pairs")
        found = similar if found is None else found.union(similar)
        # A bucket of two has been judged in full.
        named = pending.where("members > 2").join(group_links(found), "doc_id", "left")
        named = named.select("bucket", "doc_id", F.coalesce("group", "doc_id").alias("group"))
        open_buckets = named.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high"))
        grouped = stored(named.join(open_buckets.where("low != high"), "bucket"), "near-duplicate-rest")
    return found.union(stored(_links_in_blocks(grouped, sets), "near-duplicate-links"))


def group_links(links: DataFrame) -> DataFrame:
    """``doc_id`` and ``group``, the lowest id linked with it directly or through others, for all but the lowest.

    ``links`` holds pairs (``doc_id``, ``other_id``). Each round hangs all neighbours of an id on
    the lowest of them, first the higher ones, then the lower ones, until every id hangs on
    one that hangs on none.
    """

    def hang(pairs: DataFrame, lower: bool) -> DataFrame:
        lowest = pairs.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        moved = pairs.join(lowest, "a").where(F.col("b") <= F.col("a") if lower else F.col("b") > F.col("a"))
        hung = moved.select(F.col("b").alias("a"), F.col("low").alias("b"))
        if lower:
            hung = hung.union(lowest.select("a", F.col("low").alias("b")))
        return hung.where("a != b").distinct()

    def settled(pairs: DataFrame) -> bool:
        ends = pairs.select("a", F.lit(1).alias("up"), F.lit(0).alias("down")).union(
            pairs.select("b", F.lit(0), F.lit(1))
        )
        ends = ends.groupBy("a").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
        return ends.where("up > 1 or (up = 1 and down = 1)").count() == 0

    edges = links.select(F.greatest("doc_id", "other_id").alias("a"), F.least("doc_id", "other_id").alias("b"))
    edges = stored(edges.where("a != b").distinct(), "groups")
    while not settled(edges):
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        higher = hang(both, lower=False)
        # Higher neighbours hang on the lowest; ids that lost all links keep the one to it.
        kept = both.groupBy("a").agg(F.min("b").alias("b")).where("b < a")
        edges = stored(hang(higher.union(kept).distinct(), lower=True), "groups")
    return edges.select(F.col("a").alias("doc_id"), F.col("b").alias("group"))


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``group`` of every row: the lowest id of the copies and near copies it belongs with.

    Texts are near copies if they share at least 0.8 of their five-word shingles, or are
    linked by such texts. A text of fewer words is one shingle. Exact copies are grouped
    first, so any number of them counts as one text. Null and empty texts are copies of each
    other. Rows that repeat an id share its group; a null id stays alone unless it has copies.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    keyed = documents.select(
        "doc_id", text.alias("text"), F.xxhash64(text).alias("key"), F.xxhash64(F.lit(1), text).alias("key2")
    )
    signed = stored(
        keyed.mapInArrow(_sign, "doc_id long, key long, key2 long, bands array<long>"), "near-duplicate-bands"
    )
    copies = signed.groupBy("key", "key2").agg(F.min("doc_id").alias("first"))
    first = signed.join(
        copies.select(F.col("first").alias("doc_id"), "key", "key2"), ["doc_id", "key", "key2"], "left_semi"
    ).select("doc_id", "bands")
    groups = group_links(similar_links(keyed.select("doc_id", "text"), first))
    named = copies.join(groups.withColumnRenamed("doc_id", "first"), "first", "left").select(
        "key", "key2", F.coalesce("group", "first").alias("group")
    )
    return signed.join(named, ["key", "key2"]).select("doc_id", "group")


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` whose id is the lowest of its group; groups are those of ``near_duplicate_groups``.

    Rows without an id stay if their text has no other copy with one.
    """
    groups = near_duplicate_groups(documents)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("group"))).select(F.col("doc_id").alias("kept_id")).distinct()
    d, f = documents.alias("d"), first.alias("f")
    return d.join(f, F.col("d.doc_id").eqNullSafe(F.col("f.kept_id")), "left_semi")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and whether the document is the one to keep."""
    groups = near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return groups.select("doc_id", F.col("group").alias("group_id"), (F.col("doc_id") == F.col("group")).alias("kept"))
