"""Group spelling variants: link each word to a much more frequent one that differs by a single letter.

Near words are found with a bit-sliced position index: for every position and letter
one set of words, kept as bits. A word is read letter by letter against all words at
once. Three sets follow it: words that agree so far, words that differ by one replaced
letter, and words with one letter more, for which the index is read one position later.

Two words one edit apart agree in their first or in their last half. So the vocabulary
is dealt into blocks by both halves, and each block has an index of its own: the work
grows with the vocabulary, not with its square.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.storage import stored

# Words of a block on average, and of one half that stay together; more are cut into slices.
BLOCK = 1 << 14
SLICE = 1 << 12
# Words read against an index at once.
READ_AT_ONCE = 1 << 10


def letter_runs(documents: DataFrame, least_length: int = 7) -> DataFrame:
    """``doc_id`` and ``word`` for every unbroken run of at least so many letters, A-Z in lower case.

    Letters are A-Z, a-z and U+00C0 to U+00FF. A null text has none.
    """
    runs = F.regexp_extract_all("text", F.lit(f"([A-Za-zÀ-ÿ]{{{least_length},}})"))
    return documents.select("doc_id", F.explode(runs).alias("word")).withColumn(
        "word", F.translate("word", ascii_uppercase, ascii_lowercase)
    )


def _letters(words: np.ndarray) -> np.ndarray:
    """Code points of the words, one row each, ended by zeros."""
    return words.view(np.uint32).reshape(len(words), -1)


def near_pairs(words: list[str], length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of places in ``words``: one of ``length`` letters, and one that needs one letter replaced or added.

    Every word has ``length`` letters or one more.
    """
    letters = _letters(np.array(words, dtype=f"<U{length + 1}"))
    alphabet, codes = np.unique(letters, return_inverse=True)
    codes = codes.reshape(letters.shape)
    sets = -(-len(words) // 64)

    def as_bits(rows: np.ndarray) -> np.ndarray:
        bits = np.zeros((*rows.shape[:-1], sets * 8), dtype=np.uint8)
        packed = np.packbits(rows, axis=-1, bitorder="little")
        bits[..., : packed.shape[-1]] = packed
        return bits.view("<u8")

    index = [as_bits(codes[:, i] == np.arange(len(alphabet))[:, None]) for i in range(length + 1)]
    longer = letters[:, length] > 0
    long_words, short_words = as_bits(longer), as_bits(~longer)
    readers = np.flatnonzero(~longer)
    for start in range(0, len(readers), READ_AT_ONCE):
        reader = readers[start : start + READ_AT_ONCE]
        same = np.broadcast_to(long_words | short_words, (len(reader), sets)).copy()
        replaced, added = np.zeros_like(same), np.zeros_like(same)
        for i in range(length):
            letter = codes[reader, i]
            here = index[i][letter]
            added = (added | same) & index[i + 1][letter]
            replaced = (replaced & here) | (same & ~here)
            same &= here
        near = (replaced & short_words) | ((added | same) & long_words)
        row, part = np.nonzero(near)
        hit, bit = np.nonzero(np.unpackbits(near[row, part][:, None].view(np.uint8), axis=1, bitorder="little"))
        yield reader[row[hit]], part[hit] * 64 + bit


def _halves(words: DataFrame, least_length: int) -> DataFrame:
    """Each word once per half and length of the shorter word of a pair: its own length, or one less."""
    size = F.length("word")
    sizes = F.filter(F.array(size, size - 1), lambda x: x >= least_length)
    rows = words.select("word", "n", F.explode(sizes).alias("size"))
    first = F.expr("substring(word, 1, size div 2)")
    last = F.expr("right(word, size - size div 2)")
    rows = rows.select("word", "n", "size", F.xxhash64("size", first).alias("front"), F.xxhash64("size", last).alias("back"))
    rows = rows.withColumn("is_back", F.explode(F.array(F.lit(False), F.lit(True))))
    half = F.when(F.col("is_back"), F.bitwise_not("back")).otherwise(F.col("front"))
    return rows.withColumn("half", half).drop("back")


def near_words(vocabulary: DataFrame, least_length: int = 7) -> DataFrame:
    """All pairs of words one inserted, deleted or replaced letter apart, both ways: ``word``, ``near``, ``near_n``.

    ``vocabulary`` has distinct words of at least ``least_length`` letters with their counts ``n``.
    """
    halves = _halves(vocabulary, least_length)
    sizes = halves.groupBy("half").agg(F.count(F.lit(1)).alias("words")).where(F.col("words") > 1)
    rows = halves.join(sizes, "half")
    blocks = max(1, 4 * vocabulary.count() // BLOCK)
    # A half that too many words share is cut into slices, and each two slices meet in a block of their own.
    slices = F.ceil(F.col("words") / SLICE).cast("int")
    rows = rows.withColumn("slices", slices).withColumn("slice", F.pmod(F.xxhash64("word"), F.col("slices")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    rows = rows.withColumn("other", other)
    one, two = F.least("slice", "other"), F.greatest("slice", "other")
    rows = rows.withColumn("apart", one != two)
    shared: Column = F.struct(F.pmod("half", F.lit(blocks)).alias("block"), F.lit(0).alias("one"), F.lit(0).alias("two"))
    own = F.struct(F.col("half").alias("block"), one.alias("one"), two.alias("two"))
    rows = rows.withColumn("cell", F.when(F.col("slices") == 1, shared).otherwise(own))

    def search(table: pa.Table) -> pa.Table:
        lengths = table["size"].to_numpy()
        found = []
        for length in np.unique(lengths):
            at = np.flatnonzero(lengths == length)
            part = table.take(pa.array(at))
            half, front, is_back, slice_, apart = (
                part[c].to_numpy() for c in ("half", "front", "is_back", "slice", "apart")
            )
            for a, b in near_pairs(part["word"].to_pylist(), int(length)):
                # Words that share both halves meet twice; the first half's meeting counts.
                good = (half[a] == half[b]) & ~(is_back[a] & (front[a] == front[b])) & (~apart[a] | (slice_[a] != slice_[b]))
                found.append((at[a[good]], at[b[good]]))
        left, right = (np.concatenate(x) for x in zip(*found, strict=True)) if found else [np.zeros(0, np.int64)] * 2
        # A replaced letter is found from both sides, an added one only from the shorter word.
        sizes = pc.utf8_length(table["word"]).to_numpy()
        longer = sizes[right] > sizes[left]
        word, near = (pa.array(np.concatenate(x)) for x in ([left, right[longer]], [right, left[longer]]))
        words = table["word"]
        return pa.table({"word": words.take(word), "near": words.take(near), "near_n": table["n"].take(near)})

    return rows.select("word", "n", "size", "half", "front", "is_back", "slice", "apart", "cell").groupBy("cell").applyInArrow(
        search, "word string, near string, near_n long"
    )


def _roots(forms: DataFrame, ratio: int, most: int) -> DataFrame:
    """``word`` and ``root``: where its forms lead in the end. Each round doubles the steps taken."""
    steps = math.log(max(most, ratio), ratio)
    links = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(steps, 1)))):
        links = stored(links, "word-roots")
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return links


def group_variants(words: DataFrame, least_length: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """Each frequent enough word with its likely right form and the root of its group.

    ``words`` has one row for each occurrence of a ``word``. Kept are words of at least
    ``least_length`` letters that occur ``least_count`` times. A word's form is the most
    frequent word one inserted, deleted or replaced letter away (of equal ones the first by
    code point), if it is at least ``ratio`` times as frequent. Forms are followed to the last
    one, the ``root``; it is the word itself where there is no form.

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` (words one letter away) and
    ``form_n``. Null words and other columns are left out; an empty table gives no rows.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2, or forms could lead in a circle")
    long_enough = words.where(F.length("word") >= least_length)
    counts = long_enough.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count)
    vocabulary = stored(counts, "vocabulary")
    # The smallest struct has the largest count, then the first word.
    best = F.min(F.struct((-F.col("near_n")).alias("minus"), F.col("near")))
    near = near_words(vocabulary, least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    n = F.when(-F.col("best.minus") >= ratio * F.col("n"), -F.col("best.minus"))
    rows = vocabulary.join(near, "word", "left").withColumn("form_n", n).select(
        "word",
        F.when(F.col("form_n").isNotNull(), F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        "form_n",
    )
    rows = stored(rows, "word-forms")
    most = vocabulary.agg(F.max("n")).first()[0] or 1
    roots = _roots(rows.where(F.col("form").isNotNull()), ratio, most)
    return rows.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
