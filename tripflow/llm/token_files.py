"""Token ids in binary files, each document compressed by itself with one shared dictionary.

A folder holds one file per task, in ascending order of document id, a table that
lists them, and the dictionary. A file is

* a header: ``IDS1``, the bytes of one id (2 or 4) and the dictionary's SHA-256;
* the documents' ids as little-endian integers, one zstandard frame each;
* an index as an Arrow stream: document id, frame offset and number of ids;
* the index's length in eight bytes.

So one short document is read with three small reads. Tasks name their files anew
on every attempt, and only files of finished tasks get into the table: what a lost
executor leaves behind is never read.
"""

from __future__ import annotations

import hashlib
import os
import string
import struct
import uuid
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripflow.llm.words import SLICE_BYTES, text_slices
from tripflow.sources.workspace import run_folder

# The dictionary learns from the whole ids of at most this many texts of at most this many
# characters. It changes the files' size, never what they hold.
SAMPLE_TEXTS = 2_000
SAMPLE_CHARS = 4_000
DICTIONARY_BYTES = 64 << 10
# Words (and their bytes) a task remembers before it starts afresh.
REMEMBERED = 1_000_000
REMEMBERED_BYTES = 32 << 20
# UTF-8 bytes of text whose words are looked up together, and texts the tokenizer encodes at once.
LOOKUP_BYTES = 8 << 20
ENCODED_AT_ONCE = 4_096
# UTF-8 bytes of text for each file. A task meets most of its words again, so large files save work.
FILE_BYTES = 64 << 20
# Ids read back at once, in bytes; a longer document makes a batch of its own.
BATCH_BYTES = 8 << 20

# A stem is a run of unaccented and Latin-1 letters. Signs may follow it, but apostrophes may start a token.
_ACCENTED = "".join(chr(c) for c in range(0xC0, 0x100) if c not in (0xD7, 0xF7))
_LETTERS = string.ascii_letters + _ACCENTED
_SIGNS = string.punctuation.replace("'", "")
_NOTHING = pa.scalar(b"", pa.large_binary())

_HEADER = "<4sB32s"
_HEADER_BYTES = struct.calcsize(_HEADER)
_MAGIC = b"IDS1"


class _Remembered:
    """Token ids of the strings met so far, so that each is encoded once."""

    def __init__(self) -> None:
        self._strings = pa.array([], pa.string())
        self._ids = pa.array([], pa.large_binary())

    def ids(self, strings: pa.Array, encode: Callable[[pa.Array], pa.Array]) -> pa.Array:
        """Ids of all ``strings``; ``encode`` gives those of new ones."""
        if len(self._strings) > REMEMBERED or self._strings.nbytes > REMEMBERED_BYTES:
            self._strings, self._ids = self._strings[:0], self._ids[:0]
        if not len(strings):
            return self._ids[:0]
        # Known strings come first, so they keep their places and new ones follow.
        coded = pa.chunked_array([self._strings, strings]).dictionary_encode().chunks[-1]
        new = coded.dictionary[len(self._strings) :]
        self._ids = pa.concat_arrays([self._ids, encode(new)])
        self._strings = coded.dictionary
        return self._ids.take(coded.indices)


class WordEncoder:
    """Token ids of whole texts, as bytes; words are encoded once where the tokenizer drops white space.

    Whether it does is tried out on words with accents, digits, signs and short endings.
    Words that differ only in case or in the signs after them share one stem, where the
    tokenizer treats them alike; that is tried out too.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("RAYON_NUM_THREADS", "1")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self.kind = np.dtype("<u2" if self._tokenizer.get_vocab_size() < 1 << 16 else "<u4")
        words = ["Ab", "'s", "é", "́", "7", "7", "...", "b.", "'", "s", "<", "|x|>"]
        joined = "".join(w + " \t\n\x0b\x0c\r"[i % 6] for i, w in enumerate(words))
        alone = self._tokenizer.encode_batch([*words, joined, f" {joined} "], add_special_tokens=False)
        apart = [i for e in alone[:-2] for i in e.ids]
        self._separate = all(e.ids == apart for e in alone[-2:])
        self._model = self._tokenizer.model
        self._words, self._stems, self._ends = _Remembered(), _Remembered(), _Remembered()
        self._shares_stems = self._separate and self._treats_stems_alike()
        # Whole texts take far more memory while they are encoded than words that are looked up.
        self.bytes_at_once = LOOKUP_BYTES if self._separate else SLICE_BYTES

    def _treats_stems_alike(self) -> bool:
        split = self._tokenizer.pre_tokenizer
        if split is None:
            return False
        # How the model's own pieces write each accented letter.
        self._written = {ord(c): "".join(piece for piece, _ in split.pre_tokenize_str(c)) for c in _ACCENTED}
        added = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        if any(not t.strip(string.punctuation) or not t.rstrip(_SIGNS).strip(_LETTERS) for t in added):
            return False
        words = [string.ascii_letters, *_LETTERS, *(f"The{c}{end}" for c in _LETTERS for end in ("", ".", "***"))]
        words += [f"Fares{a}{b}" for a in _SIGNS for b in ("", "!", *_SIGNS[::7])]
        return self._encode_parts(pa.array(words)).equals(self._encode(words))

    def _pack(self, ids: Iterable[list[int]]) -> pa.Array:
        packed, ends = array(self.kind.char), array("q", [0])
        for text in ids:
            packed.extend(text)
            ends.append(len(packed) * packed.itemsize)
        return pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(packed)])

    def _encode(self, texts: list[str]) -> pa.Array:
        parts = (texts[i : i + ENCODED_AT_ONCE] for i in range(0, len(texts), ENCODED_AT_ONCE))
        return self._pack(e.ids for p in parts for e in self._tokenizer.encode_batch_fast(p, add_special_tokens=False))

    def _encode_stems(self, stems: pa.Array) -> pa.Array:
        """Ids of stems in lower case, for which the model alone is enough."""
        tokenize, written = self._model.tokenize, self._written
        texts = (s if s.isascii() else s.translate(written) for s in stems.to_pylist())
        return self._pack([t.id for t in tokenize(text)] if text else [] for text in texts)

    def _encode_parts(self, words: pa.Array) -> pa.Array:
        """Ids of words as those of their stems and of the signs after them."""
        stems, ends = pc.ascii_rtrim(words, characters=_SIGNS), pc.utf8_ltrim(words, characters=_LETTERS)
        length = pc.binary_length(stems)
        # Both parts make up the word if nothing else stands between them. Any other word is all end.
        simple = pc.and_(pc.greater(length, 0), pc.equal(pc.add(length, pc.binary_length(ends)), pc.binary_length(words)))
        stems, ends = pc.if_else(simple, pc.utf8_lower(stems), ""), pc.if_else(simple, ends, words)
        end_ids = self._ends.ids(ends, lambda new: self._encode(new.to_pylist()))
        return pc.binary_join_element_wise(self._stems.ids(stems, self._encode_stems), end_ids, _NOTHING)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        return self._encode_parts(words) if self._shares_stems else self._encode(words.to_pylist())

    def encode(self, texts: list[str] | pa.Array) -> list[bytes]:
        """Ids of each text; a null one has none."""
        texts = pc.fill_null(pa.array(texts, pa.string()), "")
        if not self._separate:
            return self._encode(texts.to_pylist()).to_pylist()
        # Texts are split at white space of ASCII alone, which no token spans.
        words = pc.ascii_split_whitespace(texts)
        bounds, words = words.offsets.to_numpy(), words.values
        _, ends, packed = self._words.ids(words, self._encode_words).buffers()
        ends = np.frombuffer(ends, np.int64)[bounds].tolist()
        return [packed[a:b].to_pybytes() for a, b in pairwise(ends)]


def train_dictionary(samples: list[bytes]) -> bytes:
    """A zstandard dictionary for arrays like ``samples``; empty if they are too few to learn from."""
    samples = [s for s in samples if s]
    if len(samples) < 8:
        return b""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def _shared(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


class TokenFile:
    """One file of token ids, for reading single documents by their place in it."""

    def __init__(self, files: fs.FileSystem, path: str, dictionary: bytes):
        self._file = files.open_input_file(path)
        size = self._file.size()
        magic, width, digest = struct.unpack(_HEADER, self._file.read_at(_HEADER_BYTES, 0))
        if magic != _MAGIC or digest != hashlib.sha256(dictionary).digest():
            raise ValueError(f"{path} is no file of token ids or has another dictionary")
        (length,) = struct.unpack("<Q", self._file.read_at(8, size - 8))
        self.index = pa.ipc.open_stream(self._file.read_at(length, size - 8 - length)).read_all()
        self._ends = np.append(self.index["offset"].to_numpy(), size - 8 - length).astype(np.int64)
        self._kind = np.dtype(f"<u{width}")
        self._reader = zstandard.ZstdDecompressor(dict_data=_shared(dictionary))

    def read(self, start: int, stop: int) -> list[np.ndarray]:
        """Ids of the documents at places ``start`` to before ``stop``, fetched in one read."""
        ends = self._ends[start : stop + 1] - self._ends[start]
        data = self._file.read_at(int(ends[-1]), int(self._ends[start]))
        frames = (data[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True))
        return [np.frombuffer(self._reader.decompress(f), self._kind) for f in frames]

    def close(self) -> None:
        self._file.close()


def _sample(documents: DataFrame, short: int) -> list[str]:
    """The texts to learn a dictionary from: some of the ``short`` ones there are, chosen by their hash."""
    texts = documents.select("text", F.xxhash64("text").alias("order"))
    # Tasks send little more than what is wanted.
    one_in = max(1, short // (2 * SAMPLE_TEXTS))
    texts = texts.where(F.length("text").between(1, SAMPLE_CHARS) & (F.pmod("order", F.lit(one_in)) == 0))
    return [r.text for r in texts.orderBy("order", "text").limit(SAMPLE_TEXTS).collect()]


def _joined(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """``batches`` with small ones joined until they take ``size`` bytes, so that each look-up serves many words."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) >= size:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held = []
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def write_token_files(documents: DataFrame, tokenizer_path: str, end_id: int | None = None) -> str:
    """Encode every whole text and write its ids in order of ``doc_id``; returns the new folder.

    No special tokens are added but ``end_id`` after each text, if given. A null text is
    empty. Every row is written: null ids come first, and rows with equal ids follow each
    other in the order of their texts' hashes. Other columns are not read.
    """
    spark = documents.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    encoder = WordEncoder(tokenizer_json)
    end = b"" if end_id is None else np.array([end_id], encoder.kind).tobytes()
    short = F.count_if(F.length("text").between(1, SAMPLE_CHARS))
    text_bytes, short_texts = documents.agg(F.sum(F.octet_length("text").cast("long")), short).first()
    dictionary = train_dictionary([ids + end for ids in encoder.encode(_sample(documents, short_texts))])
    folder = run_folder(spark, "token-ids")
    shared = spark.sparkContext.broadcast((tokenizer_json, dictionary))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, dictionary = shared.value
        encoder = WordEncoder(tokenizer)
        writer = zstandard.ZstdCompressor(dict_data=_shared(dictionary))
        files, path = fs.FileSystem.from_uri(folder)
        name = f"{uuid.uuid4().hex}.ids"
        index: list[pa.RecordBatch] = []
        out, at, total, first = None, _HEADER_BYTES, 0, None
        for batch in _joined(batches, encoder.bytes_at_once):
            for part in text_slices(batch, "text", encoder.bytes_at_once):
                if out is None:
                    files.create_dir(path, recursive=True)
                    out = files.open_output_stream(f"{path}/{name}")
                    out.write(struct.pack(_HEADER, _MAGIC, encoder.kind.itemsize, hashlib.sha256(dictionary).digest()))
                    first = part.select(["doc_id", "order"]).slice(0, 1)
                ids = [text + end for text in encoder.encode(part["text"])]
                # A worker would keep freed memory, also between tasks, which the rest of the executor may need.
                pa.default_memory_pool().release_unused()
                frames = [writer.compress(text) for text in ids]
                offsets = at + np.cumsum([0, *map(len, frames)])
                counts = np.array([len(text) // encoder.kind.itemsize for text in ids])
                columns = [part["doc_id"], pa.array(offsets[:-1]), pa.array(counts, pa.int64())]
                index.append(pa.RecordBatch.from_arrays(columns, names=["doc_id", "offset", "n_tokens"]))
                out.write(b"".join(frames))
                at, total = int(offsets[-1]), total + int(counts.sum())
        if out is None:
            return
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, index[0].schema) as stream:
            for rows in index:
                stream.write_batch(rows)
        footer = sink.getvalue()
        out.write(footer)
        out.write(struct.pack("<Q", footer.size))
        out.close()
        rows = sum(r.num_rows for r in index)
        last = index[-1]["doc_id"].slice(index[-1].num_rows - 1)
        columns = [*first.columns, last, *[pa.array([x]) for x in (name, rows, total)]]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "order", "last_id", "file", "n_documents", "n_tokens"])

    rows = documents.select("doc_id", "text", F.xxhash64("text").alias("order"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    files = max(1, (text_bytes or 0) // FILE_BYTES)
    ordered = rows.repartitionByRange(files, "doc_id", "order").sortWithinPartitions("doc_id", "order")
    written = ordered.mapInArrow(
        write, f"doc_id {id_type}, order long, last_id {id_type}, file string, n_documents long, n_tokens long"
    )
    # One row per file, so the driver can number them: where a file starts is the sum of those before it.
    listed, start = [], 0
    for row in sorted(written.collect(), key=lambda r: (r.doc_id is not None, r.doc_id, r.order)):
        listed.append((row.file, row.doc_id, row.last_id, row.n_documents, start))
        start += row.n_tokens
    columns = f"file string, first_id {id_type}, last_id {id_type}, n_documents long, start long"
    spark.createDataFrame(listed, columns).write.parquet(f"{folder}/files")
    spark.createDataFrame([(bytearray(dictionary), id_type)], "dictionary binary, id_type string").write.parquet(
        f"{folder}/dictionary"
    )
    return folder


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``folder``: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers.
    """
    dictionary, id_type = spark.read.parquet(f"{folder}/dictionary").first()
    shared = spark.sparkContext.broadcast(bytes(dictionary))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = fs.FileSystem.from_uri(folder)
        for row in (row for batch in batches for row in batch.to_pylist()):
            file = TokenFile(files, f"{path}/{row['file']}", shared.value)
            counts = file.index["n_tokens"].to_numpy()
            ends = np.cumsum(counts)
            place = 0
            while place < len(counts):
                before = int(ends[place - 1]) if place else 0
                stop = max(place + 1, int(np.searchsorted(ends, before + BATCH_BYTES // 4, side="right")))
                part = file.index.slice(place, stop - place)
                ids = [text.astype("<u4").tobytes() for text in file.read(place, stop)]
                columns = [
                    part["doc_id"].combine_chunks(),
                    pa.array(row["start"] + ends[place:stop] - counts[place:stop]),
                    pa.array(counts[place:stop]),
                    pa.array(ids, pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids"])
                place = stop
            file.close()

    listed = spark.read.parquet(f"{folder}/files")
    dealt = listed.repartition(max(1, listed.count()), "file")
    return dealt.mapInArrow(read, f"doc_id {id_type}, start long, n_tokens long, ids binary")


def read_document(spark: SparkSession, folder: str, doc_id: object) -> list[int] | None:
    """Token ids of one document, or None; of equal ids the first. Reads an index and one frame."""
    dictionary, _ = spark.read.parquet(f"{folder}/dictionary").first()
    listed = spark.read.parquet(f"{folder}/files").where(F.lit(doc_id).between(F.col("first_id"), F.col("last_id")))
    files, path = fs.FileSystem.from_uri(folder)
    for row in listed.orderBy("start").collect():
        file = TokenFile(files, f"{path}/{row.file}", bytes(dictionary))
        place = pc.index(file.index["doc_id"], doc_id).as_py()
        ids = file.read(place, place + 1)[0].tolist() if place >= 0 else None
        file.close()
        if ids is not None:
            return ids
    return None


def stored_token_ids(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place, length and checksum of every document's token ids, as the written files hold them.

    The tokenizer is the 49,000-word one in ``tokenizer_dir`` (default: ``TOKENIZER_DIR``); id 1
    ends each document.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = write_token_files(spark.read.parquet(f"{tables_dir}/documents.parquet"), path, end_id=1)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
