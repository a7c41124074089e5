"""Encode and decode texts with a SentencePiece model through the tokenizers library.

The model file is read as a protobuf, and its normaliser, space marker, pieces,
scores and byte fallback are rebuilt as a tokenizer. Pre-tokens a task has not
met yet are encoded together by both libraries and decoded again; the task
remembers the token ids, whether the two agree and whether the text came back.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece as spm
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Regex, Tokenizer, decoders, models, normalizers

from tripflow.llm.tokens import ENCODED_AT_ONCE, LONGEST, REMEMBERED, SPACE, pre_tokens
from tripflow.llm.words import text_slices

_UNIGRAM, _BPE = 1, 2
_CONTROL = 3


def _merges(pieces: list[tuple[str, float]], ids: dict[str, int]) -> list[tuple[str, str]]:
    """All pairs of pieces that join to a piece, best score first."""
    pairs = []
    for piece, score in pieces:
        for cut in range(1, len(piece)):
            left, right = piece[:cut], piece[cut:]
            if left in ids and right in ids:
                pairs.append((-score, ids[left], ids[right], left, right))
    return [(left, right) for *_, left, right in sorted(pairs)]


def rebuild_tokenizer(model: bytes) -> tuple[Tokenizer, bool]:
    """A tokenizer that works like the SentencePiece ``model``, and whether it may encode pre-tokens one by one.

    Unigram models keep their scores; in byte-pair models the scores rank the merges.
    """
    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    trained, rules = proto.trainer_spec, proto.normalizer_spec
    pieces = [(p.piece, p.score) for p in proto.pieces]
    ids = {piece: i for i, (piece, _) in enumerate(pieces)}
    if trained.model_type == _UNIGRAM:
        core = models.Unigram(pieces, unk_id=trained.unk_id, byte_fallback=trained.byte_fallback)
    elif trained.model_type == _BPE:
        plain = [(p.piece, p.score) for p in proto.pieces if p.type not in (2, _CONTROL, 6)]
        core = models.BPE(
            vocab=ids,
            merges=_merges(plain, ids),
            unk_token=pieces[trained.unk_id][0],
            fuse_unk=True,
            byte_fallback=trained.byte_fallback,
        )
    else:
        raise ValueError(f"models of type {trained.model_type} are not supported")
    tokenizer = Tokenizer(core)
    steps: list = [normalizers.Precompiled(rules.precompiled_charsmap)] if rules.precompiled_charsmap else []
    if rules.remove_extra_whitespaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    if rules.add_dummy_prefix:
        steps.append(normalizers.Prepend(" "))
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE)])
    marker = [decoders.Strip(" ", 1, 0)] if rules.add_dummy_prefix else []
    tokenizer.decoder = decoders.Sequence(
        [decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse(), *marker]
    )
    separate = (
        rules.add_dummy_prefix
        and not rules.remove_extra_whitespaces
        and not rules.precompiled_charsmap
        and not any(SPACE in piece.lstrip(SPACE) for piece in ids)
    )
    return tokenizer, separate


class Encoded(NamedTuple):
    """Token ids as little-endian 32-bit integers, whether SentencePiece gives the same, and whether they decode to the text."""

    ids: bytes
    verified: bool
    restored: bool


class Encoder:
    """Encodes texts with the rebuilt tokenizer and checks the result both ways."""

    def __init__(self, model: bytes, threads: int = 1):
        os.environ.setdefault("RAYON_NUM_THREADS", str(threads))
        self._tokenizer, self._separate = rebuild_tokenizer(model)
        self._checker = spm.SentencePieceProcessor(model_proto=model)
        self._pieces = [self._checker.id_to_piece(i) for i in range(self._checker.vocab_size())]
        self._marked = SPACE if sentencepiece_model_pb2.ModelProto.FromString(model).normalizer_spec.add_dummy_prefix else ""
        self._known: dict[str, bytes] = {}
        self._wrong: set[str] = set()
        self._lossy: set[str] = set()

    def _encode(self, texts: list[str]) -> Iterator[Encoded]:
        for start in range(0, len(texts), ENCODED_AT_ONCE):
            part = texts[start : start + ENCODED_AT_ONCE]
            encoded = [e.ids for e in self._tokenizer.encode_batch_fast(part, add_special_tokens=False)]
            expected = self._checker.encode(part, num_threads=1)
            for text, ids, same in zip(part, encoded, expected, strict=True):
                yield Encoded(np.array(ids, dtype="<i4").tobytes(), ids == same, self._restores(ids, text))

    def _restores(self, ids: list[int], text: str) -> bool:
        # Most tokens are plain pieces of the text; only others need the full decoder.
        if "".join([self._pieces[i] for i in ids]) == self._marked + text.replace(" ", SPACE):
            return True
        return self._tokenizer.decode(ids, skip_special_tokens=False) == text

    def encode(self, texts: list[str]) -> list[Encoded]:
        if not self._separate:
            return list(self._encode(texts))
        parts = [pre_tokens(text) for text in texts]
        known, wrong, lossy = self._known, self._wrong, self._lossy
        if len(known) > REMEMBERED:
            known.clear()
            wrong.clear()
            lossy.clear()
        new = list({p for text in parts for p in text if p not in known})
        # The tokenizer itself puts a space before what it encodes.
        for pre_token, result in zip(new, self._encode([p[1:] for p in new]), strict=True):
            known[pre_token] = result.ids
            if not result.verified:
                wrong.add(pre_token)
            if not result.restored:
                lossy.add(pre_token)
        results = [
            Encoded(
                b"".join(map(known.__getitem__, part)),
                not wrong or wrong.isdisjoint(part),
                SPACE not in text and (not lossy or lossy.isdisjoint(part)),
            )
            for text, part in zip(texts, parts, strict=True)
        ]
        for pre_token in new:
            if len(pre_token) > LONGEST:
                del known[pre_token]
        return results


def encode_texts(documents: DataFrame, model_path: str) -> DataFrame:
    """``documents`` with ``token_ids`` in place of ``text``, ``verified`` and ``restored``.

    ``verified`` tells whether the SentencePiece library gives the same ids, ``restored``
    whether they decode to exactly the text. No begin or end tokens are added. A null text has
    no ids, like an empty one. Columns with these three names are replaced.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    others = [c for c in documents.columns if c not in ("text", "token_ids", "verified", "restored")]
    rows = documents.select(*[f"`{c}`" for c in others], "text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(model)
        for batch in batches:
            for part in text_slices(batch, "text"):
                results = encoder.encode([t or "" for t in part.column("text").to_pylist()])
                offsets = np.concatenate([[0], np.cumsum([len(r.ids) // 4 for r in results])])
                values = pa.array(np.frombuffer(b"".join(r.ids for r in results), dtype="<i4"))
                yield pa.RecordBatch.from_arrays(
                    [
                        *part.columns[:-1],
                        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values),
                        pa.array([r.verified for r in results], pa.bool_()),
                        pa.array([r.restored for r in results], pa.bool_()),
                    ],
                    names=[*others, "token_ids", "verified", "restored"],
                )

    schema = rows.drop("text").schema.add("token_ids", ArrayType(IntegerType()))
    schema = schema.add("verified", "boolean").add("restored", "boolean")
    return rows.mapInArrow(encode, schema)


def decode_texts(encoded: DataFrame, model_path: str) -> DataFrame:
    """``encoded`` with ``text`` in place of ``token_ids``; null ids give an empty text."""
    with open(model_path, "rb") as file:
        model = file.read()
    others = [c for c in encoded.columns if c not in ("text", "token_ids")]
    rows = encoded.select(*[f"`{c}`" for c in others], "token_ids")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, _ = rebuild_tokenizer(model)
        for batch in batches:
            texts = tokenizer.decode_batch([ids or [] for ids in batch.column("token_ids").to_pylist()])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], names=[*others, "text"])

    return rows.mapInArrow(decode, rows.drop("token_ids").schema.add("text", "string"))


def standard_model(tokenizer_dir: str | None = None) -> str:
    """Path of the 32,000-piece model in ``tokenizer_dir`` (default: the folder ``TOKENIZER_DIR`` names)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of all documents."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return encode_texts(documents, standard_model())
