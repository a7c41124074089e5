"""Count the tokens of whole texts with a SentencePiece model, without encoding whole texts.

No piece of such a model holds a space after another character, so a text's
tokens are those of its pre-tokens: runs of spaces with the characters up to the
next space. Most pre-tokens of a collection are a few frequent ones. Their token
counts go to every task in one compact table; a task encodes the others once and
remembers them. Pre-tokens are never shuffled: only bounded frequency sketches
are merged to find the frequent ones.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece as spm
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Entries of the broadcast table, and the longest pre-token (in characters) it or
# a task's memory holds: 20,000 * 24 characters stay below 2 MB.
FREQUENT = 20_000
LONGEST = 24
# Pre-tokens a task remembers before it starts afresh, and those encoded at once.
REMEMBERED = 400_000
ENCODED_AT_ONCE = 4_096

# Spaces at the end of a text go with the pre-token before them.
_PRE_TOKEN = re.compile(r" +[^ ]*(?: +\Z)?")
SPACE = "▁"


def pre_tokens(text: str) -> list[str]:
    """The pre-tokens of ``text``, each with its leading spaces; the first gets one more, as the model adds it.

    The model's own sign for a space counts as one.
    """
    if not text:
        return []
    if SPACE in text:
        text = text.replace(SPACE, " ")
    if "  " in text or text[0] == " " or text[-1] == " ":
        return _PRE_TOKEN.findall(" " + text)
    return [" " + word for word in text.split(" ")]


def load_model(path: str) -> bytes:
    """The model file's bytes, checked to have no piece that spans a space."""
    with open(path, "rb") as file:
        data = file.read()
    model = spm.SentencePieceProcessor(model_proto=data)
    if any(SPACE in model.id_to_piece(i).lstrip(SPACE) for i in range(model.vocab_size())):
        raise ValueError(f"{path} has pieces that span spaces, so pre-tokens can't be counted one by one")
    return data


class PreTokenLengths(dict):
    """Token count of each pre-token, written with its leading space; encodes those not yet known."""

    def __init__(self, model: bytes, frequent: dict[str, int]):
        super().__init__(frequent)
        self._model = spm.SentencePieceProcessor(model_proto=model)
        self._frequent = frequent

    def __missing__(self, pre_token: str) -> int:
        # The model itself puts a space before the text.
        length = len(self._model.encode(pre_token[1:]))
        if len(pre_token) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.clear()
                self.update(self._frequent)
            self[pre_token] = length
        return length

    def count(self, text: str) -> int:
        return sum(map(self.__getitem__, pre_tokens(text)))


def frequent_pre_tokens(documents: DataFrame, k: int = FREQUENT) -> list[str]:
    """About the ``k`` most frequent pre-tokens of all texts, from sketches merged in two steps.

    Which ones are found changes only the speed of counting, never a count.
    """
    words = documents.select(F.explode(F.split("text", " ")).alias("word")).where(
        F.length("word").between(1, LONGEST - 1)
    )
    sketches = words.groupBy(F.pmod(F.spark_partition_id(), F.lit(64)).alias("part")).agg(
        F.expr(f"approx_top_k_accumulate(word, {2 * k})").alias("sketch")
    )
    # Grouping by a constant leaves out tasks without sketches, which can't be combined.
    combined = sketches.groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_combine(sketch, {2 * k})").alias("sketch"))
    row = combined.select(F.expr(f"approx_top_k_estimate(sketch, {k})").alias("top")).first()
    return [item.item for item in row.top or []] if row else []


def count_tokens(documents: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Tokens of every text: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit``).

    Counts are those of the SentencePiece library without begin or end tokens. A null text
    counts as empty, with no tokens. Rows, repeated ones included, keep one result each;
    other columns are not read.
    """
    spark = documents.sparkSession
    model = load_model(model_path)
    processor = spm.SentencePieceProcessor(model_proto=model)
    words = frequent_pre_tokens(documents)
    table = {" " + w: len(ids) for w, ids in zip(words, processor.encode(words), strict=True)} if words else {}
    shared = spark.sparkContext.broadcast((model, table))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = PreTokenLengths(*shared.value)
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "")
            n_tokens = pa.array((lengths.count(t.as_py()) for t in texts), pa.int64(), size=len(texts))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pc.binary_length(texts).cast(pa.int64()),
                    n_tokens,
                    pc.greater(n_tokens, limit),
                ],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    return documents.select("doc_id", "text").mapInArrow(
        count, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long, over_limit boolean"
    )


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents with the 32,000-piece model in ``tokenizer_dir`` (default: ``TOKENIZER_DIR``)."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(
        spark.read.parquet(f"{tables_dir}/documents.parquet"), os.path.join(folder, "piece_bpe_32k.model")
    )
