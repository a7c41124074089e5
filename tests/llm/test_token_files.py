"""Token files against encoding each whole text with the library, read back from what was written."""

import os
import random
import struct
import zlib

import pytest
from tokenizers import Tokenizer

from tripflow.llm import token_files

SCHEMA = "doc_id long, text string, start long, ids string, `order` int"


def _path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _texts():
    """Made-up texts: prose, white space of many kinds, accents apart from their letters, special tokens."""
    rng = random.Random(1)
    parts = ["The", "cab's", "don't", "fare,", "12.50", "é", "É", "İ", "Σας", "é", "́", "<|endoftext|>", "<|ENDOFTEXT|>",
             "x<|startoftext|>y", " ", " ", "\x1c", "\x85", "\t", "\n", "\r\n", "  ", "▁", "語", "🚕", "a̱", "W̊", "'S"]
    texts = ["".join(rng.choice(parts) + rng.choice([" ", "", " ", "\n"]) for _ in range(rng.randint(0, 60))) for _ in range(300)]
    return [*texts, None, "", " ", "z" * 5000, "long words " * 30000]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_files_hold_the_ids_of_whole_texts_in_order(spark, name):
    rows = [(i * 3, t, 5, "x", 1) for i, t in enumerate(_texts())]
    folder = token_files.write_token_files(spark.createDataFrame(rows, SCHEMA).repartition(5), _path(name), end_id=1)
    got = {r.doc_id: r for r in token_files.read_token_files(spark, folder).collect()}
    library, start = Tokenizer.from_file(_path(name)), 0
    assert len(got) == len(rows)
    for doc_id, text, *_ in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert (got[doc_id].start, got[doc_id].n_tokens) == (start, len(ids))
        assert bytes(got[doc_id].ids) == struct.pack(f"<{len(ids)}I", *ids), repr(text)
        start += len(ids)
    assert token_files.read_document(spark, folder, 6) == [*library.encode(rows[2][1], add_special_tokens=False).ids, 1]
    assert token_files.read_document(spark, folder, 7) is None


def test_repeated_rows_missing_ids_and_an_empty_table(spark):
    rows = [(None, "no id", None, None, None), (4, "b", None, None, None), (4, "b", None, None, None), (4, "a", 1, "", 1), (None, None, 1, "", 1)]
    folder = token_files.write_token_files(spark.createDataFrame(rows, SCHEMA).repartition(3), _path("word_bpe_49k.json"))
    got = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: (r.start, r.n_tokens))
    assert [r.doc_id for r in got] == [None, None, 4, 4, 4]
    assert [r.start + r.n_tokens for r in got[:-1]] == [r.start for r in got[1:]]
    empty = token_files.write_token_files(spark.createDataFrame([], SCHEMA), _path("word_bpe_49k.json"))
    assert token_files.read_token_files(spark, empty).collect() == []


def test_dictionary_makes_short_documents_smaller_and_must_match(spark, tmp_path):
    texts = [f"trip {i} from zone {i % 7} to zone {i % 5} paid by card" for i in range(400)]
    frame = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA)
    folder = token_files.write_token_files(frame, _path("word_bpe_49k.json"))
    files = [os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".ids")]
    dictionary = bytes(spark.read.parquet(f"{folder}/dictionary").first().dictionary)
    opened = token_files.TokenFile(token_files.fs.LocalFileSystem(), files[0], dictionary)
    ids = opened.read(0, 50)
    assert opened.index["offset"][50].as_py() < sum(len(zlib.compress(x.tobytes())) for x in ids)
    with pytest.raises(ValueError):
        token_files.TokenFile(token_files.fs.LocalFileSystem(), files[0], b"another")


def test_words_that_differ_in_case_or_closing_signs_are_encoded_once(monkeypatch):
    with open(_path("word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = token_files.WordEncoder(file.read())
    library, seen, encode = Tokenizer.from_file(_path("word_bpe_49k.json")), [], encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda texts: seen.extend(texts) or encode(texts))
    # Made-up words: letters whose case or accents need care, signs that join into one token, special tokens.
    stems = ["école", "École", "ÉCOLE", "fare", "Fare", "FARE", "2×", "a÷", "ß", "µ", "W̊", "ΣΑΣ", "İ", "don't", "<|endoftext|>", "<|ENDOFTEXT"]
    words = [stem + end for stem in stems for end in ("", ".", ",", "***", "!!", "|>", "'s", ".'s", "”,", "\x01")]
    expected = [library.encode(w, add_special_tokens=False).ids for w in words]
    assert encoder.encode(words) == [struct.pack(f"<{len(ids)}H", *ids) for ids in expected]
    assert len([w for w in seen if w in ("fare", "Fare", "FARE.", "Fare***", "école", "École***")]) <= 1


def test_accented_words_need_the_model_alone_and_memory_may_start_afresh(monkeypatch):
    with open(_path("word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = token_files.WordEncoder(file.read())
    library, seen, encode = Tokenizer.from_file(_path("word_bpe_49k.json")), [], encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda texts: seen.extend(texts) or encode(texts))
    monkeypatch.setattr(token_files, "REMEMBERED", 3)
    for text in ["Été à l’école, déjà", "", " \n", "ÉCOLE! Ça où; naïve", "Été où? 12.50 fares", "école"]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert encoder.encode([text, text]) == [struct.pack(f"<{len(ids)}H", *ids)] * 2
    assert {w for w in seen if w.strip(",!;?")} == {"l’école,", "12.50"}
