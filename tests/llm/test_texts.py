"""Text operators against brute force, on small rows with nulls, empty texts and repeats."""

import collections
import hashlib
import math
import os
import random
import time

import pytest
import sentencepiece as spm
from sentencepiece import sentencepiece_model_pb2
from pyspark.sql import functions as F

import corpus_pipeline
from tripflow.llm import (
    fingerprints,
    language_model,
    line_quality,
    mixing,
    near_duplicates,
    passages,
    pieces,
    repeated_bytes,
    tokens,
    web_pages,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, `group` int"


def _texts():
    """Invented texts: prose, exact and near copies, a shared passage, odd ones."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(400)]

    def prose(sentences):
        return " ".join(" ".join(rng.choices(words, k=rng.randint(9, 14))).capitalize() + "." for _ in range(sentences))

    shared = prose(8)
    texts = [prose(rng.randint(8, 20)) for _ in range(30)]
    texts += [texts[0], texts[1], texts[2].replace(texts[2].split()[40], "changed", 1)]
    texts += [prose(6) + " " + shared, prose(7) + " " + shared + " " + prose(3)]
    return texts + [None, "", "", "one", "  two  spaces ", "x" * 3000, "a\n\nb\n" * 300, "naïve\tline\r\nend"]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(_texts()))


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "en", f"s{i % 4}" if i % 9 else None, len(t or ""), "k", 1) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def odd(spark):
    """No id, repeated rows and equal ids with different texts."""
    rows = [(None, "no id at all", None, None, None, None, None)] * 2
    rows += [(1, "same id", "en", "a", 7, "k", 1), (1, "same id, other text", "en", "a", 7, "k", 1), (2, None, None, "b", 0, "k", 1)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def model_path():
    return pieces.standard_model()


def test_scores_match_counts_by_hand(documents, texts):
    got = {r.doc_id: r for r in language_model.score_texts(documents, F.col("doc_id") % 5 != 0).collect()}
    tokenised = {i: (t or "").encode().lower().split() + [None] for i, t in texts.items()}
    single, pairs = collections.Counter(), collections.Counter()
    for i, t in tokenised.items():
        if i % 5:
            single.update(t)
            pairs.update(zip([None, *t], t, strict=False))
    total, distinct = sum(single.values()), len(single)
    followers = collections.Counter(h for h, _ in pairs)
    once, twice = (sum(c == n for c in pairs.values()) for n in (1, 2))
    discount = once / (once + 2 * twice)
    for i, t in tokenised.items():
        low = {w: (single[w] + 0.1) / (total + 0.1 * (distinct + 1)) for w in t}
        score = 0.0
        for h, w in zip([None, *t], t, strict=False):
            seen = single[h]
            score += math.log10(
                (max(pairs[h, w] - discount, 0) + discount * followers[h] * low[w]) / seen if seen else low[w]
            )
        assert (got[i].n_tokens, got[i].train_tokens) == (len(t), total)
        assert got[i].base_score == pytest.approx(sum(math.log10(low[w]) for w in t))
        assert got[i].score == pytest.approx(score)


def test_fingerprints_follow_the_next_document(documents, texts):
    rows = fingerprints.compare_with_edits(documents).collect()
    got = {r.doc_id: r for r in rows}
    assert len(rows) == len(texts)
    for i, text in texts.items():
        text, following = text or "", texts[(i + 1) % len(texts)] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (got[i].near_edited == 1) or edited != text
    assert got[0].fingerprint == got[30].fingerprint
    assert got[0].near_edited > got[0].near_next


def test_token_counts_and_ids_equal_the_library(documents, texts, model_path):
    model = spm.SentencePieceProcessor(model_file=model_path)
    counts = {r.doc_id: r for r in tokens.count_tokens(documents, model_path, limit=100).collect()}
    encoded = pieces.encode_texts(documents, model_path)
    ids = {r.doc_id: r for r in encoded.collect()}
    back = {r.doc_id: r.text for r in pieces.decode_texts(encoded, model_path).collect()}
    for i, text in texts.items():
        expected = model.encode(text or "")
        assert (counts[i].n_tokens, counts[i].over_limit) == (len(expected), len(expected) > 100)
        assert ids[i].token_ids == expected and ids[i].verified and ids[i].restored
        assert back[i] == (text or "")


def _random_texts(count):
    """Made-up texts full of spaces, the sign that stands for a space in the model, and control characters."""
    rng = random.Random(11)
    parts = ["▁", "▁▁", " ", "  ", "\n", "\t", "\x00", "\x1f", "\x85", "a", "the", "cab", "é", "語", "ab cd", "▁the"]
    return ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(count)]


def test_signs_for_spaces_count_as_the_library_counts_them(spark, model_path):
    model, texts = spm.SentencePieceProcessor(model_file=model_path), _random_texts(4000)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    counts = {r.doc_id: r.n_tokens for r in tokens.count_tokens(rows, model_path).collect()}
    encoded = {r.doc_id: r for r in pieces.encode_texts(rows, model_path).collect()}
    for i, expected in enumerate(model.encode(texts)):
        assert (counts[i], encoded[i].token_ids) == (len(expected), expected), repr(texts[i])
        assert encoded[i].verified and encoded[i].restored == (model.decode(expected) == texts[i]), repr(texts[i])


def test_a_unigram_model_written_by_hand(spark, tmp_path):
    proto = sentencepiece_model_pb2.ModelProto()
    scored = {"▁": -2, "▁the": -3, "▁cab": -4, "the": -5, "ca": -5, "b": -6, "a": -6, "c": -6, "t": -7, "h": -7, "e": -7, "he": -6.5}
    for piece, score, kind in [("<unk>", 0, 2), ("<s>", 0, 3), ("</s>", 0, 3), *((p, s, 1) for p, s in scored.items())]:
        proto.pieces.add(piece=piece, score=score, type=kind)
    proto.trainer_spec.model_type, proto.trainer_spec.unk_id = 1, 0
    proto.normalizer_spec.add_dummy_prefix = proto.normalizer_spec.escape_whitespaces = True
    proto.normalizer_spec.remove_extra_whitespaces = False
    path = tmp_path / "unigram.model"
    path.write_bytes(proto.SerializeToString())
    model = spm.SentencePieceProcessor(model_file=str(path))
    texts = ["the cab", "cabthe  theca", "", "ab", "the hatch ", " cache"]
    got = pieces.encode_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), str(path))
    assert {r.doc_id: (r.token_ids, r.verified, r.restored) for r in got.collect()} == {
        i: (model.encode(t), True, True) for i, t in enumerate(texts)
    }


def test_a_shared_passage_stays_with_its_first_document(documents, texts):
    got = {r.doc_id: r for r in passages.remove_repeated_passages(documents).collect()}
    assert got[30].text == "" and got[0].text == texts[0]
    assert got[33].text == texts[33]
    assert len(got[34].text) < 0.7 * len(texts[34])
    cut = got[34].removed
    assert all(texts[34][s.start : s.end].strip() for s in cut) and cut
    assert got[35].text is None and got[5].removed == []


def test_a_passage_within_a_line_goes_from_first_to_last_word(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefgh", k=9))
    passage = " ".join(word() + "." * (k % 13 == 12) for k in range(60))
    around = [[" ".join(word() for _ in range(5)) for _ in range(2)] for _ in range(4)]
    rows = [(i, f"{a} {passage} {b}") for i, (a, b) in enumerate(around)] + [(8, "again " * 100), (9, f"{passage} so {passage}")]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {r.doc_id: r for r in passages.remove_repeated_passages(table).collect()}
    assert got[0].text == rows[0][1]
    assert [got[i].text for i in (1, 2, 3)] == [" ".join(around[i]) for i in (1, 2, 3)]
    assert [rows[1][1][s.start : s.end] for s in got[1].removed] == [passage]
    assert got[8].text.split() == ["again"] * passages.RUN_WORDS and got[9].text == "so"


def test_a_passage_of_short_lines_goes(spark):
    rng = random.Random(9)
    lines = "\n".join(" ".join("".join(rng.choices("abcdefgh", k=7)) for _ in range(6)) for _ in range(10))
    rows = [(1, lines), (2, lines), (3, f"Before\n{lines}\nAfter")]
    got = passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == {1: lines, 2: "", 3: "Before\nAfter"}


def test_quality_measures_match_counts_by_hand(documents, texts):
    for r in line_quality.judge(documents).collect():
        words = (texts[r.doc_id] or "").encode().split()
        windows = collections.Counter(zip(words, words[1:], words[2:], strict=False))
        covered = {
            k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)
        }
        assert (r.n_words, r.n_repeat_words) == (len(words), len(covered))
        assert r.base_failed == (len(words) < 50 or 2 * len(covered) > len(words))
        assert r.kept == (not r.base_failed)


def test_boilerplate_lines_go_but_copies_stay(spark):
    rng = random.Random(3)
    body = [" ".join(str(rng.random()) for _ in range(60)) for _ in range(40)]
    line = "All rights are reserved by this invented site"
    rows = [(i, f"{line}\n{b}", "h") for i, b in enumerate(body)] + [(100 + i, f"{body[0]}\nmore", "g") for i in range(40)]
    got = {r.doc_id: r.text for r in line_quality.keep_good_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got[7] == body[7]
    assert len(got) == 80 and got[105] == f"{body[0]}\nmore"


def test_boilerplate_is_found_in_heavy_templates_and_beside_near_copies(spark):
    rng = random.Random(4)
    prose = lambda count: " ".join("".join(rng.choices("abcdefgh", k=7)) for _ in range(count))
    rows, templates = [], {}
    for host in map(str, range(12)):
        templates[host] = [prose(40) for _ in range(4)]
        rows += [("\n".join([*templates[host], prose(40)]), host) for _ in range(60)]
    page, line = [prose(20) for _ in range(15)], prose(10)

    def near_copy():
        words = [x.split() for x in page]
        words[rng.randrange(15)][rng.randrange(20)] = prose(1)
        return "\n".join([line, *map(" ".join, words)])

    rows += [(near_copy(), "copies") for _ in range(400)] + [(near_copy(), "both") for _ in range(150)]
    rows += [(f"{line}\n{prose(60)}", "both") for _ in range(100)]
    table = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, source string")
    verdicts = line_quality.judge(table).groupBy("host").agg(
        F.count_if("kept").alias("kept"), F.min(F.size("boilerplate")).alias("least"), F.max(F.size("boilerplate")).alias("most")
    )
    got = {r.host: (r.kept, r.least, r.most) for r in verdicts.collect()}
    assert got == {host: (0, 4, 4) for host in templates} | {"copies": (400, 0, 0), "both": (250, 1, 1)}


def test_near_copies_share_a_group(documents):
    got = {r.doc_id: r["group"] for r in near_duplicates.near_duplicate_groups(documents).collect()}
    assert (got[30], got[31], got[32], got[37]) == (0, 1, 2, 35)
    assert all(got[i] == i for i in range(30))


def test_repeated_byte_strings_match_brute_force(documents, texts):
    size = repeated_bytes.LENGTH
    data = {i: (t or "").encode() for i, t in texts.items()}
    counts = collections.Counter(d[k : k + size] for d in data.values() for k in range(len(d) - size + 1))
    for r in repeated_bytes.remove_repeated_bytes(documents).collect():
        own, gone = data[r.doc_id], set()
        for k in range(len(own) - size + 1):
            if counts[own[k : k + size]] > 1:
                gone.update(range(k, k + size))
        assert bytes(r.kept) == bytes(b for k, b in enumerate(own) if k not in gone)


def test_removed_spans_tell_where_documents_were_cut(spark, documents, texts, tmp_path):
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    rows = repeated_bytes.document_repeats(spark, str(tmp_path)).collect()
    assert sum(r.n_removed > 0 for r in rows) >= 6
    for r in rows:
        data, kept, end = (texts[r.doc_id] or "").encode(), b"", 0
        for span in r.removed:
            kept, end = kept + data[end : span.start], span.end
        kept += data[end:]
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(data), len(data) - len(kept), len(r.removed))
        assert r.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_main_text_leaves_out_what_surrounds_the_article(spark):
    page = (
        "<html><head><title>No</title><script>var a='</p>'</script></head><body><header>Top</header>"
        "<nav><a href=x>Menu</a></nav><div class='main'><h1>Head</h1><p>Text {0} &amp; <b>mo</b>re<br>end</p></div>"
        "<div class='comments'>Reply {0}</div><p>Same everywhere</p><footer>Foot</footer></body>"
    )
    rows = [(i, f"https://Host.example/{i}", page.format(i)) for i in range(8)] + [(8, None, None), (9, "", "plain <b>text")]
    got = {r.page_id: r.text for r in web_pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "Head Text 3 & more end"
    assert (got[8], got[9]) == ("", "plain text")


def test_the_template_also_acts_inside_articles_and_without_names(spark):
    inner = "<p>Text {0}</p><section>Read more of our stories</section><figure>Picture {0}</figure>"
    rows = [(i, f"https://a.example/{i}", f"<body><article>{inner.format(i)}</article></body>") for i in range(8)]
    rows += [(10 + i, f"https://b.example/{i}", f"<body>{inner.format(i)}</body>") for i in range(8)]
    rows += [(20 + i, f"https://c.example/{i}", f"<body><article>{inner.format(0)}</article></body>") for i in range(8)]
    got = {r.page_id: r.text for r in web_pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == got[13] == "Text 3 Picture 3"
    assert got[23] == "Text 0 Read more of our stories Picture 0"


def test_mixture_meets_its_targets(documents, texts):
    rows = mixing.plan_mixture(documents, block_words=500).collect()
    again = mixing.plan_mixture(documents, block_words=500).collect()
    taken, target = collections.Counter(), {}
    for r in rows:
        assert r.mixing["size"] == len((texts[r.doc_id] or "").encode().split())
        assert len(r.mixing.shards) <= 2
        taken[r.source] += r.mixing["size"] * len(r.mixing.shards)
        target[r.source] = r.mixing.target
    assert {r.doc_id: r.mixing for r in rows} == {r.doc_id: r.mixing for r in again}
    assert all(abs(taken[s] - t) <= 310 for s, t in target.items())
    assert mixing.capped_targets([100, 10], [1, 1], 165, 2.0) == [145.0, 20.0]


@pytest.mark.parametrize("empty", [True, False])
def test_odd_and_empty_tables(odd, model_path, empty):
    rows = odd.limit(0) if empty else odd
    count = 0 if empty else 5
    assert language_model.score_texts(rows, F.lit(True)).count() == count
    assert fingerprints.compare_with_edits(rows).count() == count
    assert tokens.count_tokens(rows, model_path).count() == count
    assert passages.remove_repeated_passages(rows).count() == count
    assert line_quality.judge(rows).count() == count
    assert line_quality.keep_good_documents(rows).count() == 0
    assert near_duplicates.near_duplicate_groups(rows).count() == count
    assert repeated_bytes.remove_repeated_bytes(rows).count() == count
    assert mixing.plan_mixture(rows).count() == count
    assert pieces.encode_texts(rows, model_path).count() == count


def test_pipeline_keeps_the_columns_until_the_last_stage(spark, tiny):
    docs = spark.read.parquet(os.path.join(tiny, "documents.parquet"))
    result = corpus_pipeline.run(spark, tiny)
    assert [c for c in docs.columns if c != "text"] + ["token_ids", "verified", "restored"] == result.columns
    assert result.where("verified").count() == result.count() > 0


def test_groups_match_all_pairs_near_the_threshold(spark, monkeypatch):
    """Versions of one text, many just below the similarity sought, compared in blocks of a few texts."""
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 7)
    rng = random.Random(5)
    base = [f"w{n}" for n in range(150)]
    texts = []
    for _ in range(60):
        words = list(base)
        for at in rng.sample(range(150), rng.choice([1, 3, 4, 6])):
            words[at] = f"x{rng.randrange(10**6)}"
        texts.append(" ".join(words))
    sets = [{tuple(t.split()[i : i + 5]) for i in range(146)} for t in texts]
    group = list(range(60))
    for a in range(60):
        for b in range(a):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r["group"] for r in near_duplicates.near_duplicate_groups(rows).collect()}
    assert got == dict(enumerate(group))
    assert 1 < len(set(group)) < 60


@pytest.mark.parametrize("unit", ["<a ", "<a", '<a b="', "<p '", "<!x ", "<script ", "<div>x", "</div ", "<div>x</p></section>"])
def test_broken_markup_takes_no_longer_than_its_length(unit):
    # Made-up pages of 1 MB; time that grows with the square of the length would be hours.
    page = "<article>Kept text.</article>" + unit * (1_000_000 // len(unit))
    started = time.monotonic()
    assert web_pages.main_text(web_pages.text_blocks(page), frozenset()) == "Kept text."
    assert time.monotonic() - started < 30


def test_mixture_keeps_the_columns_of_its_documents(documents):
    named = documents.withColumn("copy", F.col("doc_id") + 1)
    mixed, planned = mixing.mix(named, block_words=500), mixing.plan_mixture(named, block_words=500)
    assert mixed.columns == [*named.columns, "shard"]
    want = collections.Counter((r.doc_id, r["copy"], s) for r in planned.collect() for s in r.mixing.shards)
    assert collections.Counter((r.doc_id, r["copy"], r.shard) for r in mixed.collect()) == want


def test_texts_on_the_same_pages_as_their_container_are_template(spark):
    # No tag or class name tells the parts apart. Half the pages of the host carry the same paragraph.
    shared = "<p>A passage that half of the pages quote.</p>"
    page = "<body><div><p>Our stories</p><p>Text {0}</p>{1}<p>Print this page</p><p>Print this page</p></div></body>"
    rows = [(i, f"https://a.example/{i}", page.format(i, shared if i % 2 else "")) for i in range(12)]
    # A notice in a box of its own, on half the pages, is part of the frame.
    boxed = "<section><p>Offer of the day</p></section>"
    rows += [(20 + i, f"https://b.example/{i}", page.format(i, boxed if i % 2 else "")) for i in range(12)]
    # The same page five times, as delivered.
    rows += [(40, "https://c.example/", page.format(0, ""))] * 5
    got = {r.page_id: r.text for r in web_pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert (got[2], got[3]) == ("Text 2", "Text 3 A passage that half of the pages quote.")
    assert (got[22], got[23]) == ("Text 2", "Text 3")
    assert "Text 0" in got[40]
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert web_pages.extract_main_text(none).count() == 0
