"""Spelling variants against comparing every pair of words in plain Python."""

import collections
import random

import pytest

from tripflow.llm import spelling


def _one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _by_hand(occurrences, least=7, ratio=10):
    n = {w: c for w, c in collections.Counter(occurrences).items() if w and len(w) >= least and c >= 2}
    near = {w: [v for v in n if _one_apart(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= ratio * n[w] else None
    rows = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n[w], len(near[w]), n.get(form[w])))
    return rows


def _occurrences():
    """Made-up words: random ones, each with misspellings of every kind, and chains of ever rarer forms."""
    rng = random.Random(4)
    words = []
    for _ in range(60):
        word = "".join(rng.choices("abéÿz", k=rng.randint(6, 12)))
        words += [word] * rng.choice([1, 2, 20, 40])
        for _ in range(6):
            at = rng.randrange(len(word) + 1)
            words += [word[:at] + rng.choice(["", "a", "é"]) + word[at + rng.randint(0, 1) :]] * rng.randint(1, 4)
    words += ["chained"] * 2 + ["chainedx"] * 20 + ["chainedxy"] * 200 + ["chainedxyz"] * 2000
    return [*words, None, None, "", "short", "x" * 4000, "x" * 4000, "x" * 4001, "x" * 4001, "tiesaaa", "tiesaaa"]


@pytest.mark.parametrize("slice_", [spelling.SLICE, 3])
def test_matches_comparing_every_pair(spark, monkeypatch, slice_):
    monkeypatch.setattr(spelling, "SLICE", slice_)
    words = _occurrences()
    frame = spark.createDataFrame([(w, 1, "f") for w in words], "word string, n int, form string").repartition(3)
    rows = spelling.group_variants(frame)
    assert rows.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    got, want = [tuple(r) for r in rows.collect()], _by_hand(words)
    assert len(got) == len(want) and set(got) == want
    assert ("chained", "chainedx", "chainedxyz", 2, 1, 20) in want


def test_runs_keep_accents_and_lower_only_plain_letters(spark):
    texts = [(1, "Überfahrt ÉCOLIERS x1234567 Straßenbahn-Haltestelle", 3), (2, None, 1), (3, "", 1), (4, "abcdefg_ABCDEFG", 1)]
    runs = spelling.letter_runs(spark.createDataFrame(texts, "doc_id long, text string, word int"))
    assert [r.word for r in runs.orderBy("doc_id").collect()] == [
        "Überfahrt", "Écoliers", "straßenbahn", "haltestelle", "abcdefg", "abcdefg"
    ]


def test_no_words_and_a_ratio_that_allows_circles(spark):
    none = spark.createDataFrame([], "word string")
    assert spelling.group_variants(none).collect() == []
    with pytest.raises(ValueError):
        spelling.group_variants(none, ratio=1)
