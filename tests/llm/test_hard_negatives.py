"""Hard negatives against scoring every pair in plain Python."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tripflow.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string, score double"


def _by_hand(rows, is_anchor):
    clean = {}
    for vec_id, vector, label, *_ in rows:
        if None in (vec_id, vector, label) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        row = (label, [math.floor(256 * x) for x in vector])
        clean[vec_id] = min(clean.get(vec_id, row), row)
    found = set()
    for a, (label, vector) in clean.items():
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, (other, v) in clean.items() if i != a)
        for s, p, _ in [x for x in scored if x[2] == label][:5]:
            window = [x for x in scored if x[2] != label and 80 * -s <= 100 * -x[0] <= 100 * -s][:5]
            found |= {(a, p, rank, n, -s, -t) for rank, (t, n, _) in enumerate(window, 1)}
    return found


def _rows(seed, size, numbers):
    rng = random.Random(seed)
    rows = [(i, [rng.choice(numbers) for _ in range(5)], rng.randint(0, 3), "x", 0.5) for i in range(size)]
    rows += [(size + i, rows[3][1], i % 2, None, None) for i in range(40)]
    odd = [None, [], [0.5, None], [math.nan], [math.inf, 1.0], [0.5] * 3, [0.0] * 5]
    rows += [(1000 + 10 * i, v, 1, None, None) for i, v in enumerate(odd)]
    return rows + [(None, [0.5] * 5, 1, None, None), (7, [0.5] * 5, None, None, None), rows[0], (10, [0.25] * 5, 0, "y", 1.0)]


@pytest.mark.parametrize("numbers", [[-0.5, 0.25, 0.5, 1.0], [i / 64 for i in range(-64, 64)], [-4e5, 1.5e5, 3e5]])
def test_matches_scoring_every_pair(spark, numbers):
    rows = _rows(3, 200, [float(x) for x in numbers])
    got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    got = [tuple(r) for r in got.collect()]
    want = _by_hand(rows, lambda i: i % 10 == 0)
    assert len(want) > 50
    assert len(got) == len(want) and set(got) == want


def test_empty_table_and_lone_labels(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(none, F.col("vec_id") >= 0).collect() == []
    alone = spark.createDataFrame([(i, [1.0, 1.0], i, None, None) for i in range(4)], SCHEMA)
    assert mine_hard_negatives(alone, F.col("vec_id") >= 0).collect() == []
