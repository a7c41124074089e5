"""Quality rules: per-text limits, and lines that too many documents of one host share.

Everything runs as built-in functions. A text is measured once; what later steps
need of it, a few numbers and the hashes of its lines, is stored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.llm.storage import stored

_SPACE = r"[\x20\x09-\x0D]+"
_SYMBOLS = r"[^#*$%&|<>]+"

# Fewest words of a good text, and the share of its words that may stand in
# repeated three-word windows.
LEAST_WORDS = 50
MOST_REPEATED = 0.5
# Up to this many different repeated windows are looked up in a list.
FEW_REPEATS = 24
# A line is boilerplate if more documents of its host than this have it, where
# copies and near copies count as one document together.
MOST_DOCUMENTS = 20
# So many of a text's three-word windows, those with the lowest hashes, stand for it. A text
# is a near copy of others if they have all but this share of its windows.
SAMPLE = 128
LEAST_OWN = 1 / 7
# A document is depleted if boilerplate makes up more than this share of its words.
MOST_LOST = 0.5


def _words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    return F.when(trimmed != "", F.split(trimmed, _SPACE)).otherwise(F.array().cast("array<string>"))


def _line_key(line: Column) -> Column:
    """A line's hash without regard to case and outer white space."""
    return F.xxhash64(F.lower(F.btrim(line, F.lit(" \t\x0b\f\r"))))


def _equal_neighbours(array: str, equal: Callable, result: Callable) -> Column:
    """``result`` for each two neighbours in ``array`` that are ``equal``."""
    count = F.size(array) - 1
    pairs = F.zip_with(F.slice(array, 1, count), F.slice(array, 2, count), lambda a, b: F.when(equal(a, b), result(a, b)))
    return F.array_compact(pairs)


def _repeated_words(positions: Column) -> Column:
    """Words covered by three-word windows that start at the sorted ``positions``."""
    steps = F.zip_with(
        F.slice(positions, 1, F.size(positions) - 1),
        F.slice(positions, 2, F.size(positions) - 1),
        lambda a, b: F.least(b - a, F.lit(3)),
    )
    return F.when(F.size(positions) > 0, 3 + F.aggregate(steps, F.lit(0), lambda total, x: total + x)).otherwise(0)


def measure(documents: DataFrame, host: str = "source") -> DataFrame:
    """The measures of every text, with the hashes of its lines; see ``judge``.

    Each later column builds on a named earlier one, so Spark computes arrays once.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents.select("doc_id", F.col(host).alias("host"), text.alias("text"))
    rows = rows.select(
        "*",
        F.xxhash64("text").alias("text_key"),
        _words(F.col("text")).alias("words"),
        F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.length(F.regexp_replace("text", _SYMBOLS, "")).cast("long").alias("n_symbols"),
    )
    rows = rows.select(
        "doc_id",
        "host",
        "text_key",
        "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform(
            "lines", lambda x: F.struct(_line_key(x).alias("line"), F.size(F.split(x, " ")).alias("words"))
        ).alias("lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("words"),
    )
    count = F.greatest(F.size("words") - 2, F.lit(0))
    pairs = F.zip_with(F.slice("words", 1, count), F.slice("words", 2, count), lambda a, b: F.xxhash64(a, b))
    windows = F.zip_with(pairs, F.slice("words", 3, count), lambda ab, c: F.xxhash64(ab, c))
    rows = rows.withColumn("windows", windows)
    rows = rows.withColumn("any_repeat", F.size(F.array_distinct("windows")) < F.size("windows"))
    rows = rows.withColumn("ranked", F.when(F.col("any_repeat"), F.sort_array("windows")))
    rows = rows.withColumn("twice", F.array_distinct(_equal_neighbours("ranked", lambda a, b: a == b, lambda a, b: a)))
    # A few repeated windows are looked up one by one; many are found by sorting windows with their places.
    looked_up = F.transform("windows", lambda w, i: F.when(F.array_contains(F.col("twice"), w), i))
    placed = F.sort_array(F.transform("windows", lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
    rows = rows.withColumn("placed", F.when(F.size("twice") > FEW_REPEATS, placed))
    sorted_out = F.array_distinct(
        F.flatten(_equal_neighbours("placed", lambda a, b: a.w == b.w, lambda a, b: F.array(a.i, b.i)))
    )
    repeats = F.when(F.size("twice") > FEW_REPEATS, F.sort_array(sorted_out)).otherwise(F.array_compact(looked_up))
    rows = rows.withColumn("repeats", F.when(F.col("any_repeat"), repeats))
    return rows.select(
        "doc_id",
        "host",
        "text_key",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        F.when(F.col("any_repeat"), _repeated_words(F.col("repeats"))).otherwise(0).cast("long").alias("n_repeat_words"),
        F.transform(F.slice(F.sort_array(F.array_distinct("windows")), 1, SAMPLE), lambda w: F.hash(w)).alias("sample"),
        "lines",
    )


def shared_lines(measured: DataFrame, most_documents: int = MOST_DOCUMENTS) -> DataFrame:
    """Lines (``host``, ``line``) that more than ``most_documents`` different documents of a host have.

    A text counts as one part in as many as there are near copies of it, itself included. Their
    number is how many texts have its rarer windows, past the few that an edit may have changed.
    """
    # Hashes with the host in them also match where the host is null.
    texts = measured.withColumn("text_id", F.xxhash64("host", "text_key"))
    lines = texts.select("host", "text_id", F.explode(F.array_distinct("lines.line")).alias("line"))
    lines = lines.withColumn("line_id", F.xxhash64("host", "line"))
    often = lines.groupBy("line_id").agg(F.count(F.lit(1)).alias("documents")).where(F.col("documents") > most_documents)
    hits = stored(lines.join(often, "line_id", "left_semi").distinct(), "shared-lines")
    sampled = texts.join(hits.select("text_id").distinct(), "text_id", "left_semi").dropDuplicates(["text_id"])
    windows = sampled.select("text_id", "host", F.explode("sample").alias("window"))
    windows = windows.select("text_id", F.xxhash64("host", "window").alias("window_id"))
    # A text has few windows, so even one that all texts share is a small part of the rows.
    counted = windows.withColumn("texts", F.count(F.lit(1)).over(Window.partitionBy("window_id")))
    spread = counted.groupBy("text_id").agg(F.sort_array(F.collect_list("texts")).alias("texts"))
    copies = spread.select("text_id", F.get("texts", F.floor(F.size("texts") * LEAST_OWN).cast("int")).alias("copies"))
    different = hits.join(copies, "text_id", "left").groupBy("host", "line").agg(
        F.sum(1 / F.coalesce("copies", F.lit(1))).alias("different")
    )
    return different.where(F.col("different") > most_documents).select("host", "line")


def judge(documents: DataFrame, host: str = "source", most_documents: int = MOST_DOCUMENTS) -> DataFrame:
    """Every document's measures and verdict, one row for each input row.

    Returns ``doc_id``, ``host``, ``text_key``, ``n_words``, ``word_chars`` (code points in
    words), ``n_symbols``, ``n_dup_lines`` (lines equal to an earlier one), ``n_repeat_words``
    (words in three-word windows that occur twice or more), ``base_failed``, ``boilerplate``
    (hashes of its lines shared by too many documents of the host), ``lost_words`` and
    ``kept``. A null text is empty and fails; null hosts form one host; repeated rows count
    as copies of one document and get the same verdict.
    """
    measured = stored(measure(documents, host), "line-quality")
    own = measured.select("doc_id", "host", "text_key", F.posexplode("lines").alias("at", "own")).select(
        "doc_id", "host", "text_key", "at", F.col("own.line").alias("line"), F.col("own.words").alias("words")
    )
    o, s = own.alias("o"), shared_lines(measured, most_documents).alias("s")
    hits = o.join(s, F.col("o.host").eqNullSafe(F.col("s.host")) & (F.col("o.line") == F.col("s.line")))
    # A set of places, as repeated rows bring each line again.
    places = F.collect_set(F.struct("o.at", "o.line", "o.words")).alias("places")
    found = hits.groupBy("o.doc_id", "o.host", "o.text_key").agg(places)
    f = found.alias("f")
    same = [F.col(f"m.{c}").eqNullSafe(F.col(f"f.{c}")) for c in ("doc_id", "host", "text_key")]
    m = measured.drop("sample", "lines").alias("m")
    lost = F.aggregate("f.places", F.lit(0), lambda total, x: total + x.words)
    rows = m.join(f, same[0] & same[1] & same[2], "left").select(
        "m.*",
        F.coalesce(F.array_distinct("f.places.line"), F.array().cast("array<long>")).alias("boilerplate"),
        F.coalesce(lost, F.lit(0)).alias("lost_words"),
    )
    base_failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    rows = rows.withColumn("base_failed", base_failed)
    kept = ~F.col("base_failed") & (F.col("lost_words") <= MOST_LOST * F.col("n_words"))
    return rows.withColumn("kept", kept)


def keep_good_documents(documents: DataFrame, host: str = "source", most_documents: int = MOST_DOCUMENTS) -> DataFrame:
    """The documents that pass, with all their columns, their text without boilerplate lines.

    Verdicts and defined cases are those of ``judge``.
    """
    verdicts = judge(documents, host, most_documents).where("kept")
    verdicts = verdicts.select("doc_id", "host", "text_key", "boilerplate").dropDuplicates(["doc_id", "host", "text_key"])
    d, v = documents.alias("d"), verdicts.alias("v")
    same = (
        F.col("d.doc_id").eqNullSafe(F.col("v.doc_id"))
        & F.col(f"d.`{host}`").eqNullSafe(F.col("v.host"))
        & (F.xxhash64(F.coalesce("d.text", F.lit(""))) == F.col("v.text_key"))
    )
    left = F.array_join(
        F.filter(F.split("d.text", "\n"), lambda x: ~F.array_contains(F.col("v.boilerplate"), _line_key(x))), "\n"
    )
    text = F.when(F.size("v.boilerplate") > 0, left).otherwise(F.col("d.text"))
    return d.join(v, same).select(*[text.alias(c) if c == "text" else F.col(f"d.`{c}`") for c in documents.columns])


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document and whether it is kept."""
    return judge(spark.read.parquet(f"{tables_dir}/documents.parquet")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "lost_words",
    )
