"""Extract main texts from web pages by the template that pages of one host share.

A page is read as tokens: its nested containers, such as ``body>article``, and the
text blocks in them. The tokens of a host that occur on exactly the same pages form
an equivalence class. A class found on enough pages is valid for the blocks that nest
in one of its containers: these come with the page's frame and belong to the template.
A passage that some pages merely share has no container of its own on just those
pages, so it stays. Containers that mostly hold links are template as well. What fills
the slots between the template's tokens, less what a container's name rules out, is the
page's main text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.storage import stored

# Fewest pages of a host on which a class of tokens counts as template.
LEAST_PAGES = 5
# Containers nested deeper count as part of the one at this depth, as browsers do at a depth of their own.
MOST_NESTED = 100
# A slot with a larger share of its characters in links is a menu.
MOST_LINKED = 0.6

# Elements whose content is never text of the page.
_SILENT = "script|style|noscript|template|svg|iframe|object|canvas|select|textarea|title"
_ATTRIBUTES = r"""(?:[^<>"']|"[^"]*+"|'[^']*+')*+"""
# Nothing is read twice, so broken markup takes no longer. A tag without an end stops at the next one.
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|$)|<({_SILENT})\b{_ATTRIBUTES}>.*?(?:</\1\s*+>|$)"
    rf"|<(/?)([a-z][^\s/<>]*+)({_ATTRIBUTES})>|<[!?a-z/][^<>]*+>?",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
# Elements that hold other blocks, and those that end a block of text.
_CONTAINERS = frozenset(
    "body main article section div nav header footer aside form ul ol dl table figure details dialog menu".split()
)
_BREAKS = _CONTAINERS | frozenset("p br hr h1 h2 h3 h4 h5 h6 li dt dd tr td th pre blockquote figcaption address".split())
_OUTSIDE = frozenset("nav header footer aside form menu dialog head button".split())
# Words in a container's class, id or role that mark it as no part of the article.
_OUTSIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner sponsor sponsored promo menu nav navbar navigation breadcrumb"
    " breadcrumbs header masthead footer sidebar aside widget related recommended comment comments reply replies"
    " discussion disqus respond cookie cookies consent notice notices alert popup modal overlay newsletter subscribe"
    " signup login search share sharing social toolbar pagination pager copyright".split()
)
_MAIN = frozenset(["article", "main"])


class Block(NamedTuple):
    path: tuple[str, ...]
    text: str
    linked: int  # characters in links


def text_blocks(page: str) -> list[Block]:
    """All text blocks of a page in order, with the containers they stand in."""
    blocks: list[Block] = []
    stack: list[str] = []
    parts: list[str] = []
    linked, link_open, at, deeper = 0, False, 0, 0

    def close() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            blocks.append(Block(tuple(stack), text, min(linked, len(text))))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            parts.append(html.unescape(text))
            linked += len(parts[-1]) if link_open else 0

    for match in _TOKEN.finditer(page):
        add(page[at : match.start()])
        at = match.end()
        tag = (match[3] or "").lower()
        if tag == "a":
            link_open = not match[2]
        if tag not in _BREAKS:
            continue
        close()
        if tag in _CONTAINERS:
            if not match[2] and len(stack) == MOST_NESTED:
                deeper += 1
            elif not match[2]:
                words = " ".join("".join(m) for m in _NAMES.findall(match[4] or "")).lower()
                stack.append(".".join([tag, *re.findall(r"[^\W\d_]+", words)]))
            elif deeper:
                deeper -= 1
            else:
                depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i].split(".")[0] == tag), None)
                if depth is not None:
                    del stack[depth:]
    add(page[at:])
    close()
    return blocks


def _outside(container: str) -> bool:
    tag, *names = container.split(".")
    return tag in _OUTSIDE or not _OUTSIDE_NAMES.isdisjoint(names)


def _marked(container: str) -> bool:
    return not _MAIN.isdisjoint(container.split("."))


def _key(*parts: str) -> int:
    digest = blake2b("\0".join(parts).encode("utf-8", "surrogatepass"), digest_size=8).digest()
    return int.from_bytes(digest, "little", signed=True)


def _paths(blocks: list[Block]) -> dict[tuple[str, ...], str]:
    return {path: "".join(f"{c}>" for c in path) for path in {b.path for b in blocks}}


def _text_keys(blocks: list[Block], paths: dict[tuple[str, ...], str]) -> list[int]:
    """One key per block; equal blocks in one container are told apart by their order."""
    seen: Counter = Counter()
    keys = []
    for block in blocks:
        seen[block[:2]] += 1
        keys.append(_key(paths[block.path], block.text, str(seen[block[:2]])))
    return keys


def main_text(blocks: list[Block], template: frozenset[int]) -> str:
    """The blocks of the article in page order; ``template`` has the keys of blocks and containers to leave out."""
    paths = _paths(blocks)
    outside = {p for p in paths if any(map(_outside, p))}
    marked = {p for p in paths if any(map(_marked, p))}
    menus = {p for p, path in paths.items() if template and _key(path) in template}
    keys = _text_keys(blocks, paths) if template else [0] * len(blocks)
    inside = [(b, b.path in menus or key in template) for b, key in zip(blocks, keys, strict=True) if b.path not in outside]
    article = [(b, fixed) for b, fixed in inside if b.path in marked]
    # Text that stands right in the article is its own, as a headline that many pages have. Is all of it the
    # same on all pages, copies of one article fill the host, and the boxes in it stay too.
    own: dict[tuple[str, ...], bool] = {}
    for b, fixed in article:
        if _marked(b.path[-1]):
            own[b.path] = own.get(b.path, True) and fixed
    copied = any(own.values())
    kept = [b.text for b, fixed in article or inside if copied or not fixed or b.path in own and b.path not in menus]
    return " ".join(kept or [b.text for b, _ in article or inside])


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for page, host, markup in zip(*(batch.column(c).to_pylist() for c in ("page", "host", "html")), strict=True):
            blocks = text_blocks(markup or "")
            paths = _paths(blocks)
            sizes = {"".join(f"{c}>" for c in path[:n]): [0, 0] for path in paths for n in range(len(path) + 1)}
            for block, key in zip(blocks, _text_keys(blocks, paths), strict=True):
                size = sizes[paths[block.path]]
                size[0] += len(block.text)
                size[1] += block.linked
                rows.append((host, page, paths[block.path], key, False, 0, 0))
            rows += [(host, page, path, _key(path), True, *size) for path, size in sizes.items()]
        columns = list(zip(*rows, strict=True)) or [[]] * len(_TOKEN_SCHEMA)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(columns, _TOKEN_SCHEMA, strict=True)], schema=_TOKEN_SCHEMA
        )


_TOKEN_SCHEMA = pa.schema(
    [("host", pa.string()), ("page", pa.int64()), ("path", pa.string()), ("key", pa.int64())]
    + [("container", pa.bool_()), ("chars", pa.int64()), ("linked", pa.int64())]
)


def host_templates(pages: DataFrame) -> DataFrame:
    """For each ``host`` the keys of its template's blocks and link lists, as ``template``.

    ``pages`` needs ``host``, ``page_id`` and ``html``. The pages of a token are compared by
    checksums that tasks add up on their own, so pages of one host are never gathered. All
    tokens of a class stand on one page, so no class outgrows a page.
    """
    page = F.xxhash64("page_id", "html").alias("page")
    tokens = pages.select(page, "host", "html").mapInArrow(
        _tokens, "host string, page long, path string, key long, container boolean, chars long, linked long"
    )
    vectors = tokens.groupBy("host", "path", "key", "container").agg(
        F.count(F.lit(1)).alias("pages"),
        F.bit_xor("page").alias("mixed"),
        F.sum(F.col("page").bitwiseAND(0xFFFFFFFF)).alias("added"),
        F.sum("chars").alias("chars"),
        F.sum("linked").alias("linked"),
    )
    classes = (
        vectors.where(F.col("pages") >= LEAST_PAGES)
        .groupBy("host", "pages", "mixed", "added")
        .agg(
            F.collect_list(F.when(F.col("container"), F.col("path"))).alias("containers"),
            F.collect_list(F.when(~F.col("container"), F.struct("path", "key"))).alias("blocks"),
            F.collect_list(F.when(F.col("linked") > MOST_LINKED * F.col("chars"), F.col("key"))).alias("menus"),
        )
    )
    nested = F.filter("blocks", lambda block: F.exists("containers", lambda path: F.startswith(block["path"], path)))
    keys = F.concat(F.transform(nested, lambda block: block["key"]), "menus")
    return classes.select("host", F.explode(keys).alias("key")).groupBy("host").agg(F.collect_set("key").alias("template"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars`` (its code points).

    Character references are decoded, white space in a block becomes one space, and blocks are
    joined by one. A null or empty page has an empty text. Pages without a host form a group of
    their own, and a host with few pages has no template, so names of containers decide alone.
    Repeated rows keep a result each; other columns are not read.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][\w+.-]*://([^/?#]+)", 1)), F.lit(""))
    rows = pages.select("page_id", "url", "html", host.alias("host"))
    # Stored first, so that Spark knows their size and ships small ones to the pages instead of shuffling these.
    r, t = rows.alias("r"), stored(host_templates(rows), "page-templates").alias("t")
    joined = r.join(t, F.col("r.host") == F.col("t.host"), "left").select("r.page_id", "r.url", "r.html", "t.template")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column("html").to_pylist(), batch.column("template").to_pylist(), strict=True)
            texts = [main_text(text_blocks(page or ""), frozenset(keys or ())) for page, keys in pairs]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("page_id"),
                    batch.column("url"),
                    pa.array(texts, pa.string()),
                    pa.array(map(len, texts), pa.int64(), size=len(texts)),
                ],
                names=["page_id", "url", "text", "n_chars"],
            )

    return joined.mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main texts of all pages."""
    return extract_main_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))
