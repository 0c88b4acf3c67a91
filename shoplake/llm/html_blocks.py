"""Main text of web pages: a recurrent network labels every block of a page.

A page is read as the sequence of its blocks: runs of text between tags that
start a new line. Each block becomes a vector of its tag path (tags, classes
and ids) and of its hashed words. A bidirectional LSTM passes over the
sequence, so a block is judged with all blocks before and after it in view.

The network learns from a bounded sample of the pages themselves. Their own
markup labels the blocks (inside an article element or not). So that it does
not rely on that one element, half of the sample is rearranged: the article
moves to other containers, and notices, sidebars, forms and reader comments
with text from other pages are put around it.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shoplake.session import ship_package

#: Pages to learn from, at most.
SAMPLE_PAGES = 400
EPOCHS, BATCH, HIDDEN = 12, 32, 16
PATH_SLOTS, WORD_SLOTS = 48, 32

#: Elements whose content is no text of the page.
SILENT = "script|style|noscript|template|svg|textarea|iframe|select"
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: A start tag that ends an open element of the same kind.
CLOSES_ITSELF = frozenset("p li dt dd tr td th option".split())
ARTICLE = frozenset(["article", "main"])
#: Tags, classes and ids of what surrounds an article.
SURROUNDINGS = frozenset(
    "head nav header footer aside form button menu ad ads advert sidebar notice cookie comment "
    "comments related share social".split()
)
HOMES = (["main"], ["div", "content"], ["div", "post"], ["section", "entry"], ["div", "article"])
AROUND = (
    ["header"], ["aside"], ["form"], ["div", "sidebar"], ["div", "cookie", "notice"], ["div", "ad"],
    ["section", "comments"], ["div", "comments", "comment"], ["div", "related"], ["footer"],
)

TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({SILENT})\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*>?"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>"']|"[^"]*+"|'[^']*+')*+)>?""",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
SPACE = re.compile(r"[\x20\x09-\x0d]+")


@dataclass
class Block:
    path: list[str]
    text: str


def blocks(page: str) -> list[Block]:
    """The blocks of a page in order, with character references decoded and white space joined."""
    found: list[Block] = []
    open_: list[tuple[str, list[str]]] = []
    parts: list[str] = []
    path: list[str] = []

    def end() -> None:
        text = SPACE.sub(" ", html.unescape("".join(parts))).strip(" ")
        if text:
            found.append(Block(path, text))
        parts.clear()

    def add(text: str) -> None:
        nonlocal path
        if text:
            if not parts:
                path = [name for _, names in open_ for name in names]
            parts.append(text)

    at = 0
    for m in TOKEN.finditer(page):
        add(page[at : m.start()])
        at = m.end()
        if m[3] is None:
            continue
        tag = m[3].lower()
        if tag == "br" and parts:  # in front of a block's text, it would be taken for its beginning
            parts.append(" ")
        if tag not in INLINE:
            end()
        if m[2] or tag in CLOSES_ITSELF:
            for i in range(len(open_) - 1, -1, -1):
                if open_[i][0] == tag:
                    del open_[i:]
                    break
                if not m[2] and open_[i][0] in ("ul", "ol", "table", "div", "article", "section"):
                    break
        if not m[2] and tag not in VOID:
            names = [w for n in NAMES.findall(m[4]) for w in re.split(r"[^a-z0-9]+", "".join(n).lower()) if w]
            open_.append((tag, [tag, *names]))
    add(page[at:])
    end()
    return found


def marked_article(page: list[Block]) -> np.ndarray:
    """Which blocks the page's own markup places in its article.

    Without an article element, all blocks count that are in none of the usual surroundings.
    """
    inside = np.array([bool(ARTICLE.intersection(b.path)) for b in page], bool)
    outside = np.array([bool(SURROUNDINGS.intersection(b.path)) for b in page], bool)
    return (inside if inside.any() else ~outside) & ~outside


def rearranged(pages: list[list[Block]], rng: np.random.Generator) -> list[tuple[list[Block], np.ndarray]]:
    """Each page with its article in another container and other pages' text around it."""
    texts = [b.text for page in pages for b in page]
    out = []
    for page in pages:
        home = HOMES[rng.integers(len(HOMES))]
        moved, labels = [], []
        for block, inside in zip(page, marked_article(page), strict=True):
            path = [x for p in block.path for x in (home if p in ARTICLE else [p])]
            moved.append(Block(path, block.text))
            labels.append(bool(inside))
        for _ in range(rng.integers(1, 5)):
            region = AROUND[rng.integers(len(AROUND))]
            tag = ["p", "div", "li", "span", "h3"][rng.integers(5)]
            more = [
                Block(["html", "body", *region, tag], texts[rng.integers(len(texts))])
                for _ in range(rng.integers(1, 6))
            ]
            edges = [0, len(moved), *np.flatnonzero(np.diff(labels)) + 1]
            at = int(edges[rng.integers(len(edges))])
            moved[at:at], labels[at:at] = more, [False] * len(more)
        out.append((moved, np.array(labels, bool)))
    return out


def _slot(name: str) -> int:
    value = 0
    for c in name.encode():
        value = (value * 131 + c) & 0xFFFFFFFF
    return (value ^ value >> 15) % PATH_SLOTS


_CODES = np.random.default_rng(3).integers(1, 1 << 62, (2, 256), dtype=np.uint64)


def word_vectors(texts: list[str]) -> np.ndarray:
    """For each text, the share of its words in each of WORD_SLOTS hashed slots."""
    raw = np.frombuffer("\n".join(texts).lower().encode(errors="replace") + b"\n", np.uint8)
    space = raw <= 32
    starts = np.flatnonzero(~space & np.append(True, space[:-1]))
    counts = np.zeros((len(texts), WORD_SLOTS), np.float32)
    if len(starts):
        pairs = np.where(space, np.uint64(0), _CODES[0][raw] * _CODES[1][np.append(raw[1:], 10).astype(np.uint8)])
        hashes = np.add.reduceat(pairs, starts)
        text = np.cumsum(raw == 10)[starts]
        slots = (hashes >> np.uint64(40)) % np.uint64(WORD_SLOTS)
        counts += np.bincount(
            text * WORD_SLOTS + slots.astype(np.int64), minlength=counts.size
        ).reshape(counts.shape)
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def vectors(page: list[Block], known: dict[str, int]) -> np.ndarray:
    """One row per block: its tag path, its words, and its length."""
    out = np.zeros((len(page), PATH_SLOTS + WORD_SLOTS + 2), np.float32)
    for row, block in zip(out, page, strict=True):
        for name in block.path:
            if name not in known:
                known[name] = _slot(name)
            row[known[name]] = 1
    out[:, PATH_SLOTS:-2] = word_vectors([b.text for b in page])
    out[:, -2] = np.log1p([len(b.text) for b in page]) / 5
    out[:, -1] = 1
    return out


class BlockLabeller:
    """A bidirectional LSTM with one output per block, in numpy."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        size = PATH_SLOTS + WORD_SLOTS + 2

        def start(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) * shape[0] ** -0.5).astype(np.float32)

        self.weights = {
            "ahead_in": start(size, 4 * HIDDEN), "ahead": start(HIDDEN, 4 * HIDDEN),
            "back_in": start(size, 4 * HIDDEN), "back": start(HIDDEN, 4 * HIDDEN),
            "out": start(2 * HIDDEN, 1), "direct": start(size, 1),
        }

    def _pass(self, x: np.ndarray, way: str, here: np.ndarray):
        """One direction over x (time, page, vector); ``here`` marks blocks that exist."""
        into, own = x @ self.weights[f"{way}_in"], self.weights[way]
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        steps = []
        for t in range(len(x)):
            gates = into[t] + h @ own
            i, f, o = np.split(1 / (1 + np.exp(-gates[:, : 3 * HIDDEN])), 3, axis=1)
            g = np.tanh(gates[:, 3 * HIDDEN :])
            new = f * c + i * g
            steps.append((h, c, i, f, o, g, np.tanh(new)))
            c = new * here[t]
            h = o * steps[-1][-1] * here[t]
            steps[-1] += (h,)
        return np.stack([s[-1] for s in steps]), steps

    def _gradient(self, x, way, here, steps, outer, into: dict) -> None:
        """Back through time; ``outer`` is the loss's gradient by each step's output."""
        own = self.weights[way]
        dh = dc = np.zeros_like(steps[0][0])
        gates = np.empty((len(x), x.shape[1], 4 * HIDDEN), np.float32)
        for t in range(len(x) - 1, -1, -1):
            h, c, i, f, o, g, squashed, _ = steps[t]
            dh = (dh + outer[t]) * here[t]
            dc = dc * here[t] + dh * o * (1 - squashed**2)
            gates[t] = np.concatenate(
                [dc * g * i * (1 - i), dc * c * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g**2)], 1
            )
            dh, dc = gates[t] @ own.T, dc * f
        into[way] = np.einsum("tnh,tng->hg", np.stack([s[0] for s in steps]), gates)
        into[f"{way}_in"] = np.einsum("tnx,tng->xg", x, gates)

    @staticmethod
    def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        x = np.zeros((max(map(len, pages)), len(pages), pages[0].shape[1]), np.float32)
        here = np.zeros((*x.shape[:2], 1), np.float32)
        for n, page in enumerate(pages):
            x[: len(page), n] = page
            here[: len(page), n] = 1
        return x, here

    def _chances(self, x: np.ndarray, here: np.ndarray):
        ahead, steps = self._pass(x, "ahead", here)
        back, steps_back = self._pass(x[::-1], "back", here[::-1])
        both = np.concatenate([ahead, back[::-1]], axis=2)
        score = both @ self.weights["out"] + x @ self.weights["direct"]
        return 1 / (1 + np.exp(-score)), both, steps, steps_back

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], seed: int = 0) -> None:
        """Adam on the mean log loss of all blocks."""
        rng = np.random.default_rng(seed)
        first = {k: np.zeros_like(w) for k, w in self.weights.items()}
        second = {k: np.zeros_like(w) for k, w in self.weights.items()}
        step = 0
        for _ in range(EPOCHS):
            # Pages of like length go together, in random order.
            order = sorted(range(len(pages)), key=lambda i: len(pages[i]) * rng.uniform(0.8, 1.2))
            batches = [order[i : i + BATCH] for i in range(0, len(order), BATCH)]
            for b in rng.permutation(len(batches)):
                x, here = self._padded([pages[i] for i in batches[b]])
                y, _ = self._padded([labels[i][:, None].astype(np.float32) for i in batches[b]])
                chance, both, steps, steps_back = self._chances(x, here)
                error = (chance - y) * here / here.sum()
                outer = error @ self.weights["out"].T
                gradient = {
                    "out": np.einsum("tnh,tno->ho", both, error),
                    "direct": np.einsum("tnx,tno->xo", x, error),
                }
                self._gradient(x, "ahead", here, steps, outer[:, :, :HIDDEN], gradient)
                self._gradient(
                    x[::-1], "back", here[::-1], steps_back, outer[::-1, :, HIDDEN:], gradient
                )
                step += 1
                for k, d in gradient.items():
                    first[k] += 0.1 * (d - first[k])
                    second[k] += 0.001 * (d**2 - second[k])
                    rate = 0.01 * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
                    self.weights[k] -= rate * first[k] / (np.sqrt(second[k]) + 1e-8)

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page, which of its blocks are main text."""
        out: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        order = sorted((i for i in range(len(pages)) if len(pages[i])), key=lambda i: len(pages[i]))
        for at in range(0, len(order), 256):
            part = order[at : at + 256]
            chance = self._chances(*self._padded([pages[i] for i in part]))[0]
            for n, i in enumerate(part):
                out[i] = chance[: len(pages[i]), n, 0] > 0.5
        return out


def learn(pages: list[str], seed: int = 0) -> BlockLabeller:
    """A labeller from sampled pages, as they are and rearranged."""
    parsed = [b for p in pages if (b := blocks(p))]
    model = BlockLabeller(seed)
    if parsed:
        known: dict[str, int] = {}
        rows = [(p, marked_article(p)) for p in parsed] + rearranged(parsed, np.random.default_rng(seed))
        model.fit([vectors(p, known) for p, _ in rows], [y for _, y in rows], seed)
    return model


def sample_pages(pages: DataFrame, page: str) -> list[str]:
    """``SAMPLE_PAGES`` different pages at most, those of the least hashes, in hash order.

    Only hashes are sorted; the driver receives no page besides the chosen ones.
    """
    hashed = pages.select(F.col(f"`{page}`").alias("html")).where("html <> ''").withColumn("hash", F.xxhash64("html"))
    least = [r["hash"] for r in hashed.select("hash").distinct().orderBy("hash").limit(SAMPLE_PAGES).collect()]
    chosen = hashed.where(F.col("hash").isin(least)).groupBy("hash").agg(F.min("html").alias("html"))
    return [r["html"] for r in sorted(chosen.collect(), key=lambda r: r["hash"])]


def extract_main_text(pages: DataFrame, page: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with its main text (``text``) in place of its HTML, blocks joined by line breaks.

    A NULL or empty page has the empty text. A column of ``pages`` named like ``text`` is replaced.
    """
    spark = pages.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(learn(sample_pages(pages, page)))
    kept = [c for c in pages.columns if c.lower() != text.lower() or c == page]
    at = kept.index(page)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                parsed = [blocks(p or "") for p in part.column(at).to_pylist()]
                labels = shared.value.label([vectors(p, known) for p in parsed])
                texts = [
                    "\n".join(b.text for b, y in zip(p, ys, strict=True) if y)
                    for p, ys in zip(parsed, labels, strict=True)
                ]
                columns = [c for n, c in enumerate(part.columns) if n != at]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(texts, pa.string())], [*others, text]
                )

    others = [c for c in kept if c != page]
    fields = [pages.schema[c] for c in others]
    return pages.select(*[F.col(f"`{c}`") for c in kept]).mapInArrow(
        extract, StructType([*fields, StructField(text, StringType())])
    )
