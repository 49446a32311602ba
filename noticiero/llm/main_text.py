"""The main text of web pages, by a recurrent labeller that reads all blocks of a page.

A page is cut into its leaf blocks of text.  Each block is a vector of its hashed
tag path, its hashed words and a few measures.  A bidirectional LSTM reads the
sequence, so what stands before and after a block helps to label it.  It learns
from pages whose markup names its parts, and from the same texts laid out anew
with menus, notices, adverts, forms and comments in many kinds of markup.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noticiero.sources.tables import read_table

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|template|noscript|svg|iframe)\b.*?(?:</\1\s*>|\Z)
      # quotes count right after an equals sign only; what is left open ends with the page
      | <(/?)([a-z][a-z0-9:-]*)((?:=\s*(?:"[^"]*(?:"|\Z)|'[^']*(?:'|\Z)|(?!["']))|[^>=])*+)(?:>|\Z)
      | <[!?][^>]*>""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_INLINE = frozenset("a abbr b bdi bdo big br cite code del dfn em font i img input ins kbd mark q s samp small span strong sub sup tt u var wbr".split())
_VOID = frozenset("area base col embed hr link meta param source track".split())
_CLOSES_ITSELF = frozenset("p li dt dd tr td th option".split())

_PATH, _WORDS, _MEASURES = 96, 32, 5
_SIZE = _PATH + _WORDS + _MEASURES

# What the markup of pages calls the parts that are not the article, and the article itself.
_OTHER_PARTS = re.compile(
    r"^(nav|footer|aside|form|header|menu|ad|ads|advert\w*|banner|popup|modal|subscribe|sidebar|cookies?|notice|comments?|related|share|social|newsletter|promo|sponsored|breadcrumbs?)$"
)
_MAIN_PARTS = re.compile(r"^(article|main|content|post|entry|story)$")


@dataclass
class Block:
    """A run of text between block-level tags, and the names on its tag path, outermost first."""

    text: str
    path: tuple[str, ...]
    linked: float


def page_blocks(html: str | None) -> list[Block]:
    """The blocks of text of a page, in page order; character references decoded, white space collapsed."""
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    linked, in_link, at = 0, False, 0

    def close() -> None:
        nonlocal linked
        if parts and (text := " ".join(unescape("".join(parts)).split())):
            blocks.append(Block(text, tuple(n for _, names in stack for n in names), min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    page = html or ""
    for m in _MARKUP.finditer(page):
        if m.start() > at:
            parts.append(page[at : m.start()])
            linked += in_link * (m.start() - at)
        at = m.end()
        if not m[3]:
            continue
        tag = m[3].lower()
        if tag in _INLINE:
            in_link = (not m[2]) if tag == "a" else in_link
            if tag == "br":
                parts.append(" ")
            continue
        close()
        in_link = False
        if m[2]:
            open_at = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if open_at is not None:
                del stack[open_at:]
        elif tag not in _VOID:
            if tag in _CLOSES_ITSELF and stack and stack[-1][0] == tag:
                stack.pop()
            names = " ".join(a or b or c for a, b, c in _NAMES.findall(m[4])).lower() if m[4] else ""
            stack.append((tag, (tag, *re.findall(r"[a-z]+", names))))
    parts.append(page[at:])
    close()
    return blocks


def block_vectors(blocks: list[Block]) -> np.ndarray:
    """One row of features for each block."""
    out = np.zeros((len(blocks), _SIZE), np.float32)
    for row, block in zip(out, blocks, strict=True):
        for name in block.path:
            row[crc32(name.encode()) % _PATH] = 1.0
        words = block.text.lower().split()
        places = np.fromiter((crc32(word.encode()) % _WORDS for word in words), np.int64, len(words))
        row[_PATH : _PATH + _WORDS] = np.bincount(places, minlength=_WORDS) / len(words)
        n = len(block.text)
        row[_PATH + _WORDS :] = (np.log1p(n) / 6, block.linked, n < 60, block.text[-1] in ".!?", 1.0)
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """A bidirectional LSTM with one output for each block."""

    def __init__(self, hidden: int = 12, seed: int = 5) -> None:
        draw = np.random.default_rng(seed)
        self.hidden = hidden
        small = lambda *shape: (draw.standard_normal(shape) * 0.15).astype(np.float32)
        self.weights = [small(_SIZE, 4 * hidden), small(hidden, 4 * hidden), small(_SIZE, 4 * hidden), small(hidden, 4 * hidden), small(2 * hidden), small(1)]

    def _run(self, x: np.ndarray, mask: np.ndarray, wx: np.ndarray, wh: np.ndarray, back: bool):
        """States (pages, blocks, hidden), and what the gradient needs of each step."""
        pages, length, _ = x.shape
        given, k = x @ wx, self.hidden
        h = c = np.zeros((pages, k), np.float32)
        states, trace = np.zeros((pages, length, k), np.float32), []
        for t in range(length - 1, -1, -1) if back else range(length):
            z = given[:, t] + h @ wh
            i, f, o, g = _sigmoid(z[:, :k]), _sigmoid(z[:, k : 2 * k] + 1), _sigmoid(z[:, 2 * k : 3 * k]), np.tanh(z[:, 3 * k :])
            live, before = mask[:, t, None], (h, c)
            c = live * (f * c + i * g)
            h = live * (o * np.tanh(c))
            states[:, t] = h
            trace.append((t, i, f, o, g, c, before))
        return states, trace

    def predict(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """The probability that each block is main text."""
        fx, fh, bx, bh, out, bias = self.weights
        both = np.concatenate([self._run(x, mask, fx, fh, False)[0], self._run(x, mask, bx, bh, True)[0]], axis=2)
        return _sigmoid(both @ out + bias)

    def gradients(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        """Of the mean logistic loss over the blocks, for each of the weights."""
        fx, fh, bx, bh, out, bias = self.weights
        k, runs = self.hidden, [self._run(x, mask, fx, fh, False), self._run(x, mask, bx, bh, True)]
        both = np.concatenate([r[0] for r in runs], axis=2)
        slope = (_sigmoid(both @ out + bias) - y) * mask / mask.sum()
        found = []
        for n, ((_, trace), wh) in enumerate(zip(runs, (fh, bh), strict=True)):
            own = slope[:, :, None] * out[n * k : (n + 1) * k]
            dz, dwh = np.zeros((*x.shape[:2], 4 * k), np.float32), np.zeros_like(wh)
            dh = dc = np.zeros((len(x), k), np.float32)
            for t, i, f, o, g, c, (h0, c0) in reversed(trace):
                live, wave = mask[:, t, None], np.tanh(c)
                dh = (dh + own[:, t]) * live
                dc = (dc + dh * o * (1 - wave**2)) * live
                step = np.concatenate([dc * g * i * (1 - i), dc * c0 * f * (1 - f), dh * wave * o * (1 - o), dc * i * (1 - g**2)], axis=1)
                dz[:, t], dwh = step, dwh + h0.T @ step
                dh, dc = step @ wh.T, dc * f
            found += [np.einsum("btd,btk->dk", x, dz, optimize=True), dwh]
        return [*found, np.einsum("bt,btk->k", slope, both), slope.sum(keepdims=True).ravel()]


def _padded(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    x = np.zeros((len(rows), max(map(len, rows)), _SIZE), np.float32)
    mask = np.zeros(x.shape[:2], np.float32)
    for i, r in enumerate(rows):
        x[i, : len(r)], mask[i, : len(r)] = r, 1
    return x, mask


def _named_part(block: Block) -> bool | None:
    """Whether the markup itself names the block as main text; None where it says nothing."""
    for name in reversed(block.path):
        if _OTHER_PARTS.match(name):
            return False
        if _MAIN_PARTS.match(name):
            return True
    return None


def laid_out_anew(texts: list[str], draw: np.random.Generator) -> list[tuple[Block, bool]]:
    """Made-up pages for training: given texts in the markup of many kinds of sites."""
    pick = lambda options: options[draw.integers(len(options))]
    text = lambda most: pick(texts)[:most].strip() or "-"
    outer = pick([("body",), ("body", "div", "wrapper"), ("body", "div", "page"), ("body", "div", "container", "div")])
    main = pick([
        ("article",), ("main",), ("main", "article"), ("div", "content"), ("div", "post", "content"), ("div", "entry", "content"),
        ("div", "article", "body"), ("section", "story"), ("div", "main", "text"), ("div",),
    ])
    around = [
        ("nav", "ul", "li"), ("header",), ("header", "div", "logo"), ("div", "menu", "ul", "li"), ("footer",), ("footer", "p"),
        ("aside",), ("aside", "p"), ("aside", "ul", "li"), ("div", "sidebar", "p"), ("div", "ad"), ("div", "advert"), ("div", "ads"), ("div", "advertisement"), ("div", "popup"), ("div", "modal", "p"), ("div", "subscribe"),
        ("div", "banner"), ("div", "sponsored"), ("div", "promo"), ("div", "cookie", "notice", "p"), ("div", "cookies"), ("div", "notice"),
        ("div", "consent"), ("div", "alert"), ("form",), ("form", "label"), ("form", "button"), ("form", "p"), ("div", "newsletter", "form"),
        ("div", "comments", "p"), ("section", "comments", "div", "comment", "p"), ("ul", "comment", "list", "li"), ("ol", "comments", "li"),
        ("div", "related", "ul", "li"), ("div", "share"), ("div", "social"), ("div", "breadcrumb"), ("div", "copyright"), ("div", "footer"),
    ]
    extra = lambda path, inside: [
        (Block(text(pick([12, 60, 200, 900])), (*outer, *inside, *path), float(draw.random() < 0.4)), False) for _ in range(draw.integers(1, 5))
    ]
    page: list[tuple[Block, bool]] = []
    for _ in range(draw.integers(0, 5)):
        page += extra(pick(around), ())
    if draw.random() < 0.8:
        page.append((Block(text(80), (*outer, *main, pick(["h1", "h2"])), 0.0), True))
    for _ in range(draw.integers(1, 12)):
        kind = pick([("p",), ("p",), ("p",), ("p",), ("h2",), ("ul", "li"), ("ol", "li"), ("blockquote",), ("div",), ("table", "tr", "td"), ("pre",)])
        page.append((Block(text(pick([12, 40, 300, 2000])), (*outer, *main, *kind), 0.0), True))
        if draw.random() < 0.12:
            page += extra(pick(around), main)
    for _ in range(draw.integers(0, 6)):
        page += extra(pick(around), ())
    return page


def learn_labeller(pages: DataFrame, most_pages: int = 400, steps: int = 450, seed: int = 5) -> BlockLabeller:
    """Fit the labeller on at most most_pages pages, those with the smallest hashed ids; longer ones are passed over."""
    sample = pages.filter("length(html) < 50000").orderBy(F.xxhash64(F.col("page_id").cast("string")), "page_id").limit(most_pages)
    real = [page_blocks(r["html"]) for r in sample.select("html").toLocalIterator()]
    model, draw = BlockLabeller(seed=seed), np.random.default_rng(seed)
    texts = [b.text for blocks in real for b in blocks] or ["-"]
    known = [[(b, _named_part(b)) for b in blocks] for blocks in real]
    known = [[(b, bool(label)) for b, label in rows] for rows in known if rows and any(label for _, label in rows)]
    first, second = [np.zeros_like(w) for w in model.weights], [np.zeros_like(w) for w in model.weights]
    for step in range(1, steps + 1):
        rows = [laid_out_anew(texts, draw) for _ in range(24)]
        rows += [known[i] for i in draw.integers(len(known), size=8)] if known else []
        x, mask = _padded([block_vectors([b for b, _ in r]) for r in rows])
        y = np.zeros_like(mask)
        for i, r in enumerate(rows):
            y[i, : len(r)] = [label for _, label in r]
        for w, g, m, v in zip(model.weights, model.gradients(x, mask, y), first, second, strict=True):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return model


def main_texts(pages: list[str | None], model: BlockLabeller, at_once: int = 128) -> list[str]:
    """The main text of each page: its blocks with a probability of a half or more, one a line."""
    cut = [page_blocks(p) for p in pages]
    order = sorted((i for i, blocks in enumerate(cut) if blocks), key=lambda i: len(cut[i]))
    out = [""] * len(pages)
    for start in range(0, len(order), at_once):
        some = order[start : start + at_once]
        likely = model.predict(*_padded([block_vectors(cut[i]) for i in some])) >= 0.5
        for i, row in zip(some, likely, strict=True):
            out[i] = "\n".join(b.text for b, keep in zip(cut[i], row, strict=False) if keep)
    return out


def extract_main_texts(pages: DataFrame, model: BlockLabeller) -> DataFrame:
    """page_id, url, text, n_chars (code points); a null or empty page has an empty text."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 512):
                batch = whole.slice(start, 512)
                texts = main_texts(batch.column(2).to_pylist(), model)
                new = [pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
                yield pa.RecordBatch.from_arrays([*batch.columns[:2], *new], ["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"), "html")
    return rows.mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_main_texts_tables(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every row of the pages table."""
    pages = read_table(spark, root, "pages")
    return extract_main_texts(pages, learn_labeller(pages))
