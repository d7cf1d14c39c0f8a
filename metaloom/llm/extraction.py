"""Main text of web pages by a recurrent labeller of their blocks.

A page is a sequence of blocks. A bidirectional LSTM reads, for each block, the
path of tags that leads to it, hashed words and a few measures, and decides
whether the block belongs to the article; what stands before and after it on the
page counts as well. It is trained here, on two kinds of pages: real ones whose
own elements say where the article is, and invented layouts with menus, notices,
sidebars, forms and comments, filled with blocks of the real ones.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metaloom.llm.blocks import Block, page_blocks

PATH, WORDS, MEASURES, HIDDEN = 96, 32, 8, 24
INPUT = PATH + WORDS + MEASURES

ARTICLE = ("article", "main")
# Elements and names of what surrounds an article, also inside it.
AROUND = ("nav", "header", "footer", "aside", "form", "dialog", "button", ".ad", ".ads", ".advert", ".banner",
          ".sidebar", ".cookie", ".notice", ".comments", ".comment", ".share", ".related", ".newsletter",
          ".breadcrumb", ".menu", ".promo", ".login", ".search", ".footer", ".header")
# Ways to lay out the parts of invented pages; "+" separates a path's elements.
BEFORE = ("nav+ul+li", "header+p", "header+div+.menu+ul+li", "div+.ad", "div+.cookie+.notice+p", "div+.banner+p",
          "div+.breadcrumb", "form+.search+p", "div+.menu+ul+li", "div+.login+form+p", "div+.header+p")
INSIDE = ("h1", "h2", "p", "p", "p", "p", "ul+li", "blockquote+p", "section+p", "div+p", "pre", "table+tr+td", "")
WITHIN = ("div+.ad", "aside+p", "div+.share+ul+li", "form+.newsletter+p", "div+.related+ul+li", "nav+ul+li")
AFTER = ("footer", "footer+p", "aside+div+p", "div+.sidebar+ul+li", "div+.comments+div+.comment+p",
         "section+.comments+ul+li+p", "div+.related+ul+li", "div+.newsletter+form+p", "div+.ad", "div+.footer+p",
         "div+.share+p")
ROOTS = ("article", "main", "main+article", "div+.content", "div+.post", "div+.entry+.content", "div+.article+.body")


@lru_cache(maxsize=100_000)
def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    out = np.zeros(PATH, np.float32)
    for token in path:
        out[zlib.crc32(token.encode()) % (PATH - 24)] = 1
    if path:
        out[PATH - 24 + zlib.crc32(path[-1].encode()) % 24] = 1
    return out


def block_vector(block: Block) -> np.ndarray:
    words = block.text.encode().lower().split()
    hashed = np.bincount(np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % WORDS, minlength=WORDS)
    size, n_words = len(block.text), len(words)
    measures = [np.log1p(size) / 8, block.linked / size, n_words / (n_words + 10), size / n_words / 20,
                block.text.count(".") / n_words, block.text[-1] in ".!?:", "©" in block.text, 1]
    return np.concatenate([_path_vector(block.path), np.sqrt(hashed / n_words),
                           np.array(measures)]).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _batch(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pages side by side, where they have blocks, and how to turn each one round."""
    sizes = np.array([len(p) for p in pages])
    steps = np.arange(sizes.max())
    x = np.zeros((len(steps), len(pages), INPUT), np.float32)
    for i, page in enumerate(pages):
        x[:len(page), i] = page
    real = steps[:, None] < sizes
    return x, real, np.where(real, sizes - 1 - steps[:, None], steps[:, None])


class BlockLabeller:
    """A bidirectional LSTM with one output per block."""

    def __init__(self, seed: int = 1):
        random = np.random.default_rng(seed)
        draw = lambda *shape: (random.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.weights = {}
        for way in "fb":
            self.weights |= {f"{way}x": draw(INPUT, 4 * HIDDEN), f"{way}h": draw(HIDDEN, 4 * HIDDEN),
                             f"{way}b": np.repeat(np.float32([0, 1, 0, 0]), HIDDEN)}
        self.weights |= {"out": draw(2 * HIDDEN), "bias": np.zeros(1, np.float32)}

    def _read(self, way: str, x: np.ndarray) -> tuple[np.ndarray, list]:
        """States after each step; gates are in, forget, out and new content."""
        w = self.weights
        sums = x @ w[f"{way}x"] + w[f"{way}b"]
        state = cell = np.zeros((x.shape[1], HIDDEN), np.float32)
        states, trail = np.empty((*x.shape[:2], HIDDEN), np.float32), []
        for t in range(len(x)):
            z = sums[t] + state @ w[f"{way}h"]
            gates, new = _sigmoid(z[:, :3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN:])
            i, f, o = np.split(gates, 3, axis=1)
            trail.append((i, f, o, new, cell, state))
            cell = f * cell + i * new
            state = states[t] = o * np.tanh(cell)
        return states, trail

    def log_odds(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page, the log-odds that its blocks belong to the article."""
        x, real, turned = _batch(pages)
        columns = np.arange(x.shape[1])
        forth, _ = self._read("f", x)
        back, _ = self._read("b", x[turned, columns])
        score = np.concatenate([forth, back[turned, columns]], 2) @ self.weights["out"] + self.weights["bias"]
        return [score[real[:, i], i] for i in columns]

    def _slopes(self, way: str, x: np.ndarray, trail: list, d_states: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights[f"{way}h"]
        d_sums = np.empty((*x.shape[:2], 4 * HIDDEN), np.float32)
        d_w, d_state, d_cell = np.zeros_like(w), 0, 0
        for t in reversed(range(len(x))):
            i, f, o, new, cell, state = trail[t]
            full = np.tanh(f * cell + i * new)
            d_state = d_state + d_states[t]
            d_cell = d_cell + d_state * o * (1 - full * full)
            d_sums[t] = np.concatenate([d_cell * new * i * (1 - i), d_cell * cell * f * (1 - f),
                                        d_state * full * o * (1 - o), d_cell * i * (1 - new * new)], 1)
            d_w += state.T @ d_sums[t]
            d_state, d_cell = d_sums[t] @ w.T, d_cell * f
        flat = d_sums.reshape(-1, 4 * HIDDEN)
        return {f"{way}x": x.reshape(-1, INPUT).T @ flat, f"{way}h": d_w, f"{way}b": flat.sum(0)}

    def train(self, pages: list[np.ndarray], labels: list[np.ndarray], epochs: int = 12, rate: float = 0.01,
              seed: int = 1) -> None:
        """Adam over shuffled batches of 32 pages; the rate falls to a tenth."""
        random, n = np.random.default_rng(seed), 0
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for epoch in range(epochs):
            order = random.permutation(len(pages))
            for rows in np.array_split(order, max(1, len(order) // 32)):
                x, real, turned = _batch([pages[i] for i in rows])
                y, columns = np.zeros(real.shape, np.float32), np.arange(len(rows))
                for i, row in enumerate(rows):
                    y[:len(labels[row]), i] = labels[row]
                forth, f_trail = self._read("f", x)
                around = x[turned, columns]
                back, b_trail = self._read("b", around)
                both = np.concatenate([forth, back[turned, columns]], 2)
                d = np.where(real, _sigmoid(both @ self.weights["out"] + self.weights["bias"]) - y, 0) / real.sum()
                d_both = d[:, :, None] * self.weights["out"]
                slopes = {"out": np.einsum("tb,tbh->h", d, both), "bias": d.sum(keepdims=True)[0],
                          **self._slopes("f", x, f_trail, d_both[:, :, :HIDDEN]),
                          **self._slopes("b", around, b_trail, d_both[:, :, HIDDEN:][turned, columns])}
                n += 1
                step = rate * 0.1 ** (epoch / epochs) * np.sqrt(1 - 0.999 ** n) / (1 - 0.9 ** n)
                for k, slope in slopes.items():
                    first[k] += 0.1 * (slope - first[k])
                    second[k] += 0.001 * (slope * slope - second[k])
                    self.weights[k] = (self.weights[k] - step * first[k] / (np.sqrt(second[k]) + 1e-8)).astype(np.float32)


def invented_page(texts: list[str], random: np.random.Generator) -> tuple[list[Block], list[int]]:
    """A page with a random layout, and which of its blocks are the article's."""
    blocks, labels = [], []

    def add(root: str, path: str, label: int, most: int) -> None:
        for _ in range(random.integers(1, most + 1)):
            text = texts[random.integers(len(texts))]
            if not label or path.startswith("h"):
                words = text.split()
                text = " ".join(words[:random.integers(1, 15)])
            tokens = tuple(t for t in ("body", *root.split("+"), *path.split("+")) if t)
            linked = len(text) if path.endswith("li") and not label else 0
            blocks.append(Block(tokens, text, linked))
            labels.append(label)

    for path in random.choice(BEFORE, random.integers(0, 4), replace=False):
        add("", path, 0, 6)
    root = str(random.choice(ROOTS))
    for path in random.choice(INSIDE, random.integers(1, 12)):
        add(root, path, 1, 3)
        if random.random() < 0.1:
            add(root, str(random.choice(WITHIN)), 0, 4)
    if random.random() < 0.2:
        add(root, "div+.comments+div+.comment+p", 0, 5)
    for path in random.choice(AFTER, random.integers(0, 4), replace=False):
        add("", path, 0, 6)
    return blocks, labels


def train_labeller(pages: DataFrame, sample_pages: int = 300, invented: int = 900) -> BlockLabeller:
    """Train on at most ``sample_pages`` pages, random by hash, and invented layouts."""
    order = F.xxhash64("page_id", "url").alias("order")
    # Choose by keys alone: every task would send its own first pages otherwise.
    chosen = pages.where("html IS NOT NULL").select(order).distinct().orderBy("order").limit(sample_pages)
    rows = (pages.where("html IS NOT NULL").select("html", order).join(F.broadcast(chosen), "order")
            .orderBy("order").limit(sample_pages).collect())
    found = [b for b in (page_blocks(r["html"]) for r in rows) if b]
    marked = [(b, [int(any(t in ARTICLE for t in x.path) and not any(t in AROUND for t in x.path)) for x in b])
              for b in found if any(t in ARTICLE for x in b for t in x.path)]
    texts = [x.text for b in found for x in b] or ["Some words of text."]
    random = np.random.default_rng(7)
    examples = marked + [invented_page(texts, random) for _ in range(invented)]
    model = BlockLabeller()
    # Very long pages teach no more than their first and last blocks do.
    ends = [(b, y) if len(b) <= 80 else (b[:40] + b[-40:], y[:40] + y[-40:]) for b, y in examples]
    model.train([np.stack([block_vector(x) for x in b]) for b, _ in ends], [np.array(y) for _, y in ends])
    return model


def extract_text(pages: DataFrame, **sample: int) -> DataFrame:
    """The article of each page: page_id, url, text, n_chars.

    Blocks are joined in page order by line feeds. A null or empty page, or one
    without an article, has empty text. Repeated rows each give a row.
    """
    shared = pages.sparkSession.sparkContext.broadcast(train_labeller(pages, **sample).weights)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = BlockLabeller()
        model.weights = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                found = [page_blocks(p.as_py()) for p in part.column(2)]
                texts = [""] * len(found)
                # Pages of like length together, so that little is padded.
                order = sorted((i for i, b in enumerate(found) if b), key=lambda i: len(found[i]))
                for at in range(0, len(order), 32):
                    rows = order[at:at + 32]
                    odds = model.log_odds([np.stack([block_vector(b) for b in found[i]]) for i in rows])
                    for i, scores in zip(rows, odds):
                        texts[i] = "\n".join(b.text for b, s in zip(found[i], scores) if s > 0)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    return (pages.select("page_id", "url", "html").mapInArrow(extract, "page_id bigint, url string, text string")
            .withColumn("n_chars", F.length("text").cast("bigint")))
