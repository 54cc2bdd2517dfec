"""Main text of web pages, chosen by a recurrent labeller of text blocks.

A page is the sequence of its text blocks. Each block is described by the
elements around it and by its hashed words. A bidirectional LSTM reads the
whole sequence and labels every block as main text or not, so a block is judged
by what surrounds it on the page.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .blocks import Block, blocks_of
from .tasks import Memo, map_batches, slices, texts_of
from .words import word_hashes

PATH_SIZE, WORD_SIZE, HIDDEN = 256, 32, 16
FEATURES = PATH_SIZE + WORD_SIZE + 2
PAGES = 64  # labelled together

# Elements, and words in class names or ids, that surround what is not main text.
SIDE_ELEMENTS = frozenset("nav footer aside form button dialog".split())
SIDE_NAMES = ("ad", "ads", "advert", "banner", "breadcrumb", "comment", "comments", "consent", "cookie", "footer",
              "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "promo",
              "related", "reply", "respond", "share", "sidebar", "social", "sponsor", "subscribe", "toolbar", "widget")
_SIDE = SIDE_ELEMENTS | {f".{n}" for n in SIDE_NAMES}
_MAIN = frozenset(["article", "main", ".article", ".content", ".post", ".entry", ".story"])


def path_features(path: tuple[str, ...]) -> np.ndarray:
    out = np.zeros(PATH_SIZE, np.float32)
    for name in path:
        out[zlib.crc32(name.encode()) % PATH_SIZE] = 1
    return out


def text_features(block: Block) -> np.ndarray:
    """Shares of hashed words, then length and link share."""
    words = word_hashes(block.text) % np.uint64(WORD_SIZE)
    out = np.bincount(words.astype(np.int64), minlength=WORD_SIZE + 2).astype(np.float32) / max(1, len(words))
    out[WORD_SIZE:] = np.log1p(len(block.text)) / 8, block.linked
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """A bidirectional LSTM with a logistic output for each block."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        h = HIDDEN
        self.weights = {}
        for side in "fb":
            self.weights |= {f"w{side}": rng.normal(0, 0.1, (FEATURES, 4 * h)), f"u{side}": rng.normal(0, 0.2, (h, 4 * h)),
                             f"c{side}": np.repeat([0.0, 1.0, 0.0, 0.0], h), f"v{side}": rng.normal(0, 0.2, h)}
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()} | {"o": np.zeros(1, np.float32)}

    def states(self, inputs: np.ndarray, mask: np.ndarray, side: str, trace: list | None = None) -> np.ndarray:
        """Hidden states (time, page, unit) of one direction; inputs are what the blocks add to the gates."""
        u, h = self.weights[f"u{side}"], np.zeros((inputs.shape[1], HIDDEN), np.float32)
        c, out = h, np.zeros((*inputs.shape[:2], HIDDEN), np.float32)
        times = range(len(inputs)) if side == "f" else range(len(inputs) - 1, -1, -1)
        for t in times:
            z = inputs[t] + h @ u
            gates, new = _sigmoid(z[:, :3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN:])
            i, f, o = np.split(gates, 3, 1)
            before = (h, c)
            c = f * c + i * new
            if trace is not None:
                trace.append((t, *before, i, f, o, new, np.tanh(c)))
            h = o * np.tanh(c) * mask[t]
            c = c * mask[t]
            out[t] = h
        return out

    def _gradient(self, trace: list, mask: np.ndarray, out: np.ndarray, side: str) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of the gate inputs and of the recurrent weights, from those of the states."""
        u = self.weights[f"u{side}"]
        inputs, weights = np.zeros((*out.shape[:2], 4 * HIDDEN), np.float32), np.zeros_like(u)
        dh = dc = np.zeros(out.shape[1:], np.float32)
        for t, h, c, i, f, o, new, tanh in reversed(trace):
            dh = (dh + out[t]) * mask[t]
            dc = dc * mask[t] + dh * o * (1 - tanh * tanh)
            dz = np.concatenate((dc * new * i * (1 - i), dc * c * f * (1 - f), dh * tanh * o * (1 - o),
                                 dc * i * (1 - new * new)), 1)
            inputs[t], weights = dz, weights + h.T @ dz
            dh, dc = dz @ u.T, dc * f
        return inputs, weights

    def fit(self, pages: list[tuple[np.ndarray, np.ndarray]], epochs: int = 12, steps: int = 300,
            rate: float = 0.01) -> None:
        """Learn from (features, labels) of whole pages by gradient descent with momentum estimates.

        Few pages are gone through more often, until so many steps are made.
        """
        rng = np.random.default_rng(2)
        pages = sorted(pages, key=lambda p: len(p[1]))
        groups = [pages[k:k + 32] for k in range(0, len(pages), 32)]
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        step = 0
        for _ in range(max(epochs, -(-steps // max(1, len(groups))))):
            for g in rng.permutation(len(groups)):
                step += 1
                for k, d in self._gradients(groups[g]).items():
                    first[k] += 0.1 * (d - first[k])
                    second[k] += 0.01 * (d * d - second[k])
                    scale = np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8
                    self.weights[k] = self.weights[k] - (rate / (1 - 0.9 ** step) * first[k] / scale).astype(np.float32)

    def _gradients(self, pages: list[tuple[np.ndarray, np.ndarray]]) -> dict[str, np.ndarray]:
        steps = max(len(y) for _, y in pages)
        x, y = np.zeros((steps, len(pages), FEATURES), np.float32), np.zeros((steps, len(pages)), np.float32)
        mask = np.zeros((steps, len(pages), 1), np.float32)
        for k, (features, labels) in enumerate(pages):
            x[:len(labels), k], y[:len(labels), k], mask[:len(labels), k] = features, labels, 1
        w, out, traces = self.weights, {}, {"f": [], "b": []}
        states = {s: self.states(x @ w[f"w{s}"] + w[f"c{s}"], mask, s, traces[s]) for s in "fb"}
        error = (_sigmoid(states["f"] @ w["vf"] + states["b"] @ w["vb"] + w["o"]) - y) * mask[..., 0] / mask.sum()
        out["o"] = error.sum(keepdims=True)[0]
        for s in "fb":
            out[f"v{s}"] = np.einsum("tp,tph->h", error, states[s])
            inputs, out[f"u{s}"] = self._gradient(traces[s], mask, error[..., None] * w[f"v{s}"], s)
            out[f"w{s}"] = np.einsum("tpf,tpg->fg", x, inputs, optimize=True)
            out[f"c{s}"] = inputs.sum((0, 1))
        return out

    def label(self, pages: list[list[Block]]) -> list[np.ndarray]:
        """The probability of being main text for each block of each page."""
        if not hasattr(self, "paths"):
            both = np.concatenate((self.weights["wf"], self.weights["wb"]), 1)
            self.rest = both[PATH_SIZE:]
            self.paths = Memo(lambda path: path_features(path) @ both[:PATH_SIZE], limit=20_000)
        out: list[np.ndarray] = [np.zeros(0)] * len(pages)
        order = sorted((k for k, p in enumerate(pages) if p), key=lambda k: len(pages[k]))
        for start in range(0, len(order), PAGES):
            group = order[start:start + PAGES]
            steps = len(pages[group[-1]])
            inputs = np.zeros((steps, len(group), 8 * HIDDEN), np.float32)
            mask = np.zeros((steps, len(group), 1), np.float32)
            for k, page in enumerate(group):
                blocks = pages[page]
                inputs[:len(blocks), k] = (np.array([self.paths[b.path] for b in blocks])
                                           + np.array([text_features(b) for b in blocks]) @ self.rest)
                mask[:len(blocks), k] = 1
            w = self.weights
            forward = self.states(inputs[..., :4 * HIDDEN] + w["cf"], mask, "f")
            backward = self.states(inputs[..., 4 * HIDDEN:] + w["cb"], mask, "b")
            chance = _sigmoid(forward @ w["vf"] + backward @ w["vb"] + w["o"])
            for k, page in enumerate(group):
                out[page] = chance[:len(pages[page]), k]
        return out

    def __getstate__(self):
        return {"weights": self.weights}


def marked_labels(page: list[Block]) -> np.ndarray:
    """Labels from the page's own markup: within its article and no side element.

    On pages that mark no article, all outside the side elements is main text.
    """
    article = any(_MAIN.intersection(b.path) for b in page)
    return np.array([not _SIDE.intersection(b.path) and (not article or bool(_MAIN.intersection(b.path)))
                     and ("header" not in b.path or article) for b in page], np.float32)


def varied(page: list[Block], labels: np.ndarray, rng: np.random.Generator) -> tuple[list[Block], np.ndarray]:
    """The page in another layout: side blocks of other kinds added, and at times its article marked otherwise."""
    blocks = list(zip(page, labels))
    for _ in range(rng.integers(0, 4)):
        element = str(rng.choice(["div", "section", "aside", "form", "header", "ul"]))
        name = str(rng.choice(SIDE_NAMES))
        inside = rng.random() < 0.3
        at = int(rng.integers(0, len(blocks) + 1)) if inside else int(rng.choice([0, len(blocks)]))
        around = ("html", "body", *(("article",) if inside else ()), element, f".{name}")
        texts = [page[int(k)].text for k in rng.integers(0, len(page), rng.integers(1, 5))]
        blocks[at:at] = [(Block((*around, *(("p",) if rng.random() < 0.5 else ())), t, float(rng.random() < 0.3)), 0.0)
                         for t in texts]
    if rng.random() < 0.4:
        other = [("main",), ("div", ".content"), ("div", ".post"), ("section",), ("div",)][rng.integers(0, 5)]
        blocks = [(b._replace(path=tuple(n for name in b.path for n in (other if name == "article" else (name,)))), y)
                  for b, y in blocks]
    return [b for b, _ in blocks], np.array([y for _, y in blocks], np.float32)


def shortened(labels: np.ndarray, longest: int, rng: np.random.Generator) -> np.ndarray:
    """The positions of at most ``longest`` blocks that keep a page's order of main text and side blocks.

    Blocks go from the middle of the longest runs of one label. If the label
    changes too often for that, a part of the page is taken.
    """
    runs = np.split(np.arange(len(labels)), np.flatnonzero(np.diff(labels)) + 1)
    most = longest
    while most > 2 and sum(min(len(r), most) for r in runs) > longest:
        most = most * 3 // 4
    kept = np.concatenate([r if len(r) <= most else np.append(r[:most - most // 2], r[len(r) - most // 2:]) for r in runs])
    start = int(rng.integers(0, max(0, len(kept) - longest) + 1))
    return kept[start:start + longest]


def _examples(page: str, longest: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Features and labels of a page, shortened if need be, and of the same in another layout."""
    blocks = blocks_of(page)
    if not blocks:
        return []
    labels = marked_labels(blocks)
    rng = np.random.default_rng(zlib.crc32(page.encode("utf-8", "replace")))
    kept = shortened(labels, longest, rng)
    blocks, labels = [blocks[k] for k in kept], labels[kept]
    return [(np.array([np.concatenate((path_features(block.path), text_features(block))) for block in b], np.float32), y)
            for b, y in ((blocks, labels), varied(blocks, labels, rng))]


def train(pages: DataFrame, sample_rows: int = 400, longest: int = 150, html_column: str = "html") -> BlockLabeller:
    """Fit a labeller on at most sample_rows different pages, labelled by their own markup and varied in layout.

    The sample is the pages with the smallest hashes, whatever their length. A
    page with more than ``longest`` blocks is shortened to that many. Tasks read
    the pages; only their features are collected. Without pages, the labeller is
    untrained.
    """
    html = F.col(f"`{html_column}`").cast("string")
    hashed = pages.where(F.length(html) > 0).select(F.xxhash64(html).alias("hash"), html.alias("html"))
    smallest = [r.hash for r in hashed.select("hash").distinct().orderBy("hash").limit(sample_rows).collect()]
    chosen = hashed.where(F.col("hash").isin(smallest)).groupBy("hash").agg(F.first("html").alias("html"))

    def describe(batches):
        for batch in slices(batches, 16):
            rows = [(h, k, x.tobytes(), y.astype(np.float32).tobytes())
                    for h, page in zip(batch.column(0).to_pylist(), texts_of(batch, 1))
                    for k, (x, y) in enumerate(_examples(page, longest))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[c] for r in rows], kind) for c, kind in enumerate((pa.int64(), pa.int32(), pa.binary(), pa.binary()))],
                ["hash", "layout", "features", "labels"])

    found = map_batches(chosen, describe, "hash long, layout int, features binary, labels binary").toArrow()
    found = found.sort_by([("hash", "ascending"), ("layout", "ascending")])
    model = BlockLabeller()
    model.fit([(np.frombuffer(x.as_py(), np.float32).reshape(-1, FEATURES), np.frombuffer(y.as_py(), np.float32))
               for x, y in zip(found.column("features"), found.column("labels"))])
    return model


def extract_text(pages: DataFrame, model: BlockLabeller, html_column: str = "html",
                 keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The kept columns, text (the main text, a line per block) and n_chars, a row per page.

    Null, empty and unreadable pages and pages without main text give an empty
    text. Whole pages are read, however long. Repeated pages stay.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)
    rows = pages.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{html_column}`").cast("string").alias("html"))
    names = [*keep, "text", "n_chars"]

    def extract(batches):
        labeller = shared.value
        for batch in slices(batches):
            found = [blocks_of(t) for t in texts_of(batch, len(keep))]
            texts = ["\n".join(b.text for b, p in zip(blocks, chances) if p > 0.5)
                     for blocks, chances in zip(found, labeller.label(found))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string()),
                                              pa.array(map(len, texts), pa.int64())], names)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return map_batches(rows, extract, f"{schema}, text string, n_chars long")
