"""Main text of web pages by a recurrent block labeller.

A page becomes a sequence of text blocks. Each block is described by hashed vectors of its tag path
(names, classes and ids of the elements around it) and of its words. A bidirectional LSTM reads the
whole sequence and marks the blocks of the article, so every decision sees the page around it.

The network is trained on a bounded sample of pages. Blocks inside article or main elements are the
examples of main text; the pages are varied with other container names, headers, sidebars, notices,
forms and comment sections, so that the labeller doesn't hang on one site's markup.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE = 250
PATH, WORD, HIDDEN = 96, 32, 12
INPUT = PATH + WORD + 1
_INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i img ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Open elements that a start tag ends, as authors may leave out their end tags; any block ends a paragraph.
_ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"), "tr": ("td", "th", "tr"), "option": ("option",), "optgroup": ("option", "optgroup")}
_ENDS |= {part: ("td", "th", "tr", "thead", "tbody", "tfoot", "caption", "colgroup") for part in ("thead", "tbody", "tfoot")}
#: Elements that stand deeper count as part of the one at this depth.
_DEPTH = 200
#: Elements that end a drawing whose end tag is missing.
_NOT_DRAWN = r"(?:b|big|blockquote|body|br|center|code|d[dlt]|div|em|embed|h[1-6r]|i|img|li|menu|ol|p|pre|ruby|s|small|span|strike|strong|su[bp]|table|tt|u|ul|var)(?=[\s/>])"
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<svg(?=[\s/>])[^>]*(?:(?<=/)>|(?<!/)>(?:<(?:foreignobject|desc|title)(?=[\s>]).*?</(?:foreignobject|desc|title)\s*>|.)*?(?:</svg\s*>|(?=<""" + _NOT_DRAWN + r""")|\Z))"""
    r"""|<(script|style|template|noscript|title|textarea|select|iframe)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|</?[a-z][^>]*(?:>|\Z)|<[!?][^>]*>""", re.I | re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_CONTAINERS = ("article", "main", ".content", ".post", ".entry", ".article-body", ".story", "#main")
_AROUND = ("header", ".site-header", "#header", "nav", ".menu", ".navbar", "aside", ".sidebar", "#sidebar", "footer", ".footer", ".ad", ".ads", ".advert", ".banner", ".sponsored",
           ".cookie-notice", ".notice", ".cookie", ".popup", "form", ".newsletter", ".subscribe", ".login", ".comments", ".comment", "#comments", ".related", ".share", ".social", ".breadcrumb")

BlockOfPage = tuple[tuple[str, ...], str]


def page_blocks(page: str) -> list[BlockOfPage]:
    """(tag path, text) of every text block in page order; references decoded, white space single.

    What a head may hold has no text once titles, scripts and styles are left out, so its tags, which
    authors may omit, don't matter.
    """
    out, stack, held, at = [], [], [], 0

    def close() -> None:
        text = " ".join(html.unescape("".join(held)).split())
        held.clear()
        if text:
            out.append((tuple(name for _, names in stack for name in names), text))

    for m in _MARKUP.finditer(page):
        held.append(page[at : m.start()])
        at, name = m.end(), (m[3] or "").lower()
        if not name or name == "head" or name in _INLINE:
            continue
        if name == "br":
            held.append(" ")
            continue
        close()
        if m[2]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if depth is not None:
                del stack[depth:]
        elif name not in _VOID and not m[4].endswith("/"):
            while stack and (stack[-1][0] == "p" or stack[-1][0] in _ENDS.get(name, ())):
                stack.pop()
            if len(stack) >= _DEPTH:
                continue
            marks = [f"{'#' if a[0][:2].lower() == 'id' else '.'}{x}" for a in _NAMES.finditer(m[4]) for x in (a[1] or a[2] or a[3] or "").lower().split()]
            stack.append((name, (name, *marks)))
    held.append(page[at:])
    close()
    return out


@lru_cache(maxsize=100_000)
def _slot(name: str, size: int) -> int:
    return zlib.crc32(name.encode("utf-8", "replace")) % size


def vectors(blocks: list[BlockOfPage]) -> np.ndarray:
    """Hashed tag-path and word vectors of a page's blocks, and their length."""
    x = np.zeros((len(blocks), INPUT), np.float32)
    for i, (path, text) in enumerate(blocks):
        for name in path:
            x[i, _slot(name, PATH)] = 1
        words = text.lower().split()
        x[i, PATH : PATH + WORD] = np.bincount([_slot(w, WORD) for w in words], minlength=WORD) / len(words)
        x[i, -1] = np.log1p(len(words)) / 5
    return x


def _examples(pages: list[str], rng: np.random.Generator) -> list[tuple[np.ndarray, np.ndarray]]:
    """Training sequences: every page of up to 80 blocks with an article or main element, as it is and in three varied layouts."""
    out = []
    for page in pages:
        blocks = page_blocks(page)
        main = [("article" in p or "main" in p) and not any(n in _AROUND for n in p) for p, _ in blocks]
        if not any(main) or len(blocks) > 80:
            continue
        out.append((vectors(blocks), np.array(main)))
        for _ in range(3):
            name, varied = _CONTAINERS[rng.integers(len(_CONTAINERS))], []
            for (path, text), m in zip(blocks, main, strict=True):
                varied.append((tuple(name if n in ("article", "main") else n for n in path), text, m))
            for _ in range(rng.integers(2, 8)):
                around, (_, text) = _AROUND[rng.integers(len(_AROUND))], blocks[rng.integers(len(blocks))]
                inner = (("div", around) if around[0] in ".#" else (around,)) + (("p",), ("li",), ("div",), ())[rng.integers(4)]
                path = ("html", "body", *((name,) if rng.random() < 0.3 else ()), *inner)
                at = (0, len(varied), int(rng.integers(len(varied) + 1)))[rng.integers(3)]
                varied[at:at] = [(path, text[: int(rng.integers(10, 400))], False)] * int(rng.integers(1, 4))
            out.append((vectors([v[:2] for v in varied]), np.array([v[2] for v in varied])))
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Labeller:
    """Bidirectional LSTM over padded sequences (blocks, pages, values) with a logistic output."""

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.w = [rng.normal(0, 0.15, (INPUT + HIDDEN + 1, 4 * HIDDEN)).astype(np.float32) for _ in range(2)]
        for w in self.w:
            w[-1, HIDDEN : 2 * HIDDEN] = 1
        self.out = rng.normal(0, 0.1, 2 * HIDDEN + 1).astype(np.float32)

    def _run(self, x: np.ndarray, mask: np.ndarray, w: np.ndarray, keep: list | None = None) -> np.ndarray:
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        given, hs = x @ w[:INPUT] + w[-1], np.empty((*x.shape[:2], HIDDEN), np.float32)
        for t in range(len(x)):
            z, m = given[t] + h @ w[INPUT:-1], mask[t][:, None]
            i, f, o, g = *(_sigmoid(z[:, k * HIDDEN : (k + 1) * HIDDEN]) for k in range(3)), np.tanh(z[:, 3 * HIDDEN :])
            new = f * c + i * g
            if keep is not None:
                keep.append((h, c, i, f, o, g, new))
            c = np.where(m, new, c)
            h = np.where(m, o * np.tanh(new), h)
            hs[t] = h
        return hs

    def probabilities(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        both = np.concatenate([self._run(x, mask, self.w[0]), self._run(x[::-1], mask[::-1], self.w[1])[::-1]], axis=2)
        return _sigmoid(both @ self.out[:-1] + self.out[-1])

    def gradients(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean log loss by back-propagation through both directions."""
        kept: list[list] = [[], []]
        hs = [self._run(x, mask, self.w[0], kept[0]), self._run(x[::-1], mask[::-1], self.w[1], kept[1])]
        both = np.concatenate([hs[0], hs[1][::-1]], axis=2)
        d = (_sigmoid(both @ self.out[:-1] + self.out[-1]) - y) * mask / mask.sum()
        grads = [np.append(np.einsum("tb,tbh->h", d, both), d.sum())]
        back = d[..., None] * self.out[:-1]
        for k, (w, steps) in enumerate(zip(self.w, kept, strict=True)):
            own, xs, ms = (back[..., :HIDDEN], x, mask) if k == 0 else (back[::-1, :, HIDDEN:], x[::-1], mask[::-1])
            dz, dh, dc, last = np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32), 0.0, 0.0, np.zeros_like(w)
            for t in range(len(x) - 1, -1, -1):
                h, c, i, f, o, g, new = steps[t]
                m, dh, tanh = ms[t][:, None], dh + own[t], np.tanh(new)
                cell = (dc + dh * o * (1 - tanh**2)) * m
                dz[t] = np.concatenate([cell * g * i * (1 - i), cell * c * f * (1 - f), dh * m * tanh * o * (1 - o), cell * i * (1 - g**2)], axis=1)
                last[INPUT:-1] += h.T @ dz[t]
                dh, dc = dz[t] @ w[INPUT:-1].T + dh * ~m, cell * f + dc * ~m
            last[:INPUT] = np.tensordot(xs, dz, ([0, 1], [0, 1]))
            last[-1] = dz.sum(axis=(0, 1))
            grads.append(last)
        return grads

    def fit(self, examples: list[tuple[np.ndarray, np.ndarray]], steps: int = 160, pages: int = 40) -> None:
        rng, params = np.random.default_rng(9), [self.out, *self.w]
        moments = [[np.zeros_like(p), np.zeros_like(p)] for p in params]
        for step in range(1, steps + 1):
            chosen = [examples[i] for i in rng.integers(len(examples), size=pages)]
            x, mask = padded([e[0] for e in chosen])
            y = np.zeros(mask.shape, np.float32)
            for b, (_, labels) in enumerate(chosen):
                y[: len(labels), b] = labels
            for p, g, m in zip(params, self.gradients(x, mask, y), moments, strict=True):
                m[0][:], m[1][:] = 0.9 * m[0] + 0.1 * g, 0.99 * m[1] + 0.01 * g * g
                p -= (0.03 if step < steps / 2 else 0.01) * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.99**step)) + 1e-7)


def padded(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sequences side by side (blocks, pages, values), and where each has blocks."""
    lengths = np.array([len(s) for s in sequences])
    x = np.zeros((lengths.max(), len(sequences), INPUT), np.float32)
    for b, s in enumerate(sequences):
        x[: len(s), b] = s
    return x, np.arange(len(x))[:, None] < lengths


def learn(pages: DataFrame, sample: int = SAMPLE) -> Labeller:
    """Train a labeller on `sample` pages, those with the smallest id hashes.

    Where no sampled page has an article or main element, built-in example pages stand in.
    """
    chosen = pages.where(F.col("html").isNotNull()).select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(sample)
    texts = [r["html"] for r in pages.select("page_id", "html").join(F.broadcast(chosen), "page_id").orderBy("page_id").collect()]
    labeller, rng = Labeller(), np.random.default_rng(1)
    examples = _examples(texts, rng) or _examples([f"<body><nav><li>Home<li>News</nav><article><h1>Report {i}</h1><p>{'Some longer text of a report. ' * (i % 7 + 1)}</p></article><footer>Imprint</footer>" for i in range(60)], rng)
    labeller.fit(examples)
    return labeller


def main_texts(pages: list[str], labeller: Labeller) -> list[str]:
    """Main text of every page: its article blocks in page order, joined by line ends."""
    blocks = [page_blocks(p) for p in pages]
    out = [""] * len(pages)
    order = sorted((i for i, b in enumerate(blocks) if b), key=lambda i: len(blocks[i]))
    while order:
        longest = len(blocks[order[-1]])
        take, order = order[-max(1, 12_000 // longest) :], order[: -max(1, 12_000 // longest)]
        main = labeller.probabilities(*padded([vectors(blocks[i]) for i in take])) >= 0.5
        for b, i in enumerate(take):
            out[i] = "\n".join(text for (_, text), m in zip(blocks[i], main[:, b], strict=False) if m)
    return out


def extract(pages: DataFrame, labeller: Labeller) -> DataFrame:
    """`page_id`, `url` and `text` of every page; a null or empty page gives an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                rows = batch.slice(at, 200)
                texts = main_texts([p or "" for p in rows.column("html").to_pylist()], labeller)
                yield pa.RecordBatch.from_arrays([rows.column("page_id"), rows.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string")
