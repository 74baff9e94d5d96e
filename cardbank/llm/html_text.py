"""Main text of web pages: a recurrent network labels every text block in view of the whole page.

A page becomes the sequence of its text blocks. Each block is described by its tag path (names,
classes and ids of the elements around it) and its words, both hashed, and a bidirectional LSTM
decides which blocks belong to the article. It is trained on generated pages whose blocks are
labelled by construction.
"""

from __future__ import annotations

import random
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

PATH_SIZE, WORD_SIZE, HIDDEN = 192, 16, 16
INPUT = PATH_SIZE + WORD_SIZE + 2
#: Blocks of a batch of pages, padding included.
BATCH_BLOCKS = 1 << 14

HIDDEN_TAGS = {"script", "style", "noscript", "template", "title", "head", "svg", "iframe", "object",
               "select", "textarea", "button"}
INLINE_TAGS = {"a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "data", "dfn", "em", "font", "i", "img",
               "ins", "del", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup",
               "time", "tt", "u", "var", "wbr"}
VOID_TAGS = {"area", "base", "basefont", "bgsound", "br", "col", "embed", "hr", "img", "input", "link", "meta",
             "source", "track", "wbr"}
#: Elements that can stand in a head, whose end may be left out: text and any other element close it.
HEAD_TAGS = {"base", "basefont", "bgsound", "link", "meta", "noframes", "noscript", "script", "style", "template",
             "title"}
#: Tags whose end may be left out: the next one of the group closes them.
CLOSED_BY = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"},
             "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"},
             "option": {"option"}}
#: Elements that end a paragraph left open.
AFTER_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header "
    "hgroup hr main menu nav ol p pre search section table ul".split())
_NAME = re.compile(r"[a-z]+")


class Blocks(HTMLParser):
    """Collects ``(tag path, text, linked characters)`` of every text block in page order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[tuple[str, ...], str, int]] = []
        #: Tag, names and whether it hides its text.
        self._open: list[tuple[str, tuple[str, ...], bool]] = []
        self._counts: dict[str, int] = {}
        self._hidden = 0
        self._text: list[str] = []
        self._linked = 0

    def _flush(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            path = tuple(n for tag, names, _ in self._open if tag not in INLINE_TAGS for n in names)
            self.found.append((path, text, self._linked))
        self._text, self._linked = [], 0

    def _close(self, depth: int) -> None:
        for tag, _, hides in self._open[depth:]:
            self._hidden -= hides
            self._counts[tag] -= 1
        del self._open[depth:]

    def _leave_head(self) -> None:
        if self._open and self._open[-1][0] == "head":
            self._close(len(self._open) - 1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD_TAGS:
            self._leave_head()
        if tag not in INLINE_TAGS:
            self._flush()
            if tag != "p" or self._counts.get("p"):
                for depth in range(len(self._open) - 1, -1, -1):
                    if self._open[depth][0] in CLOSED_BY.get(tag, {"p"} if tag in AFTER_PARAGRAPH else set()):
                        self._close(depth)
                    elif self._open[depth][0] not in INLINE_TAGS:
                        break
        elif tag == "br":
            self._text.append(" ")
        if tag in VOID_TAGS:
            return
        named = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
        # A form inside an article is no part of it; one around the whole page hides nothing.
        hides = tag in HIDDEN_TAGS or tag == "form" and bool(self._counts.get("article") or self._counts.get("main"))
        self._open.append((tag, (f"<{tag}>", *_NAME.findall(named)), hides))
        self._counts[tag] = self._counts.get(tag, 0) + 1
        self._hidden += hides

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE_TAGS:
            self._flush()
        if self._counts.get(tag):
            depth = len(self._open) - 1
            while self._open[depth][0] != tag:
                depth -= 1
            self._close(depth)

    def handle_data(self, data: str) -> None:
        if self._hidden and data.strip():
            self._leave_head()
        if not self._hidden:
            self._text.append(data)
            if self._counts.get("a"):
                self._linked += len(data)

    def close(self) -> None:
        super().close()
        self._flush()


def text_blocks(html: str | None) -> list[tuple[tuple[str, ...], str, int]]:
    parser = Blocks()
    parser.feed(html or "")
    parser.close()
    return parser.found


@lru_cache(maxsize=20_000)
def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    """Which hashed names the tag path holds, each with a sign."""
    out = np.zeros(PATH_SIZE)
    for name in set(path):
        code = zlib.crc32(name.encode())
        out[code % PATH_SIZE] += 1 if code & (1 << 20) else -1
    return out


@lru_cache(maxsize=200_000)
def _word_bucket(word: str) -> int:
    return zlib.crc32(word.encode("utf-8", "replace")) % WORD_SIZE


def block_vectors(blocks: list[tuple[tuple[str, ...], str, int]]) -> np.ndarray:
    out = np.empty((len(blocks), INPUT))
    for i, (path, text, linked) in enumerate(blocks):
        words = text.lower().split()
        counts = np.bincount([_word_bucket(w) for w in words], minlength=WORD_SIZE)
        out[i, :PATH_SIZE] = _path_vector(path)
        out[i, PATH_SIZE:-2] = counts / (len(words) + 8)
        out[i, -2:] = np.log1p(len(text)) / 5, min(1.0, linked / len(text))
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Labeller:
    """A bidirectional LSTM over the blocks of a page with a logistic output for each."""

    def __init__(self, rng: np.random.Generator) -> None:
        def weights(*shape: int) -> np.ndarray:
            return rng.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)
        self.params = {f"{side}{part}": value for side in "fb" for part, value in (
            ("x", weights(INPUT, 4 * HIDDEN)), ("h", weights(HIDDEN, 4 * HIDDEN)), ("c", np.zeros(4 * HIDDEN, np.float32)))}
        for side in "fb":
            self.params[f"{side}c"][HIDDEN:2 * HIDDEN] = 1
        self.params |= {"out": weights(2 * HIDDEN), "bias": np.zeros(1, np.float32)}

    def _run(self, side: str, x: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, list]:
        """States after each step of one direction; masked steps change nothing."""
        given = x @ self.params[f"{side}x"] + self.params[f"{side}c"]
        h = c = np.zeros((x.shape[0], HIDDEN), np.float32)
        states, kept = np.empty((*x.shape[:2], HIDDEN), np.float32), []
        for t in range(x.shape[1]) if side == "f" else range(x.shape[1] - 1, -1, -1):
            gates = given[:, t] + h @ self.params[f"{side}h"]
            i, f, o = np.split(_sigmoid(gates[:, :3 * HIDDEN]), 3, axis=1)
            g, m = np.tanh(gates[:, 3 * HIDDEN:]), mask[:, t, None]
            new = f * c + i * g
            kept.append((t, h, c, i, f, o, g, new, m))
            h, c = np.where(m, o * np.tanh(new), h), np.where(m, new, c)
            states[:, t] = h
        return states, kept

    def probabilities(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        both = np.concatenate([self._run(side, x, mask)[0] for side in "fb"], axis=2)
        return _sigmoid(both @ self.params["out"] + self.params["bias"])

    def gradients(self, x: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the log loss, averaged by page, by backpropagation through time."""
        runs = {side: self._run(side, x, mask) for side in "fb"}
        both = np.concatenate([runs[side][0] for side in "fb"], axis=2)
        error = (_sigmoid(both @ self.params["out"] + self.params["bias"]) - labels) * mask
        error = (error / (mask.sum(axis=1, keepdims=True) * len(mask))).astype(np.float32)
        out = {"out": np.einsum("bt,bth->h", error, both), "bias": np.array([error.sum()])}
        for n, side in enumerate("fb"):
            from_out = error[:, :, None] * self.params["out"][n * HIDDEN:(n + 1) * HIDDEN]
            dx, dh_in = np.zeros_like(self.params[f"{side}x"]), np.zeros_like(self.params[f"{side}h"])
            dc_in, dh, dc = np.zeros(4 * HIDDEN, np.float32), 0.0, 0.0
            for t, h, c, i, f, o, g, new, m in reversed(runs[side][1]):
                dh = dh + from_out[:, t]
                tanh = np.tanh(new)
                d_new = np.where(m, dc + dh * o * (1 - tanh ** 2), 0)
                gates = np.concatenate([d_new * g * i * (1 - i), d_new * c * f * (1 - f),
                                        np.where(m, dh * tanh, 0) * o * (1 - o), d_new * i * (1 - g ** 2)], axis=1)
                dx += x[:, t].T @ gates
                dh_in += h.T @ gates
                dc_in += gates.sum(axis=0)
                dh = np.where(m, gates @ self.params[f"{side}h"].T, dh)
                dc = np.where(m, d_new * f, dc)
            out |= {f"{side}x": dx, f"{side}h": dh_in, f"{side}c": dc_in}
        return out


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    x = np.zeros((len(pages), max(map(len, pages)), INPUT), np.float32)
    mask = np.zeros(x.shape[:2], bool)
    for i, page in enumerate(pages):
        x[i, :len(page)] = page
        mask[i, :len(page)] = True
    return x, mask


#: Elements that surround article text and other text on generated pages.
MAIN = ("<article>", "<main>", '<div class="article-body">', '<div class="post-content">',
        '<div id="content">', '<section class="entry">', '<div class="story text">')
OTHER = ("<nav>", "<header>", "<footer>", "<aside>", "<form>", '<div class="ad">', '<div class="ads banner">',
         '<div class="sidebar">', '<div id="menu">', '<ul class="nav">', '<div class="cookie-notice">',
         '<div class="comments">', '<section id="comments">', '<div class="related">', '<div class="share">',
         '<div class="breadcrumbs">', '<div class="newsletter promo">', '<div id="header">', '<div id="footer">',
         '<div class="advert sponsored">', '<div role="navigation">', '<div role="banner">', '<p class="notice">')
PLAIN = ("<div>", "<section>", '<div class="row">', '<div class="wrap">', '<div id="page">')


def generated_page(rng: random.Random) -> tuple[str, list[bool]]:
    """A page of random letters and the label of each of its blocks."""
    labels: list[bool] = []

    def words(most: int) -> str:
        own = ["".join(rng.choices("aeiounrstlchdm", k=rng.randint(1, 9))) for _ in range(rng.randint(1, most))]
        return " ".join(own[:1] * len(own) if rng.random() < 0.1 else own)

    def inside(opening: str, body: str) -> str:
        return f"{opening}{body}</{re.match('<([a-z0-9]+)', opening)[1]}>"

    def block(main: bool) -> str:
        labels.append(main)
        if main:
            tag = rng.choice(("p", "p", "p", "p", "h1", "h2", "h3", "li", "blockquote", "pre", "td", "div"))
            return f"<{tag}>{words(rng.choice((3, 80, 80)))}</{tag}>"
        text = words(rng.choice((2, 4, 12, 40)))
        return rng.choice((f"<li><a href='/'>{text}</a></li>", f"<p>{text}</p>", f"<div>{text}</div>",
                           f"<h3>{text}</h3>", f"<span>{text}</span><hr>"))

    def other(most: int) -> str:
        return "".join(inside(rng.choice(OTHER), "".join(block(False) for _ in range(rng.randint(1, 7))))
                       for _ in range(rng.randint(0, most)))

    def article() -> str:
        parts = []
        if rng.random() < 0.7:
            labels.append(True)
            parts.append(f"<h1>{words(rng.choice((2, 12)))}</h1>")
        for _ in range(rng.choice((1, 2, 4, 8, 20))):
            times = rng.choice((1,) * 20 + (12,))
            parts.append(block(True) * times)
            labels.extend([True] * (times - 1))
            if rng.random() < 0.06:
                parts.append(other(1))
        return inside(rng.choice(MAIN), "".join(parts))
    page = other(4) + (article() if rng.random() < 0.97 else "") + other(4)
    for _ in range(rng.randint(0, 2)):
        page = inside(rng.choice(PLAIN), page)
    return f"<html><head><title>{words(8)}</title></head><body>{page}</body></html>", labels


@lru_cache(maxsize=1)
def train(pages: int = 1500, steps: int = 600, batch: int = 32, rate: float = 0.02) -> Labeller:
    """Fit the labeller on generated pages with Adam; the same weights every time."""
    source, rng = random.Random(1), np.random.default_rng(1)
    data = []
    while len(data) < pages:
        html, labels = generated_page(source)
        blocks = text_blocks(html)
        if blocks and len(blocks) == len(labels):
            data.append((block_vectors(blocks), np.array(labels, float)))
    data.sort(key=lambda page: len(page[0]))
    model = Labeller(rng)
    mean = {k: np.zeros_like(v) for k, v in model.params.items()}
    square = {k: np.zeros_like(v) for k, v in model.params.items()}
    for step in range(1, steps + 1):
        start = int(rng.integers(0, len(data) - batch + 1))
        x, mask = _padded([v for v, _ in data[start:start + batch]])
        labels = np.zeros(mask.shape, np.float32)
        labels[mask] = np.concatenate([own for _, own in data[start:start + batch]])
        for k, g in model.gradients(x, mask, labels).items():
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g ** 2
            model.params[k] -= rate * (1 - step / (steps + 1)) * (mean[k] / (1 - 0.9 ** step)) / (
                np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)
    return model


def main_texts(pages: list[str | None], model: Labeller) -> list[str]:
    """The article text of each page: its blocks in page order, one to a line."""
    blocks = [text_blocks(html) for html in pages]
    order = sorted((i for i, own in enumerate(blocks) if own), key=lambda i: len(blocks[i]))
    out = [""] * len(pages)
    while order:
        size = max(1, BATCH_BLOCKS // len(blocks[order[-1]]))
        own, order = order[-size:], order[:-size]
        chance = model.probabilities(*_padded([block_vectors(blocks[i]) for i in own]))
        for i, row in zip(own, chance):
            out[i] = "\n".join(text for (_, text, _), p in zip(blocks[i], row) if p >= 0.5)
    return out


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Every row of ``pages`` as ``(page_id, url, text)``.

    A null page, one without text and one without an article give an empty
    text. Other columns are ignored.
    """
    model = train()

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["page_id", "url"]].assign(text=main_texts(batch["html"].tolist(), model))
    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInPandas(
        extract, f"page_id {kind}, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every crawled page and its length in code points."""
    return extract_main_text(spark.read.parquet(f"{folder}/pages.parquet")) \
        .selectExpr("page_id", "url", "text", "cast(char_length(text) as long) as n_chars")
