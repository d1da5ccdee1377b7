"""Extract the main text of web pages.

A page is a chain of text blocks, the leaves of its element tree.  A
linear-chain conditional random field labels each as main text or not, from the
elements above it and from the text itself, and from the labels beside it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loadscope.llm.texts import bounded

#: Elements that stand in a line of text and don't end its block.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr br".split())
#: Formulas stand in a line too; annotations repeat them in another notation and aren't shown.
INLINE |= set("math mi mn mo ms mtext mrow mfrac msqrt mroot mstyle msup msub msubsup munder mover munderover mpadded semantics annotation annotation-xml".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never text of the page.
SILENT = set("script style title template noscript svg annotation annotation-xml iframe object canvas audio video select textarea button".split())
#: An opening tag ends an open element of these kinds.
ENDS = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "tr": {"td", "th", "tr", "p"}, "option": {"option"}}
#: No end tag or implied end reaches out of these.
SCOPES = set("table ul ol dl article section aside nav header footer form main body html".split())
NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Block:
    text: str
    path: tuple[str, ...]
    linked: int


class Blocks(HTMLParser):
    """Collects the text blocks of a page in order; unclosed and crossed tags are tolerated."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str]] = []  # tag, and what the model sees of it
        self.found: list[Block] = []
        self.parts: list[str] = []
        self.silent = self.links = self.linked = 0

    def end_block(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                self.found.append(Block(text, tuple(seen for tag, seen in self.open if tag not in INLINE), self.linked))
            self.parts, self.linked = [], 0

    def leave(self, depth: int) -> None:
        for tag, _ in self.open[depth:]:
            self.silent -= tag in SILENT
            self.links -= tag == "a"
        del self.open[depth:]

    def handle_starttag(self, tag: str, attributes: list) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag in INLINE or tag in VOID:
            if tag == "hr":
                self.end_block()
            if tag in VOID:
                return
        else:
            self.end_block()
            ends = ENDS.get(tag, {"p"})
            for depth in range(len(self.open) - 1, -1, -1):
                if self.open[depth][0] in ends:
                    self.leave(depth)
                    ends = ends - {"p"} if tag in ENDS else set()
                elif self.open[depth][0] in SCOPES:
                    break
        names = " ".join(value for key, value in attributes if key in ("class", "id", "role") and value)
        self.open.append((tag, f"{tag} {names}" if names else tag))
        self.silent += tag in SILENT
        self.links += tag == "a"

    def handle_startendtag(self, tag: str, attributes: list) -> None:
        self.handle_starttag(tag, attributes)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] == tag:
                return self.leave(depth)
            if self.open[depth][0] in SCOPES and tag not in SCOPES:
                return None
        return None

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.parts.append(data)
            if self.links:
                self.linked += len(data.strip())


def text_blocks(html: str | None) -> list[Block]:
    parser = Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.found


def path_features(path: tuple[str, ...]) -> set[str]:
    """Tags above a block, and the words in their classes and ids."""
    found = {"always"}
    for i, seen in enumerate(reversed(path)):
        tag, _, names = seen.partition(" ")
        found.add(f"in {tag}")
        if i == 0:
            found.add(f"block {tag}")
        found.update(f"named {w.lower()}" for w in NAME.findall(names))
    return found


def text_features(block: Block) -> set[str]:
    n = block.text.count(" ") + 1
    share = block.linked / len(block.text)
    return {
        f"words {min(n.bit_length(), 7)}",
        "links " + ("none" if share == 0 else "few" if share < 0.4 else "most"),
        "sentence" if block.text[-1] in ".!?…\"”»" else "no sentence",
        f"marks {min(3, block.text.count('. ') + block.text.count(', '))}",
    }


@dataclass
class MainTextModel:
    """Weights for main text against other, and for each step between two labels."""

    weights: dict[str, float] = field(default_factory=dict)
    steps: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    paths: dict[tuple, float] = field(default_factory=dict, repr=False)

    def scores(self, blocks: list[Block]) -> list[float]:
        get = self.weights.get
        found = []
        for b in blocks:
            above = self.paths.get(b.path)
            if above is None:
                if len(self.paths) > 20_000:
                    self.paths.clear()
                above = self.paths[b.path] = sum(get(f, 0.0) for f in path_features(b.path))
            found.append(above + sum(get(f, 0.0) for f in text_features(b)))
        return found

    def decode(self, blocks: list[Block]) -> list[int]:
        """The likeliest labels of all blocks together, by Viterbi."""
        (aa, ab), (ba, bb) = self.steps.tolist()
        a = b = 0.0
        back = []
        for i, score in enumerate(self.scores(blocks)):
            if i:
                back.append((b + ba > a + aa, b + bb >= a + ab))
                a, b = max(a + aa, b + ba), max(a + ab, b + bb)
            b += score
        label = int(b >= a)
        labels = [label]
        for choice in reversed(back):
            label = int(choice[label])
            labels.append(label)
        return labels[::-1] if blocks else []


def train(pages: list[tuple[str, list[int]]], rounds: int = 6, rate: float = 0.3, decay: float = 1e-4) -> MainTextModel:
    """Fit on pages and the labels (1: main text) of their text blocks, by gradient steps on the likelihood of whole label chains."""
    model = MainTextModel()
    seen = [([path_features(b.path) | text_features(b) for b in text_blocks(html)], labels) for html, labels in pages]
    squares: dict[str, float] = {}
    for _ in range(rounds):
        for features, labels in seen:
            if len(features) != len(labels):
                raise ValueError(f"{len(labels)} labels for {len(features)} text blocks")
            n = len(features)
            own = np.zeros((n, 2))
            own[:, 1] = [sum(model.weights.get(f, 0.0) for f in fs) for fs in features]
            ahead, behind = np.zeros((n, 2)), np.zeros((n, 2))
            ahead[0] = own[0]
            for i in range(1, n):
                ahead[i] = own[i] + np.logaddexp(*(ahead[i - 1][:, None] + model.steps))
            for i in range(n - 2, -1, -1):
                behind[i] = np.logaddexp(*(model.steps + own[i + 1] + behind[i + 1]).T)
            total = np.logaddexp(*ahead[-1])
            chance = np.exp(ahead[:, 1] + behind[:, 1] - total)
            for fs, p, label in zip(features, chance, labels, strict=True):
                for f in fs:
                    w = model.weights.get(f, 0.0)
                    slope = label - p - decay * w
                    squares[f] = squares.get(f, 1.0) + slope * slope
                    model.weights[f] = w + rate * slope / squares[f] ** 0.5
            if n > 1:
                pairs = np.exp(ahead[:-1, :, None] + model.steps + (own + behind)[1:, None, :] - total).sum(axis=0)
                actual = np.zeros((2, 2))
                np.add.at(actual, (labels[:-1], labels[1:]), 1)
                model.steps += 0.1 * rate * (actual - pairs) / n
    return model


def extract_main_text(pages: DataFrame, model: MainTextModel) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every whole page, one row for each row.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.
    Character references are decoded, white space within a block is one space,
    and blocks are joined by line feeds.  A null or empty page, or one without
    main text, gets an empty text.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "html"):
            texts = []
            for html in batch.column("html").to_pylist():
                blocks = text_blocks(html)
                texts.append("\n".join(b.text for b, label in zip(blocks, shared.value.decode(blocks), strict=True) if label))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string")
