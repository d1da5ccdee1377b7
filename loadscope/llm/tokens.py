"""Token ids of whole texts, by a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import functools
import os
from array import array

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import SparkSession

#: A space followed by more white space or by the end, where words don't take the space before them.
ODD_SPACE = regex.compile(r" (?:\s|\Z)")
#: The pieces that byte-level vocabularies of this family encode one by one.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte: itself if printable, else one from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(others)}


class _Words(dict):
    """Ids, as bytes, of each word with the space before it; encoded when first asked for."""

    def __init__(self, model):
        super().__init__()
        self.model, self.letters = model, _byte_letters()

    def ids(self, piece: str) -> bytes:
        if piece.isascii() and piece.isprintable():  # only the space has another letter
            shown = piece.replace(" ", self.letters[32])
        else:
            shown = piece.encode().decode("latin-1").translate(self.letters)
        return array("I", [t.id for t in self.model.tokenize(shown)]).tobytes()

    def __missing__(self, word: str) -> bytes:
        if word.isalpha():
            found = self.ids(" " + word)
        else:  # its first piece is often a word seen before
            found = b"".join((p[0] == " " and self.get(p[1:])) or self.ids(p) for p in PIECES.findall(" " + word))
        self[word] = found
        return found


class TextEncoder:
    """Encodes texts with a byte-level BPE whose words take the space before them.

    In such a vocabulary a space before a visible character always begins a new
    piece, so a text's ids are those of its words, each with its space, one
    after another.  Words are remembered, up to ``remembered`` of them; texts
    with other runs of spaces, or with a token added to the vocabulary, are
    encoded whole.
    """

    def __init__(self, content: str, remembered: int = 400_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.words = _Words(self.tokenizer.model)
        self.remembered = remembered

    def encode_text(self, text: str | None) -> bytes:
        """Ids of one text as unsigned 32-bit little-endian integers; null counts as empty."""
        if not text:
            return b""
        if ODD_SPACE.search(text) or any(t in text for t in self.added):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if len(self.words) > self.remembered:
            self.words.clear()
        first, *rest = text.split(" ")
        begin = np.array(self.tokenizer.encode(first, add_special_tokens=False).ids, "<u4").tobytes() if first else b""
        return begin + b"".join(map(self.words.__getitem__, rest))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """One array of ids for each text."""
        return [np.frombuffer(self.encode_text(t), "<u4") for t in texts.to_pylist()]


@functools.lru_cache(maxsize=1)
def shared_encoder(content: str) -> TextEncoder:
    """One encoder for all tasks of a Python worker, so that each finds the words of those before it."""
    return TextEncoder(content)


def load_tokenizer(spark: SparkSession, path: str):
    """The tokenizer file's content as a broadcast variable; executors need not see ``path``."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())
