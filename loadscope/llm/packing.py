"""Pack documents into token sequences of one length with almost no padding.

Sum-of-squares online packing: a level array counts the partly filled windows
at each fill level, and every document goes to the level that leaves the sum of
the squared counts smallest.  Levels then stay evenly used, so a gap of almost
any size is at hand for the next document.

Every task packs the documents it reads, so nothing is shuffled.  At its end,
and whenever ``max_open`` windows are open, it closes the partly filled windows
by cutting documents from the emptiest into the gaps of the fullest.  The one
window then left is cut into sequences whose lengths are powers of two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from loadscope.llm.texts import bounded
from loadscope.llm.tokens import load_tokenizer, shared_encoder

SCHEMA = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"


class Windows:
    """Partly filled windows of ``size`` tokens; closed ones are handed to ``emit``.

    A piece is (document, start, ids, tokens of the document).
    """

    def __init__(self, size: int, emit, max_open: int = 4096):
        self.size, self.emit, self.max_open = size, emit, max_open
        self.count = np.zeros(size + 1)
        self.count[size] = -0.5  # a full window leaves the sum
        self.at: list[list[list]] = [[] for _ in range(size)]
        self.open = 0

    def add(self, piece: tuple) -> None:
        n = len(piece[2])
        if n == self.size:
            return self.emit([piece])
        held, then = self.count[1 : self.size - n + 1], self.count[n + 1 :]
        change = np.where(held > 0, then - held + 1, np.inf)
        level = len(change) - int(np.argmin(change[::-1]))  # of equals, the fullest
        if change[level - 1] <= self.count[n] + 0.5:
            window = self.at[level].pop()
            self.count[level] -= 1
            self.open -= 1
        else:
            window, level = [], 0
        window.append(piece)
        if level + n == self.size:
            return self.emit(window)
        self.at[level + n].append(window)
        self.count[level + n] += 1
        self.open += 1
        if self.open >= self.max_open:
            self.close(last=False)

    def close(self, last: bool = True) -> None:
        """Fill the fullest windows from the emptiest; with ``last``, end the final one too."""
        windows = [(level, w) for level in range(self.size - 1, 0, -1) for w in self.at[level]]
        self.at = [[] for _ in range(self.size)]
        self.count[: self.size] = 0
        self.open = 0
        first, end = 0, len(windows)
        while first < end - 1:
            level, window = windows[first]
            from_level, source = windows[end - 1]
            doc, start, ids, total = source.pop()
            n = min(self.size - level, len(ids))
            cut = len(ids) - n
            window.append((doc, start + cut, ids[cut:], total))
            if cut:
                source.append((doc, start, ids[:cut], total))
            windows[first], windows[end - 1] = (level + n, window), (from_level - n, source)
            if from_level == n:
                end -= 1
            if level + n == self.size:
                self.emit(window)
                first += 1
        if first < end:
            level, window = windows[first]
            if not last:
                self.at[level].append(window)
                self.count[level] += 1
                self.open = 1
                return
            while level:
                n = 1 << (level.bit_length() - 1)
                level -= n
                part = []
                while n:
                    doc, start, ids, total = window.pop()
                    take = min(n, len(ids))
                    part.append((doc, start, ids[:take], total))
                    if take < len(ids):
                        window.append((doc, start + take, ids[take:], total))
                    n -= take
                self.emit(part)


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 1, max_open: int = 4096) -> DataFrame:
    """Pieces of all documents and their places in sequences of at most ``length`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row per piece: doc_id, start (the document's tokens before the piece),
    ids (unsigned 32-bit, little-endian), doc_tokens, sequence_id and offset.
    Documents longer than a sequence fill whole ones first.

    A null or empty text has its end token alone; repeated rows are packed as
    often as they come; an empty table gives no rows.
    """
    content = load_tokenizer(docs.sparkSession, tokenizer_path)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, rows, held = shared_encoder(content.value), [], 0
        sequence = TaskContext.get().partitionId() << 36

        def emit(window: list) -> None:
            nonlocal sequence, held
            offset = 0
            for doc, start, ids, total in window:
                rows.append((doc, start, ids.tobytes(), total, sequence, offset))
                offset += len(ids)
            held += offset
            sequence += 1

        def done() -> pa.RecordBatch:
            nonlocal held
            kinds = (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)]
            rows.clear()
            held = 0
            return pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])

        windows = Windows(length, emit, max_open)
        for batch in bounded(batches, "text"):
            for doc, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text")), strict=True):
                ids = np.append(ids, np.uint32(end_id))
                for start in range(0, len(ids), length):
                    # A copy, as a view would keep the whole document in memory until its window is full.
                    windows.add((doc, start, ids[start : start + length].copy(), len(ids)))
            if held > 1 << 20:
                yield done()
        windows.close()
        if rows:
            yield done()

    return docs.select("doc_id", "text").mapInArrow(pack, SCHEMA)
