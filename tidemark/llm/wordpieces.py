"""Token counts by greedy longest match, in time linear in the text.

The vocabulary is a trie with failure links. When no longer piece matches, the link leads
to the state that is left after the longest pieces so far are cut off, and says how many
those are; so pieces are counted without being built and no byte is read twice.
"""

from __future__ import annotations

import json
import re
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

END = 256  # follows the last byte of a word
_WORD = re.compile(r"[^\W\d_]+|\d|(?:[^\w\s]|_)+")


def read_vocabulary(path: str) -> list[tuple[int, ...]]:
    """Pieces of a byte-level vocabulary file as byte values; END marks a word's end.

    The file writes each byte as one character: printable ones as themselves, the others as
    the characters from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    with open(path, encoding="utf-8") as f:
        definition = json.load(f)
    special = {token["content"] for token in definition.get("added_tokens", [])}
    return [tuple(byte[c] for c in piece.removesuffix("</w>")) + (END,) * piece.endswith("</w>")
            for piece in definition["model"]["vocab"] if piece not in special]


class PieceCounter:
    """Counts the longest-match pieces of words over a vocabulary of byte sequences."""

    def __init__(self, pieces: Iterable[tuple[int, ...]]):
        self.next: list[dict[int, int]] = [{}]
        is_piece = [False]
        for piece in pieces:
            at = 0
            for b in piece:
                if b not in self.next[at]:
                    self.next[at][b] = len(self.next)
                    self.next.append({})
                    is_piece.append(False)
                at = self.next[at][b]
            is_piece[at] = at > 0
        # link[s]: the state after cutting off the longest pieces at the front of s, or -1
        # when none fits; cut[s]: how many those are.
        self.link, self.cut = [-1] * len(self.next), [0] * len(self.next)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for b, state in self.next[parent].items():
                queue.append(state)
                if is_piece[state]:
                    self.link[state], self.cut[state] = 0, 1
                    continue
                at, cut = self.link[parent], self.cut[parent]
                while at >= 0 and b not in self.next[at]:
                    cut += self.cut[at]
                    at = self.link[at]
                if at >= 0:
                    self.link[state], self.cut[state] = self.next[at][b], cut

    def count(self, word: bytes) -> int:
        """Pieces of one word; a word that the vocabulary can't spell is one unknown piece."""
        at = pieces = 0
        for b in (*word, END):
            while b not in self.next[at]:
                pieces += self.cut[at]
                at = self.link[at]
                if at < 0:
                    return 1
            at = self.next[at][b]
        while at > 0:
            pieces += self.cut[at]
            at = self.link[at]
        return pieces if at == 0 else 1


def count_pieces(docs: DataFrame, vocabulary_file: str, remember: int = 300_000) -> DataFrame:
    """``doc_id, n_words, n_tokens`` of every whole text, one row per document.

    The text is taken in lower case; words are runs of letters, single digits and runs of
    other signs. A null or blank text has none. Counts of up to ``remember`` words are kept
    for reuse within a task. ``vocabulary_file`` is read here and sent to the tasks.
    """
    pieces = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_file))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, known = PieceCounter(pieces.value), {}
        for batch in batches:
            n_words, n_tokens = [], []
            for value in batch["text"]:
                words = _WORD.findall((value.as_py() or "").lower())
                if len(known) > remember:
                    known.clear()
                for word in set(words).difference(known):
                    known[word] = counter.count(word.encode())
                n_words.append(len(words))
                n_tokens.append(sum(map(known.__getitem__, words)))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n_words, pa.int64()), pa.array(n_tokens, pa.int64())],
                names=["doc_id", "n_words", "n_tokens"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        count, "doc_id long, n_words long, n_tokens long")
