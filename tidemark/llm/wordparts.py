"""SentencePiece encoding of texts, for models trained by merges (BPE) with byte fallback.

Such a model merges, of all neighbours that form a piece, the pair with the best score, over
and over. Replaying that on a text costs a queue of pairs. But a chain of pieces is the
text's encoding exactly if each two neighbours are the encoding of their own characters. So
the text is read once: from every place the longest piece is tried first, then its shorter
beginnings, and if none goes with the piece before, that piece is taken back. A bit per place
remembers where nothing goes on, so no place is given up twice.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SPACE = "▁"  # how pieces write a space


class Memory(dict):
    """Results of a function of one value, emptied at ``limit`` entries."""

    def __init__(self, function: Callable, limit: int):
        super().__init__()
        self.function = function
        self.limit = limit

    def __missing__(self, value):
        if len(self) >= self.limit:
            self.clear()
        self[value] = result = self.function(value)
        return result


class PieceEncoder:
    """Encodes texts with a SentencePiece model; remembers about ``limit`` words and pairs."""

    def __init__(self, model: bytes, limit: int = 600_000):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        special = [self.model.is_control, self.model.is_unknown, self.model.is_byte]
        self.ids = {self.model.id_to_piece(i): np.int32(i).tobytes()
                    for i in range(self.model.get_piece_size()) if not any(f(i) for f in special)}
        self.score = {piece: self.model.get_score(self.model.piece_to_id(piece)) for piece in self.ids}
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.longest_piece = max(map(len, self.ids))
        # A word ends where no merge goes on: after a letter with something else behind it. The
        # few letters that some piece holds before something else count as signs.
        signs = ""
        while mixed := {found[0][0] for piece in self.ids
                        if (found := re.search(rf"[^\W\d_{signs}][\W\d_{signs}]", piece))}:
            signs += "".join(mixed)
        self.words = re.compile(rf"[\W\d_{signs}]*[^\W\d_{signs}]+|[\W\d_{signs}]+")
        self.known = Memory(lambda word: b"".join(map(self.piece_ids, self.pieces(word))), limit)
        self.after = Memory(lambda last: Memory(lambda piece: self.keeps_apart(last, piece), limit), limit)
        self.shorter = Memory(self.next_shorter, limit)

    def encode(self, text: str) -> bytes:
        """The ids as 32-bit numbers, without begin and end marks."""
        return b"".join(map(self.known.__getitem__, self.words.findall(self.model.normalize(text))))

    def piece_ids(self, piece: str) -> bytes:
        """A piece's id, or those of its bytes for a character that is no piece."""
        if piece not in self.ids:
            self.ids[piece] = b"".join(
                np.int32(self.model.piece_to_id(f"<0x{byte:02X}>")).tobytes() for byte in piece.encode())
        return self.ids[piece]

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text by merging: best score first, the leftmost of equals."""
        parts, never = list(text), float("-inf")
        scores = [self.score.get(a + b, never) for a, b in pairwise(parts)]
        while scores and (best := max(scores)) > never:
            i = scores.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del scores[i]
            if i:
                scores[i - 1] = self.score.get(parts[i - 1] + parts[i], never)
            if i < len(scores):
                scores[i] = self.score.get(parts[i] + parts[i + 1], never)
        return parts

    def keeps_apart(self, last: str, piece: str) -> bool:
        """Whether merging both pieces' characters gives them back; ``last`` may be empty."""
        return self.merged(last + piece) == ([last, piece] if last else [piece])

    def next_shorter(self, piece: str) -> str:
        """The longest beginning that is a piece or one character; empty if there is none."""
        return next((piece[:n] for n in range(len(piece) - 1, 0, -1) if n == 1 or piece[:n] in self.score), "")

    def longest(self, text: str, at: int) -> str:
        """The longest piece that begins at a place, or the character there."""
        for end, piece in self.automaton.iter_long(text, at, min(len(text), at + self.longest_piece)):
            if end - len(piece) + 1 == at:
                return piece
            break
        return text[at:at + 1]

    def pieces(self, text: str) -> list[str]:
        """The pieces of a normalised text."""
        size = len(text)
        goes_on = bytearray(b"\xff") * (size // 8 + 1)
        after, shorter, longest = self.after, self.shorter, self.longest
        found: list[str] = []
        at, fits, piece = 0, after[""], longest(text, 0) if text else ""
        while at < size:
            while piece:
                if fits[piece]:
                    end = at + len(piece)
                    if goes_on[end >> 3] >> (end & 7) & 1:
                        break
                piece = shorter[piece]
            if piece:
                found.append(piece)
                at, fits = end, after[piece]
                piece = longest(text, at) if at < size else ""
            else:
                goes_on[at >> 3] &= ~(1 << (at & 7))
                piece = found.pop()
                at -= len(piece)
                fits = after[found[-1] if found else ""]
        return found


def _model_bytes(df: DataFrame, model_file: str):
    with open(model_file, "rb") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, ids`` of every whole text, as the sentencepiece library encodes it.

    No begin or end mark is added. Null and empty texts have no ids; repeated rows are
    encoded as often as they occur, and an empty table gives no rows. Only ``doc_id`` and
    ``text`` are read. ``model_file`` is read here and sent to the tasks.
    """
    model = _model_bytes(docs, model_file)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model.value)
        for batch in batches:
            ids = [encoder.encode(text.as_py() or "") for text in batch["text"]]
            ends = np.cumsum([0, *map(len, ids)]) // 4
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.ListArray.from_arrays(
                    pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))],
                names=["doc_id", "ids"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        encoded, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, ids`` with the ``text`` that the sentencepiece library decodes the ids to.

    Null ids give an empty text.
    """
    model = _model_bytes(encoded, model_file)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_proto=model.value)
        for batch in batches:
            texts = [processor.decode(ids.values.to_numpy().tolist() if ids.is_valid else [])
                     for ids in batch["ids"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["ids"], pa.array(texts, pa.string())],
                names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decoded, "doc_id long, ids array<int>, text string")
