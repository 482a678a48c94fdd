"""Packing tokenised documents into fixed-length training sequences by best-two-fit."""

from __future__ import annotations

import math
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import shared_root

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


# How byte-level vocabularies write bytes that are no printable Latin-1 characters.
_WRITTEN_BYTES = {b: 256 + i for i, b in enumerate([*range(33), *range(127, 161), 173])}


class WordTokenizer:
    """Token ids of texts under a byte-level tokenizer that ignores case and white space.

    Such a tokenizer splits at white space and between letters and other signs, so the ids of
    a text are those of its runs without spaces, in order. Ids are remembered, and plain words
    go straight to the tokenizer's model. The memory is emptied at ``limit`` entries. Texts
    that name a special token have its id there, so they are encoded as a whole.
    """

    def __init__(self, definition: str, limit: int = 1_000_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self.tokenizer.model
        self.limit = limit
        self.known: dict[str, bytes] = {}

    def ids(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        if any(name in text for name in self.special):
            return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        runs = text.replace("\n", " ").split(" ")
        if len(self.known) > self.limit:
            self.known.clear()
        for run in set(runs).difference(self.known):
            self.known[run] = self._run_ids(run)
        return b"".join(map(self.known.__getitem__, runs))

    def _run_ids(self, run: str) -> bytes:
        """Ids of a run without spaces: a word, signs after it, or anything else."""
        word = run.rstrip(".,;:!?")
        plain = word.lower()
        if not plain.isalpha() or not plain.isascii() and max(plain) > "\u024f":
            return _packed(self.tokenizer.encode(run, add_special_tokens=False).ids)
        if plain not in self.known:
            written = plain if plain.isascii() else plain.encode().decode("latin-1").translate(
                _WRITTEN_BYTES)
            self.known[plain] = _packed([token.id for token in self.model.tokenize(written)])
        signs = run[len(word):]
        if signs and signs not in self.known:
            self.known[signs] = self._run_ids(signs)
        return self.known[plain] + self.known.get(signs, b"")


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 4096,
                 end_id: int = 1) -> DataFrame:
    """Each document's token ids plus ``end_id``, cut into pieces of at most ``capacity``.

    Returns ``doc_id, piece, start, length, ids_crc32``: the piece's number, the ids before
    it, its own ids and their checksum. Only longer documents have more than one piece.
    ``tokenizer_file`` is read here and sent to the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_id], dtype="<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(definition.value)
        for batch in batches:
            out: list[tuple] = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = tokenizer.ids(text.as_py() or "") + end
                out += [(doc_id, k, at // 4, len(part) // 4, zlib.crc32(part))
                        for k, at in enumerate(range(0, len(ids), 4 * capacity))
                        for part in [ids[at:at + 4 * capacity]]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), (
                    pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
                if out else [pa.array([], pa.int64())] * 5,
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(pieces, PIECE_SCHEMA)


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each length and its offset there; all lengths are 1 to ``capacity``.

    Each bin is filled with the largest length that fits, again and again. If a gap is
    left, the bin's smallest length makes way for the two unpacked ones that fill the
    widened gap best, when they fill it better.
    """
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    for i in np.argsort(-lengths, kind="stable").tolist():
        waiting[lengths[i]].append(i)
    left = np.array([len(w) for w in waiting])
    present = sum(1 << int(n) for n in np.flatnonzero(left))
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)

    def take(n: int) -> int:
        nonlocal present
        left[n] -= 1
        if not left[n]:
            present &= ~(1 << n)
        return waiting[n].pop()

    number = 0
    while present:
        gap, members = capacity, []
        while (fitting := present & ((2 << gap) - 1)):
            n = fitting.bit_length() - 1
            members.append(take(n))
            gap -= n
        if gap and present.bit_count() and len(members) > 1:
            smallest = int(lengths[members[-1]])
            if pair := _best_pair(left, smallest + gap, smallest):
                out = members.pop()
                members += [take(n) for n in pair]
                waiting[smallest].append(out)
                left[smallest] += 1
                present |= 1 << smallest
        at = 0
        for i in members:
            bins[i], offsets[i] = number, at
            at += int(lengths[i])
        number += 1
    return bins, offsets


def _best_pair(left: np.ndarray, room: int, beat: int) -> tuple[int, int] | None:
    """The two waiting lengths with the largest sum in ``room``, if above ``beat``."""
    sizes = np.flatnonzero(left[:room])
    if not len(sizes):
        return None
    partner = np.searchsorted(sizes, room - sizes, side="right") - 1
    other = np.where(partner >= 0, sizes[partner], 0)
    alone = (other == sizes) & (left[sizes] < 2)
    other = np.where(alone, np.where(partner > 0, sizes[np.maximum(partner - 1, 0)], 0), other)
    total = np.where(other > 0, sizes + other, 0)
    best = int(total.argmax())
    return (int(sizes[best]), int(other[best])) if total[best] > beat else None


def pack(pieces: DataFrame, capacity: int = 4096, group_rows: int = 100_000) -> DataFrame:
    """Pack pieces into as few sequences of ``capacity`` ids as best-two-fit finds.

    Adds ``sequence_id`` and ``offset`` to ``doc_id, piece, start, length, ids_crc32``.
    Pieces are dealt by hash into groups of about ``group_rows``, each packed in one task;
    every group ends with at most a few sequences that are not full. Repeated rows are
    packed as often as they occur; an empty table gives no rows.
    """
    shared_root(pieces.sparkSession)
    pieces = pieces.checkpoint()
    groups = max(1, math.ceil(pieces.count() / group_rows))

    def pack_group(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        bins, offsets = best_two_fit(rows["length"].to_numpy(), capacity)
        return rows.drop_columns("_group").append_column(
            "sequence_id", pa.array((key[0].as_py() << 32) + bins)).append_column("offset", pa.array(offsets))

    dealt = pieces.withColumn(
        "_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    return dealt.groupBy("_group").applyInArrow(
        pack_group, PIECE_SCHEMA + ", sequence_id long, offset long")
