"""Byte-level BPE: encoding by a table of each prefix's last token, and decoding."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the published rank files split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_START = re.compile(r" (?=\S)")
#: Longest piece whose entries may ask for one another; longer ones are filled from the front.
DEEPEST = 400
#: Most words whose encodings a worker keeps.
KEPT_PIECES = 300_000


class Ranks:
    """A vocabulary of byte strings whose ranks are both token ids and merge priorities."""

    def __init__(self, lines: bytes):
        self.of = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}
        self.bytes_of = {rank: token for token, rank in self.of.items()}
        self.longest = max(map(len, self.of))
        self.known: dict[tuple[int, int], bool] = {}
        self._edges: dict[tuple[int, int], list[tuple[bytes, float]]] = {}
        self.pieces = _Pieces(self)

    def merged(self, data: bytes, parts_left: int = 1) -> list[bytes]:
        """``data`` after merging the adjacent pair of lowest rank until none or so many are left."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > parts_left:
            rank, at = min((self.of.get(a + b, math.inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == math.inf:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def edge(self, token: int, side: int) -> list[tuple[bytes, float]]:
        """The parts that stand at one end of a token (0: left, 1: right) while it is merged together,
        each with the rank of the merge that takes it up."""
        if (token, side) not in self._edges:
            whole = self.bytes_of[token]
            halves = self.merged(whole, 2)
            inner = self.edge(self.of[halves[side]], side) if len(halves) == 2 else []
            self._edges[token, side] = [(whole, math.inf)] + [
                (part, min(taken, token)) for part, taken in inner]
        return self._edges[token, side]

    def follows(self, before: int, token: int) -> bool:
        """Whether ``token`` can come right after ``before`` (-1: at the start) in an encoding: no
        merge across their border comes before those that make up the two."""
        if before < 0:
            stable = len(self.merged(self.bytes_of[token])) == 1
        else:
            stable = not any(self.of.get(a + b, math.inf) < taken_a and self.of[a + b] <= taken_b
                             for a, taken_a in self.edge(before, 1) for b, taken_b in self.edge(token, 0))
        if len(self.known) > 2 * KEPT_PIECES:
            self.known.clear()
        self.known[before, token] = stable
        return stable


class PrefixTable:
    """The encoding of one piece as a table: for every prefix the last token of its own encoding.

    That token is unique: of the tokens that end the prefix, only one can follow the last token of
    what is before it. The encoding is read backwards from the end, and an entry is worked out when
    first asked for. Appending bytes leaves all entries as they are, and an edit redoes entries from
    its place until they agree with the old ones again.
    """

    def __init__(self, ranks: Ranks, data: bytes):
        self.ranks, self.data, self.last = ranks, data, [-1] + [None] * len(data)

    def append(self, more: bytes) -> None:
        self.data += more
        self.last += [None] * len(more)

    def replace(self, start: int, end: int, new: bytes) -> int:
        """Puts ``new`` in place of the bytes from start to end; returns the entries worked out."""
        old, edited = self.last[end + 1:], start + len(new)
        self.data = self.data[:start] + new + self.data[end:]
        self.last = self.last[:start + 1] + [None] * (len(self.data) - start)
        agreed = 0
        for at in range(start + 1, len(self.data) + 1):
            token = self.last_token(at)
            agreed = agreed + 1 if at > edited and token == old[at - edited - 1] else 0
            if agreed == self.ranks.longest:  # later entries look back no further than this
                self.last[at + 1:] = old[at - edited:]
                return at - start
        return len(self.data) - start

    def last_token(self, end: int) -> int:
        """The last token of the encoding of the first ``end`` bytes; -1 for none."""
        last = self.last
        if last[end] is None:
            data, ranks = self.data, self.ranks
            for start in range(end - ranks.longest if end > ranks.longest else 0, end):
                token = ranks.of.get(data[start:end])
                if token is not None:
                    before = last[start]
                    if before is None:
                        before = self.last_token(start)
                    fits = ranks.known.get((before, token))
                    if fits or fits is None and ranks.follows(before, token):
                        last[end] = token
                        break
            else:
                raise ValueError("no token ends the prefix: the vocabulary lacks a byte")
        return last[end]

    def tokens(self) -> list[int]:
        if len(self.data) > DEEPEST:
            for end in range(1, len(self.data)):  # each entry then only looks at those before it
                self.last_token(end)
        found, end = [], len(self.data)
        while end:
            token = self.last_token(end)
            found.append(token)
            end -= len(self.ranks.bytes_of[token])
        found.reverse()
        return found


class _Pieces(dict):
    """Encodings (ids as little-endian 32-bit integers) of what stands between spaces, each with the
    space before it; worked out when first asked for."""

    def __init__(self, ranks: Ranks):
        super().__init__()
        self.ranks, self.find = ranks, None

    def encode(self, text: str) -> bytes:
        """Ids of any text, piece by piece."""
        ids = []
        for piece in self.find(text):
            data = piece.encode()
            whole = self.ranks.of.get(data)
            ids += PrefixTable(self.ranks, data).tokens() if whole is None else [whole]
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: str) -> bytes:
        packed = self.encode(" " + word)
        if len(word) <= 64:
            self[word] = packed
        return packed


_loaded: dict[tuple[str, str], Ranks] = {}


def _ranks(lines: bytes, split: str = SPLIT) -> Ranks:
    """The vocabulary, kept with its encoded pieces for all tasks of a worker."""
    key = hashlib.sha256(lines).hexdigest(), split
    if key not in _loaded:
        _loaded[key] = Ranks(lines)
        _loaded[key].pieces.find = regex.compile(split).findall
    return _loaded[key]


def read_ranks(folder: str | None = None, name: str = RANKS_FILE) -> bytes:
    """The rank file ``name`` of ``folder`` (default: the folder TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, ranks: bytes, split: str = SPLIT) -> DataFrame:
    """Encodes every whole text of ``docs``: doc_id and ids (binary: little-endian 32-bit integers).

    Each match of ``split`` is encoded by itself; the pattern must end a match before every space
    that a visible character follows, so that encodings of words can be kept and used again. A NULL text counts as empty and has no ids. Rows
    that repeat are encoded each; other columns are ignored. ``ranks`` is the content of a rank
    file; it has a fixed size and goes to the workers with the task.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _ranks(ranks, split).pieces
        for batch in batches:
            ids = []
            for text in batch.column(1):
                first, *words = WORD_START.split(text.as_py() or "")
                ids.append(pieces.encode(first) + b"".join(map(pieces.__getitem__, words)))
                if len(pieces) > KEPT_PIECES:
                    pieces.clear()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encode, "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Adds to doc_id and ids the bytes they stand for, as column decoded."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = _ranks(ranks).bytes_of.__getitem__
        for batch in batches:
            texts = [b"".join(map(token, np.frombuffer(ids.as_py(), "<u4").tolist())) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                             ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, decoded binary")
