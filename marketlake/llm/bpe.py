"""Byte-level BPE encoding by dynamic programming over prefixes.

The encoding of a byte string's prefix ends in exactly one token, and two tokens
may stand side by side only if encoding their joined bytes gives the same two
tokens back. So one pass stores each prefix's last token: the only vocabulary
entry ending there that fits the last token of the prefix before it. Appending
bytes extends the table, and an edit recomputes it from the edited byte on.

A text is cut by the split pattern into pieces that are encoded by themselves. The
different pieces of many texts fill their tables together, one array step for all.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from marketlake.sources.tables import read_table

SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
NEVER = 1 << 60
# Pieces kept with their ids by one worker, and letters of text split at a time.
KEPT_PIECES, SPLIT_LETTERS = 1 << 18, 1 << 20
# Longer pieces are encoded one by one; shorter ones, this many together.
LONG_PIECE, TOGETHER = 64, 1 << 14


class Vocabulary:
    """Token ranks, which are the token ids, with the test of which tokens may be
    neighbours."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        size = max(ranks.values()) + 1
        self.tokens = [b""] * size
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.longest = max(map(len, ranks))
        self.sizes = np.array(list(map(len, self.tokens)))
        # The two parts whose merge made a token; -1 for single bytes.
        self.halves = np.full((size, 2), -1, dtype=np.int64)
        self.reachable = self.sizes == 1
        joined = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left = ranks.get(token[:cut])
                right = ranks.get(token[cut:]) if left is not None else None
                if right is not None:
                    joined[left * size + right] = rank
            parts = self.merge(token, rank) if len(token) > 1 else []
            if len(parts) == 2:
                self.halves[rank] = ranks[parts[0]], ranks[parts[1]]
                self.reachable[rank] = True
        self.pairs = np.array(sorted(joined), dtype=np.int64)
        self.pair_ranks = np.array([joined[k] for k in self.pairs.tolist()] + [NEVER], dtype=np.int64)
        nodes: dict[bytes, int] = {b"": 0}
        edges = []
        for token in ranks:
            for end in range(1, len(token) + 1):
                if token[:end] not in nodes:
                    nodes[token[:end]] = len(nodes)
                    edges.append((nodes[token[: end - 1]], token[end - 1], nodes[token[:end]]))
        self.edges = np.array(edges, dtype=np.int32)
        self.ending = np.array([ranks.get(prefix, -1) for prefix in nodes], dtype=np.int64)
        self._grow_trie()

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name not in ("ranks", "row", "child")}

    def __setstate__(self, state: dict) -> None:
        vars(self).update(state)
        self.ranks = {token: rank for rank, token in enumerate(self.tokens) if token}
        self._grow_trie()

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        with open(path, "rb") as lines:
            return cls({base64.b64decode(t): int(r) for t, r in (line.split() for line in lines if line.strip())})

    def _grow_trie(self) -> None:
        """``child[row[node], byte]`` is the node after a byte, or -1; ``ending[node]``
        is the token that ends there, or -1. Nodes without children share row 0."""
        before, byte, after = self.edges.T
        self.row = np.zeros(len(self.ending), dtype=np.int64)
        inner = np.unique(before)
        self.row[inner] = np.arange(1, len(inner) + 1)
        self.child = np.full((len(inner) + 1, 256), -1, dtype=np.int32)
        self.child[self.row[before], byte] = after

    def merge(self, data: bytes, before: int = NEVER) -> list[bytes]:
        """Merge a short byte string by ranks under ``before``, lowest first and
        leftmost on ties."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank >= before:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def fits(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether encoding the joined bytes keeps two tokens apart, for many pairs.

        Walks back in time: the later of the two merges that touch the boundary is
        undone, and the parts then touching it must not have had an earlier merge
        of their own.
        """
        good = self.reachable[right].copy()
        pair = np.flatnonzero(good)
        left, right = left[pair], right[pair]
        before = np.full(len(pair), NEVER)
        while len(pair):
            keys = left * len(self.tokens) + right
            at = np.searchsorted(self.pairs, keys)
            known = self.pairs[np.minimum(at, len(self.pairs) - 1)] == keys
            merged = self.pair_ranks[np.where(known, at, -1)] < before
            good[pair[merged]] = False
            a, b = self.halves[left, 1], self.halves[right, 0]
            going = ~merged & ((a >= 0) | (b >= 0))
            pair, left, right, a, b = pair[going], left[going], right[going], a[going], b[going]
            # Of equal merges the left one comes first, so a boundary merge of the
            # same rank as the right token's beats it.
            undo_left = (b < 0) | ((a >= 0) & (left > right))
            before = np.where(undo_left, left, right + 1)
            left, right = np.where(undo_left, a, left), np.where(undo_left, right, b)
        return good

    def encode_pieces(self, pieces: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Every piece with its token ids, as the bytes of 32-bit numbers."""
        short = sorted((p for p in pieces if len(p) <= LONG_PIECE), key=len)
        for begin in range(0, len(short), TOGETHER):
            yield from self._encode_together(short[begin : begin + TOGETHER])
        for piece in pieces:
            if len(piece) > LONG_PIECE:
                yield piece, np.array(PrefixEncoding(self, piece).ids(), dtype=np.int32).tobytes()

    def _encode_together(self, pieces: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        width = len(pieces[-1])
        data = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), dtype=np.uint8).reshape(-1, width)
        sizes = np.array(list(map(len, pieces)))
        last = np.full((len(pieces), width + 1), -1, dtype=np.int64)
        for start in range(width):
            # All tokens from here on, by a walk down the trie.
            rows = np.flatnonzero(sizes > start)
            node = np.zeros(len(rows), dtype=np.int64)
            for end in range(start + 1, width + 1):
                node = self.child[self.row[node], data[rows, end - 1]]
                going = (node >= 0) & (sizes[rows] >= end)
                rows, node = rows[going], node[going]
                if not len(rows):
                    break
                token = self.ending[node]
                hit = (token >= 0) & (last[rows, end] < 0)
                found, token = rows[hit], token[hit]
                good = self.fits(last[found, start], token) if start else self.reachable[token]
                last[found[good], end] = token[good]
        steps, ends, every = [], sizes.copy(), np.arange(len(pieces))
        while ends.any():
            steps.append(np.where(ends > 0, last[every, ends], -1))
            ends -= np.where(ends > 0, self.sizes[steps[-1]], 0)
        ids = np.array(steps[::-1], dtype=np.int32).T
        packed = ids.tobytes()
        ends = 4 * ids.shape[1] * (every + 1)
        begins = ends - 4 * (ids >= 0).sum(axis=1)
        yield from ((piece, packed[a:b]) for piece, a, b in zip(pieces, begins.tolist(), ends.tolist()))

    def encode(self, text: str) -> list[int]:
        """Token ids of one text; an :class:`Encoder` is faster for many."""
        return next(Encoder(self).encode([text])).tolist()

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class PrefixEncoding:
    """The encoding of every prefix of one piece of bytes."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary = vocabulary
        self.data = bytearray()
        self.last: list[int] = [-1]
        self.append(data)

    def append(self, data: bytes) -> None:
        ranks, longest = self.vocabulary.ranks, self.vocabulary.longest
        begin = len(self.data)
        self.data += data
        whole = bytes(self.data[max(0, begin - longest) :])
        shift = len(self.data) - len(whole)
        for end in range(begin + 1, len(self.data) + 1):
            starts = [s for s in range(max(0, end - longest), end) if whole[s - shift : end - shift] in ranks]
            tokens = np.array([ranks[whole[s - shift : end - shift]] for s in starts])
            good = self.vocabulary.reachable[tokens]
            inner = int(starts[0] == 0)
            good[inner:] = self.vocabulary.fits(np.array([self.last[s] for s in starts[inner:]], dtype=np.int64), tokens[inner:])
            self.last.append(int(tokens[good.argmax()]))

    def replace(self, start: int, end: int, data: bytes) -> None:
        """Replace bytes ``start:end``; prefixes up to ``start`` are kept."""
        tail = bytes(self.data[end:])
        del self.data[start:], self.last[start + 1 :]
        self.append(data + tail)

    def ids(self) -> list[int]:
        found, end = [], len(self.data)
        while end:
            found.append(self.last[end])
            end -= len(self.vocabulary.tokens[self.last[end]])
        return found[::-1]


class Encoder:
    """Encodes texts, keeping the ids of a bounded number of pieces met lately.

    ``vocabulary`` encodes pieces; ``split`` finds those of a text, once ``plain`` has
    brought it into the form in which it is split."""

    split = SPLIT

    @staticmethod
    def plain(text: str) -> str:
        return text

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.known: dict[str, bytes] = {}

    def _ids(self, blocks: list[list[str]]) -> Iterator[np.ndarray]:
        """The ids of each block of pieces."""
        pieces = set().union(*blocks)
        if len(self.known) > KEPT_PIECES:
            self.known = {p: self.known[p] for p in pieces & self.known.keys()}
        new = {p.encode("utf-8"): p for p in pieces - self.known.keys()}
        self.known.update((new[data], ids) for data, ids in self.vocabulary.encode_pieces(list(new)))
        for block in blocks:
            yield np.frombuffer(b"".join(map(self.known.__getitem__, block)), dtype=np.int32)

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """Token ids of every text, each match of the split pattern encoded by itself."""
        waiting, letters = [], 0
        for text in texts:
            text = self.plain(text or "")
            if len(text) < SPLIT_LETTERS:
                waiting.append(self.split.findall(text))
                letters += len(text)
            if letters >= SPLIT_LETTERS or len(text) >= SPLIT_LETTERS:
                yield from self._ids(waiting)
                waiting, letters = [], 0
            if len(text) >= SPLIT_LETTERS:
                matches = (m.group() for m in self.split.finditer(text))
                blocks = iter(lambda: list(islice(matches, KEPT_PIECES)), [])
                yield np.concatenate([np.zeros(0, dtype=np.int32), *(ids for block in blocks for ids in self._ids([block]))])
        yield from self._ids(waiting)


_vocabulary = lru_cache(2)(Vocabulary.load)


def _map_ids(docs: DataFrame, rank_file: str, columns, fields: str) -> DataFrame:
    """doc_id and the arrays that ``columns`` makes of a vocabulary and the ids of
    each text, in one pass over ``docs``."""
    # A vocabulary has one entry per token, whatever the size of the corpus.
    shared = docs.sparkSession.sparkContext.broadcast(Encoder(_vocabulary(rank_file)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value
        for whole in batches:
            # Few texts at a time, as their ids take several times their space.
            for begin in range(0, len(whole), 512):
                batch = whole.slice(begin, 512)
                made = columns(encoder.vocabulary, encoder.encode(t.as_py() for t in batch["text"]))
                yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], **made})

    return docs.select(docs["doc_id"].cast("long"), "text").mapInArrow(run, "doc_id long, " + fields)


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """Token ids of whole texts: doc_id and ids (array of int), one row per input row,
    repeated rows included. Null and empty texts have no ids; other columns of ``docs``
    are ignored. :meth:`Vocabulary.decode` gives the bytes back."""

    def columns(_: Vocabulary, texts: Iterator[np.ndarray]) -> dict[str, pa.Array]:
        ids = list(texts)
        ends = np.cumsum([0] + list(map(len, ids)), dtype=np.int32)
        return {"ids": pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, dtype=np.int32), *ids]))}

    return _map_ids(docs, rank_file, columns, "ids array<int>")


def token_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """Per document: doc_id, n_tokens, and SHA-256 of the comma-joined ids and of
    the bytes decoded from them, to compare encodings without storing them."""

    def columns(vocabulary: Vocabulary, texts: Iterator[np.ndarray]) -> dict[str, pa.Array]:
        rows = [
            (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256(vocabulary.decode(ids)).hexdigest())
            for ids in map(np.ndarray.tolist, texts)
        ]
        kinds = (pa.int64(), pa.string(), pa.string())
        names = ("n_tokens", "ids_sha256", "decoded_sha256")
        return {name: pa.array([r[i] for r in rows], kind) for i, (name, kind) in enumerate(zip(names, kinds))}

    return _map_ids(docs, rank_file, columns, "n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token digests of the documents table; the rank file lies in
    ``tokenizer_dir``, by default the folder TOKENIZER_DIR names."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_digests(read_table(spark, base_dir, "documents"), os.path.join(folder, RANK_FILE))
