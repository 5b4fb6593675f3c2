"""Pack the token ids of documents into as few sequences of a fixed length as possible.

Best fit puts each document where it leaves the smallest gap. Here all documents look
for their gaps at once, in rounds. Documents and gaps are ranked on one line by size;
on it a document opens a bracket and a gap closes one, so that each gap meets the
largest document that fits it and that no smaller gap has taken. The partners of a
bracket stand at the same height of the line, which ranks give, so every height is
matched by itself. Gaps then shrink, and the documents left over go into the next round.
"""

from __future__ import annotations

import os
import re
import unicodedata
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlake.llm.bpe import Encoder
from marketlake.session import new_location
from marketlake.sources.tables import read_table, write_table

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS, END_ID = 4096, 1
WORD_END = "</w>"
# Words encoded as one text.
TOGETHER = 1024
# Characters beyond the common scripts. Which of them are letters depends on the version
# of Unicode, so a text with one is left to the tokenizer as a whole.
RARE = re.compile(
    "[^\0-\u052f\u0590-\u06ff\u0900-\u097f\u0e00-\u0e7f\u1e00-\u1fff\u2000-\u205f\u20a0-\u20bf\u2100-\u214f"
    "\u2190-\u27bf\u3000-\u9fef\uac00-\ud7a3\ufe00-\ufe0f\uff00-\uffef\U0001f300-\U0001f64f\U0001f680-\U0001f6c5]"
)


def _members(kind: str) -> str:
    """A Unicode class up to U+FFFF as ranges of a character set."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)]))
    return "".join(f"{run[0]}-{run[-1]}" for run in regex.findall(f"{kind}+", every))


LETTERS, NUMBERS, SPACES = map(_members, (r"\p{L}", r"\p{N}", r"\s"))
# Parts that the documents or gaps of one size are ranked in.
RANK_PARTS = 256


class WordPieces:
    """Encodes single words and marks with a tokenizer that marks where words end."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.last = np.zeros(tokenizer.get_vocab_size(), dtype=bool)
        self.last[[i for token, i in tokenizer.get_vocab().items() if token.endswith(WORD_END)]] = True

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(found.ids, dtype=np.int32) for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_pieces(self, pieces: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        groups = [pieces[i : i + TOGETHER] for i in range(0, len(pieces), TOGETHER)]
        # One text of many words takes less time than many texts of one.
        for group, ids in zip(groups, self._ids([b" ".join(group).decode("utf-8") for group in groups])):
            ends = 4 * (np.flatnonzero(self.last[ids]) + 1)
            if len(ends) == len(group):
                packed, ends = ids.tobytes(), ends.tolist()
                yield from ((piece, packed[a:b]) for piece, a, b in zip(group, [0] + ends, ends))
            else:
                yield from zip(group, (found.tobytes() for found in self._ids([piece.decode("utf-8") for piece in group])))


class WordEncoder(Encoder):
    """Gives the ids that the tokenizer gives for whole texts, but encodes a word that
    many texts have only once. The tokenizer composes letters, lowers them one by one
    and then treats each match of its split pattern by itself; this does the same."""

    # \p{L}+|\p{N}|'(?:[stmd]|re|ve|ll)|[^\s\p{L}\p{N}]+ with its classes written out, which
    # is searched faster. Texts with letters or numbers above U+FFFF are not split here.
    split = re.compile(f"[{LETTERS}]+|[{NUMBERS}]|'(?:[stmd]|re|ve|ll)|[^{SPACES}{LETTERS}{NUMBERS}]+")

    @staticmethod
    def plain(text: str) -> str:
        # As a word's last letter, a capital sigma has a small form of its own.
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        texts = [text or "" for text in texts]
        usual = [RARE.search(text) is None for text in texts]
        by_words = super().encode(text for text, known in zip(texts, usual) if known)
        for text, known in zip(texts, usual):
            if known:
                yield next(by_words)
            else:
                ids = self.vocabulary.tokenizer.encode(text, add_special_tokens=False).ids
                yield np.array(ids, dtype=np.int32)


@lru_cache(2)
def _encoder(path: str) -> WordEncoder:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return WordEncoder(WordPieces(tokenizer))


def token_pieces(docs: DataFrame, tokenizer_file: str, tokens: int = SEQUENCE_TOKENS, with_ids: bool = True) -> DataFrame:
    """Pieces of at most ``tokens`` ids of every row of ``docs`` (doc_id, text): doc_id,
    piece (from 0), start (ids before it), length, ids_crc32 (checksum of the ids as
    unsigned little-endian 32-bit numbers) and, unless left out, ids. Only longer
    documents are cut. An id that marks its end follows each document, so none is empty."""
    # A tokenizer has one entry per token, whatever the size of the corpus.
    shared = docs.sparkSession.sparkContext.broadcast(_encoder(tokenizer_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = shared.value
        for whole in batches:
            for begin in range(0, len(whole), 512):
                batch = whole.slice(begin, 512)
                ids = [np.append(found, np.int32(END_ID)) for found in encoder.encode(t.as_py() for t in batch["text"])]
                cuts = [(row, piece) for row, found in enumerate(ids) for piece in range(-(-len(found) // tokens))]
                parts = [ids[row][piece * tokens : (piece + 1) * tokens] for row, piece in cuts]
                columns = {
                    "doc_id": batch["doc_id"].take(pa.array([row for row, _ in cuts], pa.int64())),
                    "piece": pa.array([piece for _, piece in cuts], pa.int32()),
                    "start": pa.array([piece * tokens for _, piece in cuts], pa.int64()),
                    "length": pa.array(map(len, parts), pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(part.astype("<u4").tobytes()) for part in parts], pa.int64()),
                }
                if with_ids:
                    ends = np.cumsum([0] + list(map(len, parts)), dtype=np.int32)
                    columns["ids"] = pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, dtype=np.int32), *parts]))
                yield pa.RecordBatch.from_pydict(columns)

    fields = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select(docs["doc_id"].cast("long"), "text").mapInArrow(run, fields)


def match_gaps(documents: DataFrame, gaps: DataFrame) -> DataFrame:
    """Match ``documents`` (id, size) to ``gaps`` (id, slot, size), at most one for each.

    Returns the rows of both (gap, id, slot, size) with the ``partner`` of each, null
    if there is none, and its ``partner_size``."""
    line = documents.select(F.lit(0).alias("gap"), "id", F.lit(0).alias("slot"), "size").unionByName(
        gaps.select(F.lit(1).alias("gap"), "id", "slot", "size")
    ).withColumn("part", F.pmod(F.xxhash64("id", "slot"), F.lit(RANK_PARTS)))
    keys = ["size", "gap", "part"]
    # The line's height before every part of a size, documents counting up and gaps
    # down. The window without a partition has two rows for a size at most.
    change = F.sum("change").alias("change")
    parts = line.groupBy(*keys).agg(F.sum(F.when(F.col("gap") == 0, 1).otherwise(-1)).alias("change"))
    sizes = parts.groupBy("size", "gap").agg(change)
    below = F.sum("change").over(Window.orderBy("size", "gap")) - F.col("change")
    within = F.sum("change").over(Window.partitionBy("size", "gap").orderBy("part")) - F.col("change")
    heights = parts.withColumn("within", within).join(sizes.select("size", "gap", below.alias("below")), ["size", "gap"])
    heights = heights.select(*keys, (F.col("below") + F.col("within")).alias("before"))
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy("id", "slot"))
    height = F.when(F.col("gap") == 0, F.col("before") + F.col("rank") - 1).otherwise(F.col("before") - F.col("rank"))
    placed = line.withColumn("rank", rank).join(heights, keys).withColumn("height", height)
    # At one height documents and gaps take turns; a size meets it once at most.
    level = Window.partitionBy("height").orderBy("size", "gap")
    row = F.struct("id", "size")
    partner = F.when(F.col("gap") == 0, F.lead(row).over(level)).otherwise(F.lag(row).over(level))
    return placed.withColumn("match", partner).select(
        "gap", "id", "slot", "size", F.col("match.id").alias("partner"), F.col("match.size").alias("partner_size")
    )


def pack_sizes(documents: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """(id, sequence) for ``documents`` (id, size), sizes from 1 to ``capacity`` and ids
    unique, such that no sequence gets more than ``capacity``. Sequences count from 0.

    A gap that surely holds several of the documents left offers several slots, so the
    number of rounds hardly grows with the table."""
    spark = documents.sparkSession
    left, gaps, opened, placed = documents, None, 0, []
    summary = [F.count("*"), F.sum("size"), F.min("size"), F.max("size")]
    while (found := left.agg(*summary).first())[0]:
        _, total, least, most = found
        fitting = gaps.where(F.col("gap") >= least) if gaps is not None else None
        if fitting is None or fitting.isEmpty():
            new = -(-total // capacity)
            fitting = spark.range(opened, opened + new).withColumn("gap", F.lit(capacity).cast("long"))
            opened += new
        slots = F.greatest(F.lit(1), F.floor(F.col("gap") / most)).cast("int")
        offered = fitting.withColumn("slots", slots).select(
            "id", F.explode(F.sequence(F.lit(1), F.col("slots"))).alias("slot"), F.floor(F.col("gap") / F.col("slots")).alias("size"), "gap"
        )
        line = write_table(match_gaps(left, offered), new_location(spark, "packing"))
        documents_now, gaps_now = line.where("gap = 0"), line.where("gap = 1")
        placed.append(documents_now.where("partner is not null").select("id", F.col("partner").alias("sequence")))
        left = documents_now.where("partner is null").select("id", "size")
        taken = gaps_now.groupBy("id").agg(F.coalesce(F.sum("partner_size"), F.lit(0)).alias("taken"))
        gaps = write_table(
            fitting.join(taken, "id").select("id", (F.col("gap") - F.col("taken")).alias("gap")), new_location(spark, "packing")
        )
    return reduce(DataFrame.unionByName, placed) if placed else documents.select("id", F.col("id").alias("sequence"))


def pack_documents(docs: DataFrame, tokenizer_file: str, tokens: int = SEQUENCE_TOKENS, with_ids: bool = True) -> DataFrame:
    """Place every piece of every document in a sequence of at most ``tokens`` ids.

    ``docs`` holds (doc_id, text); other columns are ignored. Returns the columns of
    :func:`token_pieces` with sequence_id and offset, the piece's place in it; pieces
    follow each other without a gap. Null and empty texts consist of their end mark
    only, repeated rows are placed one by one, and an empty table gives an empty one."""
    pieces = token_pieces(docs, tokenizer_file, tokens, with_ids)
    columns = pieces.columns
    # Stored, so that the numbers given to the pieces stay the same from here on.
    pieces = write_table(pieces.withColumn("id", F.monotonically_increasing_id()), new_location(docs.sparkSession, "packing"))
    packed = pack_sizes(pieces.where(F.col("length") < tokens).select("id", F.col("length").alias("size")), tokens)
    # Full pieces are sequences of their own, numbered below zero.
    sequence = F.coalesce("sequence", -1 - F.col("id")).alias("sequence_id")
    order = Window.partitionBy("sequence_id").orderBy("id")
    placed = pieces.join(packed, "id", "left").select(*columns, "id", sequence)
    return placed.withColumn("offset", F.sum("length").over(order) - F.col("length")).drop("id")


def document_packing(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place of every piece of the documents table, without the ids themselves; the
    tokenizer lies in ``tokenizer_dir``, by default the folder TOKENIZER_DIR names."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_documents(read_table(spark, base_dir, "documents"), file, with_ids=False)
