"""Packing against the tokenizer's own ids and the least possible number of sequences."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from marketlake.llm import packing

FILE = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def tokenizer():
    found = Tokenizer.from_file(FILE)
    found.encode_special_tokens = True
    return found


def test_words_get_the_ids_of_whole_texts(tokenizer):
    texts = ["", "Don't STOP 12½ ΟΔΟΣ Ǆ İstanbul", "éÅ 한", "<|endoftext|> they'LL  we're'd '''s", "你好，世界 🙂🙂", "_a_b-c\x1cd\x85e f"]
    # Every character, between letters and beside a mark that may join it.
    for low in range(0, 0x20000, 64):
        if not 0xD800 <= low < 0xE000:
            texts.append(" ".join(f"Ab{chr(c)}cD {chr(c)}́" for c in range(low, low + 64)))
    for text, ids in zip(texts, packing._encoder(FILE).encode(texts)):
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids, ascii(text)


def test_pieces_fill_few_sequences(spark, tokenizer):
    rng = random.Random(9)
    texts = [" ".join(rng.choice(["tea", "rain", "x9", "mountain"]) for _ in range(int(rng.paretovariate(0.7) * 3) % 400)) for _ in range(500)]
    texts += [None, "", texts[1], texts[1]]
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(None, "no id", 0), (3, texts[3], 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, id int")
    got = packing.pack_documents(table, FILE, tokens=128).collect()
    sequences, documents = {}, {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        documents.setdefault(r.doc_id, {}).setdefault(r.piece, []).append(r)
        assert r.length == len(r.ids) <= 128 and r.start == 128 * r.piece
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, dtype="<u4").tobytes())
    for parts in sequences.values():
        ends = [0]
        for offset, length in sorted(parts):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 128
    for i, text, _ in rows:
        ids = [t for piece in sorted(documents[i]) for t in documents[i][piece][0].ids]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    assert len(documents[3][0]) == 2
    assert len(sequences) <= 1.01 * -(-sum(r.length for r in got) // 128) + 1


@pytest.mark.parametrize("sizes", [[5], [100] * 30, [51] * 20 + [49] * 20, list(range(1, 101)), [1] * 500 + [99] * 5])
def test_sizes_are_packed_whole(spark, sizes):
    table = spark.createDataFrame(list(enumerate(sizes)), "id long, size long")
    got = {r.id: r.sequence for r in packing.pack_sizes(table, 100).collect()}
    assert len(got) == len(sizes)
    sums = {}
    for i, size in enumerate(sizes):
        sums[got[i]] = sums.get(got[i], 0) + size
    assert max(sums.values()) <= 100 and len(sums) <= -(-sum(sizes) // 100) + 1


def test_no_documents(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), FILE).count() == 0
