"""Packed pieces against whole texts encoded one by one."""

from __future__ import annotations

import os
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from acctguard.llm import packing

TEXTS = [
    None, "", " ", "a", "Don't stop'the 's, 's x's9 12ab34", "'RE we're ,'re I'LL'LL ''s", "Été É, ….… à la café, é ß.",
    "<|endoftext|> in a text", "<|ENDOFTEXT|> A", "١٢٣ ab١ 中文, ok", " nbsp a b  x\x00y\x1cz\x85q", "Σ. ΟΔΟΣ, İstanbul. K", "word " * 9000, "a1,b2;" * 700,
]  # made up for the test


@pytest.fixture(scope="module")
def tokenizer_path() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    return os.path.join(folder, "word_bpe_49k.json")


def _whole(tokenizer_path: str, texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return [[*tokenizer.encode(x or "", add_special_tokens=False).ids, packing.END_ID] for x in texts]


@pytest.mark.parametrize("at_once", [1, len(TEXTS)])
def test_parts_give_the_ids_of_whole_texts(tokenizer_path, at_once):
    import pyarrow as pa

    tokenizer, found = packing.WordTokenizer(tokenizer_path), []
    for i in range(0, len(TEXTS), at_once):
        ids, ends = tokenizer.encode(pa.array(TEXTS[i : i + at_once], pa.string()))
        found += [ids[a:b].tolist() for a, b in zip(ends[:-1], ends[1:])]
    assert found == _whole(tokenizer_path, TEXTS)


def test_pieces_hold_every_token_once_and_leave_no_gaps(spark, tokenizer_path):
    docs = spark.createDataFrame([(i, x, "clash") for i, x in enumerate(TEXTS)], "doc_id long, text string, length string")
    pieces = packing.pack_documents(docs, tokenizer_path, window=512).collect()
    ids = _whole(tokenizer_path, TEXTS)
    taken, sequences = defaultdict(int), defaultdict(list)
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == taken[p.doc_id] and p.doc_tokens == len(ids[p.doc_id])
        taken[p.doc_id] += p.length
        assert p.ids_crc32 == crc32(np.array(ids[p.doc_id][p.start : taken[p.doc_id]], "<u4").tobytes())
        sequences[p.sequence_id].append((p.offset, p.length))
    assert taken == {i: len(x) for i, x in enumerate(ids)}
    for inside in sequences.values():
        end = 0
        for offset, length in sorted(inside):
            assert offset == end
            end += length
        assert end <= 512
    assert len(sequences) <= sum(map(len, ids)) // 512 + 2
    assert packing.pack_documents(docs.limit(0), tokenizer_path).count() == 0
