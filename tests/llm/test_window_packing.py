import os
import random
import zlib
from array import array

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetpulse.llm import window_packing
from fleetpulse.llm.packing import tokenizer_of

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def piece_of(doc_id, length):
    return window_packing.Piece(doc_id, 0, length, memoryview(array("I", range(length)).tobytes()))


@pytest.mark.parametrize("seed", range(8))
def test_windows_are_full_and_hold_every_token_once(seed):
    draw = random.Random(seed)
    packer = window_packing.Packer(64, draw.choice([1, 2, 8, 200]))
    lengths = [draw.choice([0, 1, 3, 20, 50, 64, 65, 300]) for _ in range(draw.choice([0, 1, 2, 400]))]
    for doc_id, length in enumerate(lengths):
        packer.add(piece_of(doc_id, length))
        assert len(packer._open) <= packer.most_open
    rest = packer.close()
    assert sum(map(len, rest)) < 64 and all(sum(map(len, window)) == 64 for window in packer.full)
    tail = window_packing.powers_of_two(rest)
    sizes = [sum(map(len, window)) for window in tail]
    assert all(size & (size - 1) == 0 for size in sizes) and len(set(sizes)) == len(sizes)
    held = [[] for _ in lengths]
    for window in packer.full + tail:
        for piece in window:
            assert list(memoryview(piece.ids).cast("B").cast("I"))[:1] == [piece.start]
            held[piece.doc_id] += range(piece.start, piece.start + len(piece))
    assert [sorted(tokens) for tokens in held] == [list(range(length)) for length in lengths]


def test_documents_that_fit_stay_whole():
    packer = window_packing.Packer(100, 10)
    for doc_id, length in enumerate([60, 70, 40, 30, 80, 20]):
        packer.add(piece_of(doc_id, length))
    assert sorted(tuple(len(p) for p in window) for window in packer.full) == [(60, 40), (70, 30), (80, 20)]


@pytest.mark.parametrize("merged_tasks", [2, 512])
def test_sequences_hold_the_tokenizers_ids_without_padding(documents, rows, monkeypatch, merged_tasks):
    monkeypatch.setattr(window_packing, "MERGED_TASKS", merged_tasks)
    pieces = window_packing.pack_stream(documents, TOKENIZER, 256, 4).toPandas()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokens = [[*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 1] for row in rows]
    assert pieces.length.sum() == sum(map(len, tokens))
    single = {row[0]: ids for row, ids in zip(rows, tokens, strict=True) if [r[0] for r in rows].count(row[0]) == 1}
    known = pieces[pieces.doc_id.notna()].sort_values("start").groupby("doc_id")
    for doc_id, ids in single.items():
        ids, at = np.array(ids, dtype="<u4"), 0
        for piece in known.get_group(doc_id).itertuples():
            assert piece.start == at and piece.doc_tokens == len(ids)
            at += piece.length
            assert zlib.crc32(ids[piece.start : at].tobytes()) == piece.ids_crc32
        assert at == len(ids)
    pieces = pieces.sort_values(["sequence_id", "offset"])
    ends = pieces.groupby("sequence_id").length.cumsum()
    assert (ends - pieces.length == pieces.offset).all()
    sizes = pieces.groupby("sequence_id").length.sum()
    assert set(sizes) <= {1 << i for i in range(9)} and (sizes < 256).sum() <= 8


def test_no_documents_give_no_sequences(no_documents):
    assert window_packing.pack_stream(no_documents, TOKENIZER).count() == 0


@pytest.mark.parametrize(
    "text", ["a\n \nb", "a \n b", " \n", "a  b ", "  x  y", "a\t b \tc", " lead", "x \u0085 y", "don't  we'll\r\n ok", "\x1c \x1d a"]
)
def test_cached_words_give_the_tokenizers_ids(text):
    whole = Tokenizer.from_file(TOKENIZER).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(tokenizer_of(TOKENIZER).encode(text), dtype="<u4").tolist() == whole
