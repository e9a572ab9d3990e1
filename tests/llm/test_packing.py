import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetpulse.llm import packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_tokens(counts, plan):
    return sum(sum(group) * times for group, times in plan) == (counts * np.arange(len(counts))).sum()


@pytest.mark.parametrize("seed", range(5))
def test_small_packings_are_complete_and_near_the_bound(seed):
    lengths = np.random.default_rng(seed).integers(1, 101, 60)
    counts = np.bincount(lengths, minlength=101)
    plan = packing.pack_lengths(counts)
    assert packed_tokens(counts, plan) and all(sum(group) <= 100 for group, _ in plan)
    used = np.zeros(101, dtype=int)
    for group, times in plan:
        np.add.at(used, list(group), times)
    assert (used == counts).all()
    assert sum(times for _, times in plan) <= packing.fewest_bins(counts) + 1


def test_search_beats_best_fit():
    counts = np.bincount([6, 6, 5, 5, 4, 4, 3, 3, 2, 2], minlength=11)
    assert sum(times for _, times in packing.pack_lengths(counts)) == 4


def planted(draw, sequences, pieces, capacity=1024):
    """Lengths cut from full sequences, so that the fewest sequences are known."""
    cuts = [np.sort(draw.choice(np.arange(1, capacity), pieces - 1, replace=False)) for _ in range(sequences)]
    return np.concatenate([np.diff(cut, prepend=0, append=capacity) for cut in cuts])


@pytest.mark.parametrize("pieces", range(2, 9))
def test_search_finds_planted_packings(pieces):
    draw = np.random.default_rng(pieces)
    for sequences in (3, 6, 12):
        counts = np.bincount(planted(draw, sequences, pieces), minlength=1025)
        plan = packing.pack_lengths(counts)
        assert packed_tokens(counts, plan) and sum(times for _, times in plan) == sequences


def fewest_by_trying_all(lengths, capacity):
    """Sequences needed, by putting each piece into every room it fits."""
    best = len(lengths)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for room in set(rooms):
            if room >= lengths[i]:
                rest = list(rooms)
                rest.remove(room)
                place(i + 1, [*rest, room - lengths[i]])
        place(i + 1, [*rooms, capacity - lengths[i]])

    place(0, [])
    return best


@pytest.mark.parametrize("seed", range(40))
def test_search_needs_no_more_than_trying_everything(seed):
    draw = np.random.default_rng(seed)
    lengths = np.sort(draw.integers(1, draw.choice([12, 20, 31]), 9))[::-1].tolist()
    plan = packing.pack_lengths(np.bincount(lengths, minlength=31), nodes=10**6)
    assert sum(times for _, times in plan) == fewest_by_trying_all(lengths, 30)


def test_pieces_hold_the_tokenizers_ids_and_fill_sequences_without_gaps(documents, rows):
    pieces = packing.pack_documents(documents, TOKENIZER, 64).toPandas()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    known = pieces[pieces.doc_id.notna()].groupby("doc_id")
    for doc_id, text in {row[0]: row[1] for row in rows if row[0] is not None}.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        for piece in known.get_group(doc_id).itertuples():
            own = ids[piece.start : piece.start + piece.length]
            assert len(own) == piece.length and zlib.crc32(own.tobytes()) == piece.ids_crc32
            assert piece.length == 64 or piece.piece == 0
    pieces = pieces.sort_values(["sequence_id", "offset"])
    ends = pieces.groupby("sequence_id").length.cumsum()
    assert (ends - pieces.length == pieces.offset).all() and ends.max() <= 64


def test_no_documents_give_no_pieces(no_documents):
    assert packing.pack_documents(no_documents, TOKENIZER).count() == 0
