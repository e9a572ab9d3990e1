import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from fleetpulse.llm import alignment
from fleetpulse.llm.perfect_hash import PerfectHash

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
#: Texts with odd white space, characters without a token, and names of special tokens.
ODD = ["a  b", "  x ", "a\n \n b\t", "▁x", "a ▁b", "</s> <|endoftext|> <0x0A>", "日本語 の テキスト", " ", "\r\n", "a\x00b", "é  x"]


@pytest.mark.parametrize("size", [0, 1, 2, 63, 64, 65, 5000])
def test_perfect_hash_numbers_its_keys_without_gaps(size):
    keys = np.random.default_rng(size).choice(1 << 32, size + 100, replace=False).astype(np.uint32)
    function = PerfectHash(keys[:size])
    assert sorted(function.numbers(keys[:size])) == list(range(size))
    assert (function.keys[function.numbers(keys[:size])] == keys[:size]).all()
    assert (function.numbers(keys[size:]) == -1).all()


def brute_force(texts):
    """Alignment of whole texts by comparing all byte ranges."""
    whole, pieces = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    whole.encode_special_tokens = True
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    decoder = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    spell_a = lambda i: bytes(decoder[c] for c in whole.id_to_token(i))
    spell_b = lambda i: bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
    aligned, counts = [], Counter()
    for text in texts:
        a, b = (whole.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)) if text else ([], [])
        if {b"".join(map(spell_a, a)), b"".join(map(spell_b, b))} != {f" {text}".encode()}:
            a, b = [], []
        ends_a, ends_b = np.cumsum([len(spell_a(i)) for i in a]).tolist(), np.cumsum([len(spell_b(i)) for i in b]).tolist()
        links = [
            (i, j) for i, end_i, start_i in zip(a, ends_a, [0, *ends_a]) for j, end_j, start_j in zip(b, ends_b, [0, *ends_b])
            if start_i < end_j and start_j < end_i
        ]
        groups, last_a, last_b = [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            next_a, next_b = ends_a.index(end) + 1, ends_b.index(end) + 1
            groups.append(f"{','.join(map(str, a[last_a:next_a]))}|{','.join(map(str, b[last_b:next_b]))}")
            last_a, last_b = next_a, next_b
        counts.update(links)
        aligned.append((len(a), len(b), groups, links))
    best = {}
    for (_, j), count in counts.items():
        best[j] = max(best.get(j, 0), count)
    return [
        (n_a, n_b, len(groups), len(links), sum(counts[link] == best[link[1]] for link in links), sum(counts[link] for link in links), ";".join(groups))
        for n_a, n_b, groups, links in aligned
    ]


@pytest.mark.parametrize("limits", [{}, {"shard_pairs": 50, "pass_shards": 4}])
def test_links_and_counts_equal_brute_force(spark, rows, tmp_path, monkeypatch, limits):
    if limits:
        monkeypatch.setattr(alignment, "SUMMED_TASKS", 2)
    texts = [row[1] for row in rows if len(row[1] or "") < 5000] + ODD
    frame = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, groups string")
    frame.repartition(5).write.parquet(str(tmp_path / "t"))
    found = alignment.align_tokenizers(spark.read.parquet(str(tmp_path / "t")), *FILES, **limits).orderBy("doc_id").collect()
    assert [tuple(row)[1:] for row in found] == brute_force(texts)


def test_long_texts_and_no_documents(spark, documents, no_documents):
    assert alignment.align_tokenizers(no_documents, *FILES).count() == 0
    assert alignment.align_tokenizers(documents, *FILES).count() == documents.count()
