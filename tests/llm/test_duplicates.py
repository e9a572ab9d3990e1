import hashlib
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from fleetpulse.llm import byte_dedup, exact_dedup, simhash, substring_dedup
from fleetpulse.llm.common import with_row_key
from fleetpulse.llm.components import connected_components

LAST = 1 << 62
WORD = r"[^\x20\x09-\x0D]+"


def order(doc_id):
    return LAST if doc_id is None else doc_id


@pytest.mark.parametrize("bucket_bytes", [64, 1 << 24])
def test_equal_texts_form_groups(documents, rows, bucket_bytes):
    found = exact_dedup.exact_duplicates(with_row_key(documents), bucket_bytes).collect()
    digest = lambda text: hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()).hexdigest()
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(digest(text), []).append(order(doc_id))
    expected = Counter()
    for doc_id, text, *_ in rows:
        group = groups[digest(text)]
        expected[order(doc_id), min(group), len(group), digest(text)] += 1
    assert Counter((order(r.doc_id), order(r.keep_id), r.group_size, r.text_sha256) for r in found) == expected
    kept = Counter(r.text_sha256 for r in found if r.kept)
    assert set(kept.values()) == {1} and len(kept) == len(groups)
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def test_first_copies_keep_their_columns(documents):
    kept = exact_dedup.keep_first_copies(documents)
    assert kept.schema == documents.schema
    assert kept.exceptAll(documents).count() == 0


def plain_simhash(text):
    words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_comparing_all_pairs(documents, rows, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP_ROWS", 3)
    found = simhash.near_duplicates(with_row_key(documents), radius=12).collect()
    ids = np.array([order(row[0]) for row in rows])
    prints = np.array([plain_simhash(row[1]) for row in rows], dtype=np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 12
    component = ids.copy()
    for _ in rows:
        component = np.array([component[linked].min() for linked in near])
    expected = Counter(zip(ids.tolist(), (f"{p:016x}" for p in prints), component.tolist(), strict=True))
    assert Counter((order(r.doc_id), r.fingerprint, order(r.component_id)) for r in found) == expected
    assert len(set(component.tolist())) < len(set(ids.tolist()))


@pytest.mark.parametrize("group_rows", [2, 1024])
def test_links_connect_what_comparing_all_fingerprints_connects(spark, monkeypatch, group_rows):
    monkeypatch.setattr(simhash, "GROUP_ROWS", group_rows)
    draw = np.random.default_rng(3)
    centres = draw.integers(0, 1 << 63, 60, dtype=np.uint64)
    flips = [sum(1 << int(bit) for bit in draw.choice(64, n, replace=False)) for n in range(1, 7) for _ in range(40)]
    prints = np.unique([*centres, *(draw.choice(centres) ^ np.uint64(flip) for flip in flips), np.uint64(0), ~np.uint64(0)])
    frame = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "fingerprint long")
    found = {r.node: r.component for r in connected_components(simhash.fingerprint_links(frame)).collect()}
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= simhash.RADIUS
    signed = prints.view(np.int64)
    component = signed.copy()
    for _ in prints:
        component = np.array([component[linked].min() for linked in near])
    assert [found.get(int(p), int(p)) for p in signed] == component.tolist()


def test_one_document_stays_of_each_near_duplicate_group(documents):
    kept = simhash.keep_one_per_group(documents)
    groups = simhash.near_duplicates(with_row_key(documents)).select("component_id").distinct().count()
    assert kept.schema == documents.schema and kept.count() == groups


@pytest.mark.parametrize("doc_id", [None, 7])
def test_different_documents_stay_when_ids_are_missing_or_repeated(spark, doc_id):
    # Made up for the test: texts without a common word, and a copy of the first.
    texts = [" ".join(f"{letter}{i}" for i in range(60)) for letter in "abcdef"]
    documents = spark.createDataFrame([(doc_id, text) for text in [*texts, texts[0]]], "doc_id long, text string")
    assert sorted(row.text for row in simhash.keep_one_per_group(documents).collect()) == texts


def test_long_chains_are_one_component(spark):
    links = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    links = links.unionByName(spark.createDataFrame([(900, 901), (902, 901), (5, 5)], "a long, b long"))
    found = {row.node: row.component for row in connected_components(links).collect()}
    assert found == {i: 0 for i in range(201)} | {900: 900, 901: 900, 902: 900}


@pytest.mark.parametrize("window", [50, 20])
def test_repeated_passages_match_comparing_all_windows(documents, rows, window):
    found = substring_dedup.remove_repeats(with_row_key(documents), window).collect()
    texts = [(order(row[0]), re.findall(WORD, row[1] or "")) for row in rows]
    first = {}
    for doc_id, words in texts:
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            first[key] = min(doc_id, first.get(key, doc_id))
    expected = Counter()
    for doc_id, words in texts:
        gone = set()
        for i in range(len(words) - window + 1):
            if first[tuple(words[i : i + window])] < doc_id:
                gone.update(range(i, i + window))
        kept = " ".join(word for i, word in enumerate(words) if i not in gone)
        expected[doc_id, len(words), len(gone), kept] += 1
    assert Counter((order(r.doc_id), r.n_words, r.n_removed, r.kept_text) for r in found) == expected
    assert sum(r.n_removed for r in found) > 0


def test_texts_without_repeats_stay_as_they_are(documents):
    cut = substring_dedup.without_repeats(documents)
    assert cut.schema == documents.schema and cut.count() == documents.count()
    assert cut.filter("n_chars <> length(text)").count() == 0
    assert cut.filter("text = ' ' or text = '\\n\\n'").count() == 2


@pytest.mark.parametrize("shard_bytes", [400, byte_dedup.SHARD_BYTES])
def test_repeated_bytes_match_comparing_all_strings(documents, rows, shard_bytes):
    keyed = [row for row in rows if row[0] is not None]
    once = documents.filter("doc_id is not null").dropDuplicates(["doc_id"])
    found = {r.doc_id: r for r in byte_dedup.remove_repeated_bytes(with_row_key(once), shard_bytes=shard_bytes).collect()}
    seen = set()
    for doc_id, text in sorted({row[0]: row[1] for row in keyed}.items()):
        data, gone = (text or "").encode(), set()
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone.update(range(i, i + 100))
            seen.add(data[i : i + 100])
        row = found.pop(doc_id)
        assert (row.n_bytes, row.n_removed) == (len(data), len(gone))
        assert row.n_spans == sum(i - 1 not in gone for i in gone)
        assert bytes(row.kept) == bytes(byte for i, byte in enumerate(data) if i not in gone)
    assert not found


def test_repeated_rows_lose_their_bytes_once(documents, rows):
    found = byte_dedup.remove_repeated_bytes(with_row_key(documents))
    assert found.count() == len(rows)


@pytest.mark.parametrize(
    "job",
    [
        exact_dedup.exact_duplicates, simhash.near_duplicates,
        substring_dedup.remove_repeats, byte_dedup.remove_repeated_bytes,
    ],
)
def test_empty_tables_give_empty_results(no_documents, job):
    assert job(with_row_key(no_documents)).count() == 0
