import hashlib
import zlib

import pytest

from fleetpulse.llm import merkle


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row, text):
    fields = [row["doc_id"], row["source"], row["lang"], row["n_chars"], text]
    return digest(*["-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields])


def tree(leaves):
    """Root of a list of digests and, per leaf, the levels of (left, right) digests."""
    paths, nodes = [[] for _ in leaves], [(d, [i]) for i, d in enumerate(leaves)]
    while len(nodes) > 1:
        runs = [nodes[i : i + 16] for i in range(0, len(nodes), 16)]
        for run in runs:
            for place, (_, members) in enumerate(run):
                sides = ("".join(d for d, _ in run[:place]), "".join(d for d, _ in run[place + 1 :]))
                for member in members:
                    paths[member].append(sides)
        nodes = [(digest(*[d for d, _ in run]), [m for _, ms in run for m in ms]) for run in runs]
    return nodes[0][0], paths


def expected(rows):
    sources = sorted({r["source"] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        own = [r for r in rows if r["source"] == source]
        own.sort(key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf_of(r, r["text"])))
        trees.append((own, *tree([leaf_of(r, r["text"]) for r in own])))
    root, tops = tree([subroot for _, subroot, _ in trees])
    for (own, subroot, paths), top in zip(trees, tops, strict=True):
        for row, path in zip(own, paths, strict=True):
            whole = path + top
            text = row["text"]
            if text is not None and row["doc_id"] is not None and zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            node = leaf_of(row, text)
            for left, right in whole:
                node = digest(left, node, right)
            proof = digest(*[left + right for left, right in whole])
            yield (row["doc_id"], leaf_of(row, row["text"]), subroot, root, proof, node, node == root)


def made_up_rows(sizes):
    """Invented documents: ``sizes`` has the number of documents per source."""
    rows = [
        {"doc_id": 7 * i + len(source or ""), "source": source, "lang": None if i % 3 else "en", "n_chars": i, "text": f"Text {i} É"}
        for source, size in sizes.items() for i in range(size)
    ]
    return rows


SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


@pytest.mark.parametrize(
    "sizes",
    [{"a": 1}, {"a": 1, None: 2}, {"é": 16, "z": 17, None: 1, "": 33}, {"big": 4101, "b": 256, "c": 257}, {f"s{i}": 1 for i in range(40)}],
)
def test_proofs_equal_those_of_a_plain_tree(spark, tmp_path, sizes):
    rows = made_up_rows(sizes)
    rows += [rows[0], {**rows[0], "text": None}, {**rows[0], "doc_id": None}, {**rows[0], "text": ""}]
    frame = spark.createDataFrame([tuple(r.values()) for r in rows], SCHEMA)
    frame.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    found = merkle.tamper_checked_manifest(spark, str(tmp_path)).collect()
    key = lambda row: tuple(str(value) for value in row)
    assert sorted(map(tuple, found), key=key) == sorted(expected(rows), key=key)


def test_any_change_breaks_the_proof(spark, documents):
    proven = merkle.manifest(documents)
    assert proven.count() == documents.count()
    assert proven.filter(merkle.folded(proven.leaf, proven.path) != proven.root).isEmpty()
    assert proven.filter(merkle.folded(merkle.leaf_digest(proven.leaf), proven.path) == proven.root).isEmpty()


def test_columns_that_clash_and_no_documents(spark, no_documents):
    assert merkle.manifest(no_documents).count() == 0
    clashing = spark.createDataFrame([(1, "s", None, 1, "t", 5, 6, "x", "y")], SCHEMA + ", rank int, size int, node string, tree string")
    assert merkle.manifest(clashing).count() == 1
