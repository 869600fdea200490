"""The manifest against a plain Merkle tree in Python."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from rillet.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string, size string"


def sha(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    values = [row.doc_id, row.source, row.lang, row.n_chars, text]
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes):
    """The root, and the siblings of each node as (left, right) on every level."""
    paths, spots = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, spots):
            run = i - i % 8
            path.append((nodes[run:i], nodes[i + 1 : run + 8]))
        nodes = [sha(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
        spots = [i // 8 for i in spots]
    return nodes[0], paths


def expected(rows, received):
    langs = sorted({r.lang for r in rows}, key=lambda l: (l is not None, (l or "").encode()))
    found, subroots = [], []
    for lang in langs:
        mine = sorted((r for r in rows if r.lang == lang), key=lambda r: ((r.doc_id is not None, r.doc_id or 0), leaf(r, r.text)))
        subroot, paths = tree([leaf(r, r.text) for r in mine])
        subroots.append(subroot)
        found.append((mine, paths))
    root, tops = tree(subroots)
    out = []
    for (mine, paths), subroot, top in zip(found, subroots, tops):
        for row, path in zip(mine, paths):
            node = leaf(row, received(row))
            for left, right in path + top:
                node = sha(*left, node, *right)
            proof = sha(*[x for left, right in path + top for x in left + right])
            out.append((row.doc_id, leaf(row, row.text), subroot, root, proof, node, node == root))
    return out


def order(rows):
    return sorted(map(tuple, rows), key=str)


@pytest.mark.parametrize("levels", [1, 4])
def test_proofs_equal_those_of_a_plain_tree(spark, monkeypatch, levels):
    # Superblocks of eight nodes make small trees several superblocks high.
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", 8**levels)
    big = 2**60
    rows = [(big + i * i, f"Text {i} é", "en" if i % 3 else None, None if i % 5 else "web", i, "x", "y") for i in range(700)]
    rows += [(5, "One", "fr", "web", 3, "x", "y"), (6, None, "de", None, None, "x", "y"), (7, "", "", "", 0, "x", "y")]
    rows += [(8, "Twice", "de", "web", 5, "x", "y")] * 2 + [(8, "Other", "de", "web", 5, "x", "y"), (None, "No id", "de", "web", 5, "x", "y")]
    rows += [(9, "Long " * 200_000, "日本", "web", 5, "x", "y")]
    docs = spark.createDataFrame(rows, SCHEMA)
    changed = lambda row: row.text and (row.text.lower() if (row.doc_id or 0) % 2 else row.text)
    received = F.when(F.coalesce("doc_id", F.lit(0)) % 2 == 1, F.lower("text")).otherwise(F.col("text"))
    got = manifest.prove(docs, received).collect()
    assert order(got) == order(expected(docs.collect(), changed))
    assert {r.doc_id: r.verified for r in got if r.doc_id is not None and r.doc_id < 9} == {5: False, 6: True, 7: True, 8: True}


def test_documents_as_stored_belong_to_the_dataset(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    got = manifest.prove(docs).collect()
    assert len(got) == docs.count() and all(r.verified for r in got)
    assert order(got) == order(expected(docs.collect(), lambda row: row.text))


def test_no_documents_and_a_single_one(spark):
    assert manifest.prove(spark.createDataFrame([], SCHEMA)).collect() == []
    only = manifest.prove(spark.createDataFrame([(1, "a", None, "b", 1, "x", "y")], SCHEMA)).first()
    assert only.root == only.subroot == only.leaf and only.verified and only.proof_sha256 == sha()
