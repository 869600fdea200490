"""Near duplicates against all pairs, compared in plain Python."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from rillet.llm import minhash_join

SCHEMA = "doc_id long, text string"


def expected(rows):
    """(doc_id, n_shingles, component_id, kept) of every row."""
    sets = []
    for _, text in rows:
        words = (text or "").lower().split()
        sets.append({tuple(words[j : j + 5]) for j in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} - {()})
    group = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        alike = sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
        if alike and group[a] != group[b] and None not in (rows[a][0], rows[b][0]):
            group = [group[a] if g == group[b] else g for g in group]
    least = {g: min((row[0] for row, own in zip(rows, group) if own == g and row[0] is not None), default=None) for g in group}
    return sorted(((i, len(s), least[g], i == least[g]) for (i, _), s, g in zip(rows, sets, group)), key=str)


def made_up(seed):
    """Edited copies at all distances, a passage that most share, copies, short and empty texts."""
    rng = random.Random(seed)
    new = lambda n: [f"v{rng.randrange(10**6)}" for _ in range(n)]
    passage, rows = new(60), []
    for base, copies, edits in ((new(200), 30, 5), (new(100), 30, 4), (passage + new(30), 20, 3), (new(3000), 4, 60)):
        for _ in range(copies):
            words = list(base)
            for _ in range(rng.randrange(edits)):
                words[rng.randrange(len(words))] = new(1)[0]
            rows.append(" ".join(words))
    rows += [" ".join(new(20) + passage) for _ in range(30)] + [rows[0].upper()] * 5 + ["a b", "A  b", "a b c d e", None, "", " \n", "a"]
    rng.shuffle(rows)
    ids = rng.sample(range(-500, 500), len(rows))
    return [*zip(ids, rows), (None, rows[0]), (700, "one id"), (700, "of two texts"), (701, "of two texts"), (702, "twice the same"), (702, "twice the same")]


@pytest.mark.parametrize("seed, block", [(1, 1024), (2, 5)])
def test_near_duplicates_match_brute_force(spark, seed, block):
    rows = made_up(seed)
    docs = spark.createDataFrame(rows, SCHEMA).withColumns({"n": F.lit("x"), "node": F.lit(0), "component_id": F.lit(0)})
    got = minhash_join.near_duplicates(docs, block_docs=block).collect()
    assert sorted(map(tuple, got), key=str) == expected(rows)


def test_every_two_documents_of_different_groups_meet_in_a_large_cell(spark):
    rows = [(1, i, 0 if i < 60 else i, [i], [i]) for i in range(100)]
    cells = spark.createDataFrame(rows, "cell long, node long, group long, signature array<long>, shingles array<long>")
    parts = {}
    for row in minhash_join._dealt(cells, 10, 10**6).collect():
        parts.setdefault(row.part, set()).add(row.node)
    met = {pair for part in parts.values() for pair in itertools.combinations(sorted(part), 2)}
    assert max(map(len, parts.values())) < 60
    assert met >= {(a, b) for a, b in itertools.combinations(range(100), 2) if b >= 60}


def test_no_documents(spark):
    assert minhash_join.near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
