"""Near-duplicate groups against comparing all pairs in plain Python; texts are made up."""

from __future__ import annotations

import random
import re
from itertools import combinations

from martsmith.llm import near_dedup
from martsmith.llm.components import smallest_reachable
from martsmith.llm.near_dedup import near_duplicates
from martsmith.llm.text import read_table
from tests.llm.rows import by_id, documents


def shingles(text, n=4):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def smallest(nodes, links):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


def expected(texts):
    sets = {i: shingles(t) for i, t in texts.items()}
    links = []
    for a, b in combinations(sets, 2):
        x, y = sets[a], sets[b]
        if x and y and 5 * min(len(x), len(y)) >= 4 * max(len(x), len(y)) and 100 * len(x & y) >= 80 * len(x | y):
            links.append((a, b))
    groups = smallest(sets, links)
    return {i: (len(sets[i]), groups[i], groups[i] == i) for i in sets}


def answers(df):
    return {i: (r.n_shingles, r.component_id, r.kept) for i, r in by_id(df).items()}


def test_documents_equal_all_pairs(spark, sf001):
    texts = {r.doc_id: r.text for r in read_table(spark, sf001, "documents").collect()}
    assert answers(near_dedup.document_groups(spark, sf001)) == expected(texts)


def test_large_groups_chains_and_shared_passages(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 7)
    monkeypatch.setattr(near_dedup, "_CELLS", 500)
    r = random.Random(5)
    word = lambda: "".join(r.choices("abcdefgh", k=5))
    base = [word() for _ in range(90)]
    texts = {}
    for i in range(60):  # edits that leave some pairs above and some below the limit
        own = list(base)
        for place in r.sample(range(90), r.randint(0, 3)):
            own[place] = word()
        texts[1000 - i] = " ".join(own)
    chain = [word() for _ in range(100)]
    for i in range(12):  # only neighbours are similar
        texts[2000 + i] = " ".join(chain)
        chain = chain[8:] + [word() for _ in range(8)]
    for i in range(20):  # a passage that strangers share
        texts[3000 + i] = " ".join(base[:50] + [word() for _ in range(30)])
    assert answers(near_duplicates(documents(spark, texts), words=4)) == expected(texts)


def test_odd_texts(spark):
    texts = {9: None, 8: "", 7: " \n", 6: "a b", 5: "A  B", 4: "a b c", 3: "É x y z", 2: "é x y z", 1: "w " * 200_000, 0: "w w w w w"}
    docs = documents(spark, texts).withColumnRenamed("lang", "id").withColumnRenamed("source", "n_shingles")
    assert answers(near_duplicates(docs, words=4)) == expected(texts)
    assert near_duplicates(documents(spark, {})).collect() == []
    rows = near_duplicates(documents(spark, [(3, "a b"), (3, "a b"), (None, "a b"), (None, "c d")])).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in rows) == [
        (0, 0, True), (0, 3, False), (3, 3, True), (3, 3, True)]


def test_components_of_random_graphs(spark):
    r = random.Random(1)
    links = [(r.randrange(300), r.randrange(300)) for _ in range(200)] + [(i, i + 1) for i in range(400, 460)]
    found = {x.id: x.group for x in smallest_reachable(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    nodes = {n for a, b in links if a != b for n in (a, b)}
    groups = smallest(nodes, [x for x in links if x[0] != x[1]])
    assert found == {n: group for n, group in groups.items() if n != group}


def test_rows_of_one_id_are_one_document(spark):
    a, b, c = ("".join(f"{x}{i} " for i in range(30)) for x in "abc")
    docs = documents(spark, [(3, a), (5, a + "end"), (5, b), (5, ""), (7, b), (8, c), (None, c), (9, "")])
    got = {(r.doc_id, r.n_shingles > 0, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == {(3, True, 3), (5, True, 3), (5, False, 3), (7, True, 3), (8, True, 8), (None, True, 8), (9, False, 9)}


def test_long_texts_with_a_shared_template(spark):
    """Templates of 60 to 95% of texts beyond what a sketch holds whole."""
    r = random.Random(9)
    word = lambda: "".join(r.choices("abcdefgh", k=6))
    template = [word() for _ in range(500)]
    texts = {i: " ".join(template[:part] + [word() for _ in range(500 - part)]) for i, part in enumerate([300, 420, 440, 450, 475] * 12)}
    assert answers(near_duplicates(documents(spark, texts), words=4)) == expected(texts)
