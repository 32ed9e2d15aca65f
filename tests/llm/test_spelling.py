"""Spelling variants against comparing all words in plain Python; words are made up."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from martsmith.llm import spelling
from martsmith.llm.spelling import count_words, letter_runs, spelling_variants
from tests.llm.rows import documents


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts):
    near = defaultdict(list)
    for a in counts:
        for b in counts:
            if a < b and abs(len(a) - len(b)) < 2 and one_edit(a, b):
                near[a].append(b)
                near[b].append(a)
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda w: (-counts[w], w))
        if counts[best] >= 10 * counts[word]:
            form[word] = best
    rows = {}
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        rows[word] = (form.get(word), root, n, len(near[word]), counts[form[word]] if word in form else None)
    return rows


def answers(df):
    return {r.word: tuple(r)[1:] for r in df.collect()}


def counted(spark, counts):
    return spark.createDataFrame(list(counts.items()), "word string, n long")


def edited(r, word, letters):
    i = r.randrange(len(word))
    return r.choice([word[:i] + word[i + 1 :], word[:i] + r.choice(letters) + word[i:], word[:i] + r.choice(letters) + word[i + 1 :]])


def made_up(r, letters, n, size):
    words = {"".join(r.choices(letters, k=r.randint(*size))) for _ in range(n)}
    for _ in range(3):
        words |= {edited(r, w, letters) for w in sorted(words)[::2] if w}
    return {w: r.choice([2, 3, 20, 30, 400, 5_000, 60_000]) for w in words if w}


def test_equals_all_pairs(spark):
    r = random.Random(4)
    counts = made_up(r, "ab", 60, (1, 9)) | made_up(r, "abcdeé", 120, (7, 14)) | made_up(r, "xyÿ", 20, (30, 60))
    assert answers(spelling_variants(counted(spark, counts))) == expected(counts)


def test_crowded_keys_are_dealt_out(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK", 7)
    monkeypatch.setattr(spelling, "_CELLS", 300)
    counts = made_up(random.Random(5), "abc", 150, (5, 8))
    assert answers(spelling_variants(counted(spark, counts))) == expected(counts)


def test_words_of_texts(spark):
    texts = {1: "Nothing NOTHING, nothing-ness×÷ Ünique_ünique", 2: None, 3: "", 4: "seven77 letters letters " + "z" * 100_000}
    docs = documents(spark, texts).withColumnRenamed("lang", "word").withColumnRenamed("source", "n")
    words = Counter(r.word for r in letter_runs(docs).collect())
    assert words == {"nothing": 3, "letters": 2, "z" * 100_000: 1}  # Ünique has six letters, as Ü is not in lower case
    assert answers(count_words(letter_runs(docs))) == {"nothing": (3,), "letters": (2,)}


def test_no_words_and_very_long_ones(spark):
    assert spelling_variants(counted(spark, {"a": 1}).limit(0)).count() == 0
    long = "long" * 20_000
    counts = {long: 50, long[1:]: 5, long[:-1] + "x": 5, long[2:]: 5}
    got = answers(spelling_variants(counted(spark, counts)))
    assert got == expected(counts) and got[long[2:]][1] == long[2:]
