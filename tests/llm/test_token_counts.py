"""Counts after edits equal encoding the edited texts anew."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martsmith.llm import token_counts
from martsmith.llm.text import read_table
from martsmith.llm.token_counts import CountedText, apply_edits, count_tokens, segments, tree
from martsmith.llm.tokens import WordTokenizer, tokenizer_path
from tests.llm.rows import by_id, documents

TOKENIZER = WordTokenizer(tokenizer_path())


def counted(text):
    parts = segments(text)
    return CountedText(text, tree(list(map(len, parts))), tree(TOKENIZER.count(parts).tolist()), TOKENIZER)


TEXT = st.lists(st.sampled_from(["the", "longer", " ", "\n", ",", "x", "é", "3"]), max_size=60).map("".join)


@settings(max_examples=300, deadline=None)
@given(TEXT, st.lists(st.tuples(st.integers(0, 200), st.integers(0, 60), TEXT), max_size=5), st.sampled_from([3, 10]))
def test_any_edits_equal_encoding_anew(text, edits, segment):
    before, token_counts.SEGMENT = token_counts.SEGMENT, segment
    try:
        row, at_once = counted(text), counted(text)
        for start, size, new in edits:
            start = min(start, len(text))
            end = min(start + size, len(text))
            row.replace(start, end, new)
            at_once.replace(start, end, new)
            text = text[:start] + new + text[end:]
            assert (row.text, row.chars[1], row.tokens[1]) == (text, len(text), TOKENIZER.count([text])[0])
        assert (at_once.text, at_once.chars, at_once.tokens) == (text, row.chars, row.tokens)
    finally:
        token_counts.SEGMENT = before


def test_documents_with_edits(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    edit = F.struct(F.lit(5).alias("start"), F.lit(9).alias("end"), F.lit("new").alias("text"))
    rows = by_id(apply_edits(count_tokens(docs, TOKENIZER).withColumn("edits", F.array(edit)), TOKENIZER))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert rows.keys() == texts.keys()
    after = [t[:5] + "new" + t[9:] for t in texts.values()]
    assert [r.text for r in map(rows.get, texts)] == after
    assert [rows[i].n_tokens for i in texts] == TOKENIZER.count(after).tolist()
    assert [rows[i].n_tokens_before for i in texts] == TOKENIZER.count(list(texts.values())).tolist()
    longest = max(texts, key=lambda i: len(texts[i]))
    assert rows[longest].encoded_chars < 2 * token_counts.SEGMENT < len(texts[longest])


def test_odd_rows(spark):
    docs = documents(spark, [(1, None), (1, ""), (None, "a b"), (2, "word " * 100_000)]).withColumnRenamed("lang", "n_tokens")
    edits = F.from_json(F.lit('[{"start":9000000,"end":0,"text":" c"},{"start":9000000,"end":0,"text":" d"}]'),
                        "array<struct<start:long,end:long,text:string>>")
    rows = apply_edits(count_tokens(docs, TOKENIZER).withColumn("edits", edits), TOKENIZER).collect()
    assert sorted((r.n_tokens_before, r.n_tokens, r.text[-4:]) for r in rows) == [
        (0, 2, " c d"), (0, 2, " c d"), (2, 4, " c d"), (100_000, 100_002, " c d")]
    none = count_tokens(documents(spark, {}), TOKENIZER).withColumn("edits", F.lit(None).cast("array<struct<start:long,end:long,text:string>>"))
    assert apply_edits(none, TOKENIZER).collect() == []
