"""Quality rules: repetition within a document, and lines that a host repeats across documents.

Lines are normalised (lower case, digits as 0, one space between words) and
hashed with their host.  A line that more than ``line_limit`` distinct documents
of its host have is boilerplate: menus, notices, shared footers.  A document is
rejected when what is left without its boilerplate is less than ``min_left`` of
its words; the others come back without it.

Documents with the same lines count as one, so a page copied a thousand times keeps its
lines.  Copies with edits are documents of their own, unless ``copies`` names their
groups, which then count as one each.

Texts are read twice, for their lines and for the result, and never written in
between.  Lines are counted by (host, line) with partial sums before the shuffle,
so a line of a third of all documents costs each task one row.  Boilerplate lines go
to the texts by host; only where they are too many for that are texts shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.llm.text import SPACES, let, read_table, without, words
from martsmith.operators.joins import checked_broadcast
from martsmith.session import written

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8
LINE_LIMIT = 100
MIN_LEFT = 0.2

# Boilerplate lines that are shipped to every task, of all hosts and of one; the latter are searched one by one.
SHIPPED_LINES = 1_000_000
SHIPPED_PER_HOST = 1_000

SYMBOLS = r"[#*$%&|<>]"


def _repeated_words(tokens: Column) -> Column:
    """How many words lie in windows of WINDOW words that the text has twice or more."""

    def covered(windows: Column) -> Column:
        # Equal windows are neighbours once sorted; their positions then give the words covered.
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = let(placed, lambda p: F.filter(p, lambda x, k: (
            x["h"].eqNullSafe(F.get(p, k - 1)["h"]) | x["h"].eqNullSafe(F.get(p, k + 1)["h"])
        )))
        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(
            F.sort_array(F.transform(repeated, lambda x: x["i"])),
            start,
            lambda s, i: F.struct(
                (s["n"] + i + WINDOW - F.greatest(s["end"], i)).alias("n"), (i + WINDOW).alias("end")
            ),
            lambda s: s["n"],
        )

    def count(t: Column) -> Column:
        places = F.sequence(F.lit(1), F.size(t) - WINDOW + 1)
        windows = F.transform(places, lambda i: F.xxhash64(F.slice(t, i, WINDOW)))
        any_twice = lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0)
        return F.when(F.size(t) > WINDOW, let(windows, any_twice)).otherwise(0)

    return let(tokens, count).cast("long")


def text_measures(text: Column) -> dict[str, Column]:
    """Word and repetition counts of a whole text; all 0 for null or empty ones."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda s: F.length(without(s, SPACES)) > 0)
    symbols = F.length(F.coalesce(text, F.lit(""))) - F.length(without(text, SYMBOLS))
    return {
        "n_words": F.size(words(text)).cast("long"),
        "word_chars": F.length(without(text, SPACES)).cast("long"),
        "n_symbols": symbols.cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": _repeated_words(words(text)),
    }


def _lines(text: Column, host: Column) -> Column:
    """(hash with host, words, the line as it is) of each line; the hash is null for lines without a word."""
    plain = lambda s: F.trim(F.regexp_replace(F.regexp_replace(F.lower(s), "[0-9]+", "0"), SPACES, " "))
    return F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), lambda s: let(plain(s), lambda p: F.struct(
        F.when(p != "", F.xxhash64(host, p)).alias("line"),
        F.when(p == "", 0).otherwise(1 + F.length(p) - F.length(F.replace(p, F.lit(" "), F.lit("")))).alias("words"),
        s.alias("own"),
    )))


def _without_lines(text: Column, host: Column, removed: Column) -> Column:
    """(n_words, text): the words in the lines whose hashes are ``removed``, and the text without these lines."""

    def parted(lines: Column) -> Column:
        gone = lambda x: F.coalesce(F.array_contains(removed, x["line"]), F.lit(False))
        return F.struct(
            F.aggregate(F.filter(lines, gone), F.lit(0).cast("long"), lambda n, x: n + x["words"]).alias("n_words"),
            F.array_join(F.transform(F.filter(lines, lambda x: ~gone(x)), lambda x: x["own"]), "\n").alias("text"),
        )

    whole = F.struct(F.lit(0).cast("long").alias("n_words"), text.alias("text"))
    return F.when(removed.isNull() | text.isNull(), whole).otherwise(let(_lines(text, host), parted))


def _with_boilerplate(
    docs: DataFrame, measured: DataFrame, text: Column, host: Column, limit: int, copies: DataFrame | None
) -> DataFrame:
    """``measured`` with ``removed``, boilerplate lines of the row's host; null where its text has none."""
    distinct = F.array_sort(F.array_distinct(F.array_compact(F.transform(_lines(text, host), lambda x: x["line"]))))
    written_lines = written(docs.select("doc_id", host.alias("host"), distinct.alias("distinct")), "quality_lines")
    documents = written_lines.select("doc_id", "host", F.xxhash64("distinct").alias("document"), F.explode("distinct").alias("line"))
    frequent = documents.groupBy("line").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > limit).select("line")
    held = written(documents.join(checked_broadcast(frequent), "line"), "quality_frequent")
    counted = held
    if copies is not None:
        grouped = copies.select(F.col("doc_id").alias("_id"), F.xxhash64("group").alias("_group"))
        counted = held.join(grouped, F.col("doc_id") == F.col("_id"), "left").withColumn("document", F.coalesce("_group", "document"))
    # Distinct documents first, so that a frequent line is summed in parts.
    once = counted.select("document", "host", "line").distinct()
    limits = written(once.groupBy("host", "line").count().filter(F.col("count") > limit), "quality_boilerplate")
    per_host = limits.groupBy("host").count().agg(F.sum("count").alias("all"), F.max("count").alias("most")).first()
    if (per_host["all"] or 0) <= SHIPPED_LINES and (per_host["most"] or 0) <= SHIPPED_PER_HOST:
        hosts = limits.groupBy(F.col("host").alias("_key")).agg(F.collect_set("line").alias("removed"))
        return measured.join(F.broadcast(hosts), F.col("_host").eqNullSafe(F.col("_key")), "left")
    removed = held.join(limits.select("line"), "line").groupBy(F.col("doc_id").alias("_key")).agg(F.collect_set("line").alias("removed"))
    return measured.join(removed, F.col("doc_id").eqNullSafe(F.col("_key")), "left")


def judge_quality(
    docs: DataFrame,
    text: str = "text",
    host: str = "source",
    line_limit: int = LINE_LIMIT,
    min_left: float = MIN_LEFT,
    carry: Sequence[str] = (),
    copies: DataFrame | None = None,
) -> DataFrame:
    """One row per row of ``docs``: doc_id, measures, base_failed, n_removed_words, kept and text.

    ``text`` is the document's without the boilerplate lines; the measures are those of
    the whole text.  ``docs`` needs ``doc_id``; its columns named in ``carry`` follow as
    they are, others are ignored, whatever their names.  ``copies`` (doc_id, group), with each
    doc_id once, names documents that count as one when lines are counted.  Null texts have no words and
    fail; a null host is a host of its own; rows that repeat a doc_id are judged each by
    its own text.
    """
    body, place = F.col(text), F.col(host)
    measured = docs.select(
        "doc_id", *(c.alias(k) for k, c in text_measures(body).items()), body.alias("_text"), place.alias("_host"),
        F.struct(F.lit(0), *carry).alias("_carried"),
    )
    judged = _with_boilerplate(docs, measured, body, place, line_limit, copies).withColumn(
        "_left", _without_lines(F.col("_text"), F.col("_host"), F.col("removed"))
    )
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    return judged.withColumns({"base_failed": failed, "n_removed_words": F.col("_left.n_words")}).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "n_removed_words",
        (~F.col("base_failed") & (F.col("n_words") - F.col("n_removed_words") >= min_left * F.col("n_words"))).alias("kept"),
        F.col("_left.text").alias("text"), *(F.col("_carried")[c].alias(c) for c in carry),
    )


def kept_documents(docs: DataFrame, carry: Sequence[str] = (), copies: DataFrame | None = None) -> DataFrame:
    """The rows of ``judge_quality`` that the rules keep."""
    # Written first, so that choosing rows does not work out their measures again.
    return written(judge_quality(docs, carry=carry, copies=copies), "quality_judged").filter("kept")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measures, whether the quality rules keep it, and its text without boilerplate."""
    return judge_quality(read_table(spark, folder, "documents"))
