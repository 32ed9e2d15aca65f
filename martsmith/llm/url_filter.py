"""Judge URLs by pattern rules, running only the rules whose rarest token the URL has.

A rule is text in which ``*`` stands for anything and ``^`` for a separator (any
character but a letter or digit, or either end); everything else is literal.
``||`` in front anchors the rule at a host or one of its parent domains.  Rules
are matched against the lower-cased host followed by the path.

Literal runs of letters and digits that a rule bounds on both sides must be
whole tokens of every URL the rule fits.  Each rule is filed under the one of
its tokens that the fewest URLs of the table have; a URL's tokens then fetch its
candidate rules, and only those run their regular expressions.  Rules without
such a token are filed under the empty token, which every URL has.

The index is part of the plan, so URLs are judged where they are read: no
shuffle, no join, and one pass for the token counts.
"""

from __future__ import annotations

import json
import re
import zlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.llm.text import read_table, upper_to_lower

ALLOW, BLOCK = "allow", "block"

# The index travels with every task; larger lists belong in several passes.
MAX_RULES = 50_000

_TOKEN = re.compile(r"[A-Za-z0-9]+")
_NO_TOKEN = r"[^A-Za-z0-9]+"
_RULE = "struct<listed:boolean,size:int,name:string,verdict:string,pattern:string>"


@dataclass(frozen=True)
class UrlRule:
    """``listed`` rules, such as a site list, beat all others; then the longest wins."""

    text: str
    verdict: str
    listed: bool = False

    @property
    def name(self) -> str:
        return self.text.removeprefix("||")

    @property
    def pattern(self) -> str:
        parts = {"*": ".*", "^": "(?:[^A-Za-z0-9]|^|$)"}
        body = "".join(parts.get(c, re.escape(c)) for c in self.name)
        return "(?s)" + (r"^(?:[^/]*\.)?" if self.text.startswith("||") else "") + body

    @property
    def tokens(self) -> list[str]:
        """Literal tokens that any URL this rule fits has as whole tokens."""
        name, anchored = self.name, self.text.startswith("||")
        found = []
        for m in _TOKEN.finditer(name):
            starts = anchored if m.start() == 0 else name[m.start() - 1] != "*"
            if starts and m.end() < len(name) and name[m.end()] != "*":
                found.append(m[0])
        return found


SITE_RULES = (
    UrlRule("||org/", ALLOW, listed=True),
    UrlRule("||example.org/es/", BLOCK, listed=True),
    UrlRule("||example.org/en/1", BLOCK, listed=True),
    UrlRule("||com/fr/", ALLOW, listed=True),
    UrlRule("||com/de/", BLOCK, listed=True),
)

# Words that mark gambling, adult and pill-shop addresses wherever they stand.
TOPIC_RULES = tuple(
    UrlRule(f"^{word}^", BLOCK)
    for word in ("casino", "poker", "betting", "slots", "porn", "xxx", "sex", "escort", "viagra", "cialis")
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of ``url``; both empty for null or without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return upper_to_lower(host), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _tokens(site: Column) -> Column:
    return F.array_distinct(F.concat(F.array(F.lit("")), F.split(site, _NO_TOKEN)))


def token_counts(sites: DataFrame, rules: tuple[UrlRule, ...]) -> dict[str, int]:
    """How many rows of ``sites(site)`` have each token of the rules; at most one count a token."""
    wanted = sorted({t for r in rules for t in r.tokens})
    if not wanted:
        return {}
    token = F.explode(_tokens(F.col("site"))).alias("token")
    counts = sites.select(token).filter(F.col("token").isin(wanted)).groupBy("token").count()
    return dict(counts.collect())


def _index(rules: tuple[UrlRule, ...], counts: dict[str, int]) -> list[dict[str, list[dict]]]:
    """Rules by their rarest token, the tokens dealt into buckets by checksum."""
    buckets: list[dict] = [{} for _ in range(1 + len(rules) // 4)]
    for rule in rules:
        token = min(rule.tokens, key=lambda t: (counts.get(t, 0), -len(t), t), default="")
        entry = {"listed": rule.listed, "size": len(rule.name), "name": rule.name}
        entry |= {"verdict": rule.verdict, "pattern": rule.pattern}
        buckets[zlib.crc32(token.encode()) % len(buckets)].setdefault(token, []).append(entry)
    return buckets


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...], url: str = "url", default: str = ALLOW) -> DataFrame:
    """``pages`` with the columns host, path, rule, verdict and matched_by.

    ``rule`` names the listed rule that decided, ``matched_by`` the deciding rule
    of any kind; both are null where none did, and the verdict is then
    ``default``.  Equal rows get equal answers, and columns of ``pages`` with one
    of the five names are replaced.
    """
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules; at most {MAX_RULES} fit one pass")
    host, path = host_and_path(F.col(url))
    sited = pages.withColumns({"host": host, "path": path})
    site = F.concat("host", "path")
    buckets = _index(rules, token_counts(sited.select(site.alias("site")), rules))
    index = F.from_json(F.lit(json.dumps(buckets)), f"array<map<string,array<{_RULE}>>>")

    def fetch(token: Column) -> Column:
        bucket = F.get(index, (F.crc32(token) % len(buckets)).cast("int"))
        return F.coalesce(F.element_at(bucket, token), F.array().cast(f"array<{_RULE}>"))

    # Listed rules tell capitals from small letters in the path; all others don't.
    lower = upper_to_lower(site)
    candidates = F.flatten(F.transform(F.array_union(_tokens(site), _tokens(lower)), fetch))
    fitting = F.filter(candidates, lambda r: F.regexp_like(F.when(r["listed"], site).otherwise(lower), r["pattern"]))
    # Structs compare field by field: listed rules first, then the longest.
    best = F.array_max(fitting)
    return sited.withColumn("_best", best).withColumns(
        {
            "rule": F.when(F.col("_best.listed"), F.col("_best.name")),
            "verdict": F.coalesce(F.col("_best.verdict"), F.lit(default)),
            "matched_by": F.col("_best.name"),
        }
    ).drop("_best")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path, deciding site rule and verdict."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, SITE_RULES + TOPIC_RULES).drop("url")
