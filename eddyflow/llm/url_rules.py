"""Allow and block rules for urls, looked up in a trie.

The trie's upper levels are host labels from the last to the first, the lower ones
path segments, so one walk down meets every rule that fits a url, and the last one met
is the longest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyflow.llm.tables import UPPER, column_of
from eddyflow.sources.tables import read_table

#: The rules' total length that a worker is asked to hold; a trie takes some 50 times as much.
MOST_RULE_BYTES = 10_000_000

RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}


def rule_trie(rules: Iterable[str]) -> dict:
    """Nested dictionaries by host label and, below the key ``/``, by path segment.

    At a node, ``None`` has the rules that end inside or before the next segment: pairs of
    their last piece and the rule.
    """
    trie: dict = {}
    for rule in rules:
        host, slash, path = rule.partition("/")
        *segments, piece = (slash + path).split("/")
        node = trie
        for step in [*reversed(host.split(".")), "/", *segments]:
            node = node.setdefault(step, {})
        node.setdefault(None, []).append((piece, rule))
    return trie


def longest_rule(trie: dict, host: str, path: str) -> str | None:
    """The fitting rule with the longest host and, of these, the longest path."""
    found, node = None, trie
    for label in reversed(host.split(".")):
        node = node.get(label)
        if node is None:
            break
        found = _longest_path(node.get("/"), path.split("/")) or found
    return found


def _longest_path(node: dict | None, segments: list[str]) -> str | None:
    found = None
    for segment in segments:
        if node is None:
            break
        fits = [x for x in node.get(None, ()) if segment.startswith(x[0])]
        found = max(fits, key=lambda x: len(x[0]))[1] if fits else found
        node = node.get(segment)
    return found


def host_and_path(url: str | None) -> tuple[str, str]:
    """Host in lower case and path of a url; both empty if it is null or has no ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    for end in "?#":
        rest = rest.partition(end)[0]
    host, slash, path = rest.partition("/")
    return host.translate(str.maketrans(UPPER, UPPER.lower())), slash + path


def judge_urls(url: Column, rules: dict[str, str] = RULES, otherwise: str = "allow") -> Column:
    """A struct ``host, path, rule, verdict`` for each url.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``.  A rule fits its host and all
    subdomains if the url's path starts with the rule's.  Of the fitting rules the one with
    the longest host wins, then the longest path.  Without any, ``rule`` is null and the
    verdict is ``otherwise``.  A null or malformed url has an empty host that no rule fits.
    """
    if sum(map(len, rules)) > MOST_RULE_BYTES:
        raise ValueError(f"rules over {MOST_RULE_BYTES} bytes don't fit a broadcast trie; judge the urls by parts of them")
    trie = SparkSession.active().sparkContext.broadcast(rule_trie(rules))

    @F.pandas_udf("host string, path string, rule string, verdict string")
    def judged(urls: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in urls:
            parts = [host_and_path(x) for x in batch]
            found = [longest_rule(trie.value, *x) for x in parts]
            yield pd.DataFrame(
                {
                    "host": [x for x, _ in parts],
                    "path": [x for _, x in parts],
                    "rule": found,
                    "verdict": [rules.get(x, otherwise) for x in found],
                }
            )

    return judged(url)


def url_rules_query(spark: SparkSession, folder: str) -> DataFrame:
    """The rule and verdict for every page's url."""
    pages = read_table(spark, folder, "pages")
    return pages.select("page_id", judge_urls(column_of(pages, "url")).alias("judged")).select("page_id", "judged.*")
