"""URL filter: allow and block rules in a trie over reversed host labels and path segments.

A rule such as ``example.com/en/`` covers its host with all subdomains, and there the paths
that start with its own.  The trie is walked label by label from the top-level domain down,
then path segment by path segment, and the longest rule met decides: the one with most host
labels, then the one with the longest path.  The same rule given as allow and block blocks.

A null URL or one without ``://`` has an empty host and path, which no rule fits.  Repeated
rows get equal verdicts, no rows give no rows, and no rules leave every URL at the default.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

#: Most rules of a filter, each at most ``MAX_RULE_CHARS`` long: they are sent to every task.
MAX_RULES, MAX_RULE_CHARS = 1_000_000, 2_000

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
#: Keys of a trie node that are no labels: the tree of paths, and the rules ending at a node.
_PATHS, _RULES = 0, 1


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z in lower case) and path of a URL."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    end = min((at for at in map(rest.find, "?#") if at >= 0), default=len(rest))
    host, slash, path = rest[:end].partition("/")
    return host.translate(_LOWER), slash + path


def build_trie(rules: Iterable[tuple[str, str]]) -> dict:
    """A trie of (verdict, rule) pairs, where a rule is a host directly followed by a path."""
    root: dict = {}
    for count, (verdict, rule) in enumerate(rules, 1):
        if count > MAX_RULES or len(rule) > MAX_RULE_CHARS:
            raise ValueError(f"a filter holds {MAX_RULES} rules of {MAX_RULE_CHARS} characters at most")
        if verdict not in ("allow", "block"):
            raise ValueError(f"the verdict of {rule!r} is neither allow nor block: {verdict!r}")
        host, slash, path = rule.partition("/")
        node = root
        for label in reversed(host.translate(_LOWER).split(".")):
            node = node.setdefault(label, {})
        node = node.setdefault(_PATHS, {})
        *segments, last = (slash + path).split("/")
        for segment in segments:
            node = node.setdefault(segment, {})
        # the last segment may go on in the URL, so it is kept as a text to start with
        ends = node.setdefault(_RULES, {})
        if ends.get(last, ("",))[0] != "block":
            ends[last] = (verdict, rule)
    return root


def longest_match(trie: dict, host: str, path: str) -> tuple[str | None, str | None]:
    """(rule, verdict) of the longest rule that covers the URL, or two nulls."""
    node, best = trie, None
    for label in reversed(host.split(".")):
        node = node.get(label)
        if node is None:
            break
        if _PATHS in node:
            best = _longest_path(node[_PATHS], path) or best
    return (best[1], best[0]) if best else (None, None)


def _longest_path(node: dict, path: str) -> tuple[str, str] | None:
    best = None
    *segments, last = path.split("/")
    for segment in [*segments, last]:
        ends = node.get(_RULES, {})
        fitting = [start for start in ends if segment.startswith(start)]
        if fitting:
            best = ends[max(fitting, key=len)]
        node = node.get(segment)
        if node is None:
            break
    return best


def filter_urls(
    pages: DataFrame, rules: Iterable[tuple[str, str]], url: str = "url", default: str = "allow"
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``."""
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))
    names = ["host", "path", "rule", "verdict"]
    schema = StructType([StructField(name, StringType()) for name in names])

    @F.pandas_udf(schema)
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for urls in batches:
            rows = []
            for value in urls:
                host, path = split_url(value)
                rule, verdict = longest_match(trie.value, host, path)
                rows.append((host, path, rule, verdict or default))
            yield pd.DataFrame(rows, columns=names)

    kept = [F.col(f"`{c}`") for c in pages.columns if c.lower() not in names]
    judged = pages.select(F.struct(*kept).alias("_row"), judge(F.col(f"`{url}`").cast("string")).alias("_judged"))
    return judged.select("_row.*", *[f"_judged.{name}" for name in names])
