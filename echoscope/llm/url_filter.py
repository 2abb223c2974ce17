"""Judge web pages by their address: host rules first, then a weighted vocabulary.

A rule is ``host/path``, with the verdict for that host, its subdomains and all paths that start
with the rule's path; the longest rule that fits decides. An address without a rule is judged by
its words, those after ``?`` and ``#`` too: one automaton (Aho-Corasick) finds every strict and soft term in a single pass, a hit
counts only where no letter or digit touches it, and the address is blocked on one strict term
or on several distinct soft ones.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

ALLOW, BLOCK = "allow", "block"

RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}

STRICT_TERMS = ("porn", "xxx", "hentai", "casino", "escort", "escorts", "viagra", "cialis", "warez")
SOFT_TERMS = (
    "adult", "bet", "bonus", "cam", "cams", "cheap", "dating", "free", "hot", "jackpot", "loan",
    "pills", "poker", "sex", "slots", "torrent", "win", "x-rated",
)

SCHEMA = "host string, path string, rule string, verdict string, strict_hits int, soft_hits int"


def split_url(url: str | None) -> tuple[str, str]:
    """The host (A-Z lower-cased) and path of an address; both empty without ``://``."""
    scheme, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    end = min((k for k in map(rest.find, "?#") if k >= 0), default=len(rest))
    host, slash, path = rest[:end].partition("/")
    return host.encode().lower().decode(), slash + path


def rule_paths(rules: Iterable[str]) -> dict[str, list[str]]:
    """The paths of the rules by their host."""
    paths = defaultdict(list)
    for rule in rules:
        host, slash, path = rule.partition("/")
        paths[host].append(slash + path)
    return dict(paths)


def matching_rule(host: str, path: str, paths: Mapping[str, Sequence[str]]) -> str | None:
    """The longest rule that fits; between rules of one length, the one with the longer host."""
    fitting = []
    while host:
        fitting += [host + start for start in paths.get(host, ()) if path.startswith(start)]
        host = host.partition(".")[2]
    return max(fitting, key=len, default=None)


def build_vocabulary(strict: Sequence[str], soft: Sequence[str]) -> ahocorasick.Automaton:
    """An automaton that reports (term, whether it is strict) at each end of a term."""
    automaton = ahocorasick.Automaton()
    for terms, is_strict in ((soft, False), (strict, True)):
        for term in terms:
            automaton.add_word(term, (term, is_strict))
    automaton.make_automaton()
    return automaton


def vocabulary_hits(url: str, automaton: ahocorasick.Automaton) -> tuple[int, int]:
    """Numbers of distinct strict and soft terms that stand alone in the address, %-codes decoded."""
    if not len(automaton):
        return 0, 0
    text = unquote(url).lower()
    found = set()
    for end, (term, is_strict) in automaton.iter(text):
        start = end - len(term) + 1
        if not text[end + 1 : end + 2].isalnum() and not (start and text[start - 1].isalnum()):
            found.add((term, is_strict))
    n_strict = sum(is_strict for _, is_strict in found)
    return n_strict, len(found) - n_strict


def judge_urls(
    pages: DataFrame,
    key: str = "page_id",
    url: str = "url",
    rules: Mapping[str, str] = RULES,
    strict: Sequence[str] = STRICT_TERMS,
    soft: Sequence[str] = SOFT_TERMS,
    soft_limit: int = 2,
) -> DataFrame:
    """One verdict per row: the key, host, path, deciding rule and verdict, with term counts.

    Only the key and the address are read, so other columns may have any name. A null address or
    one without ``://`` has an empty host and path and no rule; its words are judged all the same. A null or empty address is allowed. Repeated rows are judged one by one. Rules must end in a slash.
    """
    for rule in rules:
        if not rule.endswith("/"):
            raise ValueError(f"rule {rule!r} must end in a slash")
    rules, paths = dict(rules), rule_paths(rules)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = build_vocabulary(strict, soft)
        for batch in batches:
            rows = []
            for address in batch.column(1).to_pylist():
                host, path = split_url(address)
                rule = matching_rule(host, path, paths)
                n_strict, n_soft = vocabulary_hits(address or "", automaton)
                by_words = BLOCK if n_strict or n_soft >= soft_limit else ALLOW
                rows.append((host, path, rule, rules.get(rule, by_words), n_strict, n_soft))
            columns = zip(*rows, strict=True) if rows else [[]] * 6
            types = (pa.string(),) * 4 + (pa.int32(),) * 2
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, map(list, columns), types)],
                [key, "host", "path", "rule", "verdict", "strict_hits", "soft_hits"],
            )

    rows = pages.select(key, url)
    return rows.mapInArrow(judge, f"`{key}` {rows.schema[0].dataType.simpleString()}, {SCHEMA}")


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page of the ``pages`` table by its address."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"))
