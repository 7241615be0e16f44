"""Allow and block pages by URL with a cascade of Bloom filters instead of a join.

A rule is a host and the beginning of a path; it fits the host and all its subdomains, and the
longest fitting rule decides. Every URL has a few keys that a rule could equal, and all keys of the
corpus are known, so membership can be exact: the first filter holds the listed keys, the second the
corpus keys that the first admits by mistake, the third the listed keys that the second admits, and
so on until no mistake is left. The first filter's error rate is the list's share of the corpus keys,
which keeps the mistakes, and so the whole cascade, about as small as the list itself.
"""

from __future__ import annotations

import functools
import math
import os
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession

from launchframe.session import materialize

#: Longest match wins; ``host/path`` with the verdict for it.
RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
#: Where no rule fits, hosts with one of these words in a label are blocked.
BLOCKED_WORDS = ("ads", "adult", "bets", "casino", "pills", "spam")

_HOST_END = re.compile(r"[/?#]")
_PATH_END = re.compile(r"[?#]")
_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
SCHEMA = "page_id long, host string, path string, rule string, verdict string"


class BloomFilter:
    """A Bloom filter of strings; ``seed`` makes the filters of a cascade independent."""

    def __init__(self, keys: Iterable[str], error: float, seed: int):
        keys = list(keys)
        self._hashes = max(1, round(-math.log2(error)))
        self._bits, self._seed = max(8, math.ceil(len(keys) * self._hashes / math.log(2))), seed
        self._field = bytearray(self._bits // 8 + 1)
        for key in keys:
            for bit in self._places(key):
                self._field[bit >> 3] |= 1 << (bit & 7)

    def _places(self, key: str) -> list[int]:
        digest = xxhash.xxh3_128_intdigest(key.encode("utf-8", "surrogatepass"), self._seed)
        first, step = digest >> 64, digest & 0xFFFFFFFFFFFFFFFF | 1
        return [(first + k * step) % self._bits for k in range(self._hashes)]

    def __contains__(self, key: str) -> bool:
        return all(self._field[bit >> 3] >> (bit & 7) & 1 for bit in self._places(key))


class Cascade:
    """Exact membership in ``listed`` for every key of the universe that gave ``mistakes``."""

    def __init__(self, first: BloomFilter, listed: set[str], mistakes: set[str]):
        self.levels, held, others = [first], listed, mistakes
        while others:
            self.levels.append(BloomFilter(others, 0.5, len(self.levels)))
            held, others = others, {key for key in held if key in self.levels[-1]}

    def __contains__(self, key: str) -> bool:
        depth = next((k for k, level in enumerate(self.levels) if key not in level), len(self.levels))
        return depth % 2 == 1


def host_and_path(url: str | None) -> tuple[str, str]:
    """Lower-cased host and the path; both empty without ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    end = found.start() if (found := _HOST_END.search(rest)) else len(rest)
    return rest[:end].translate(_LOWER), _PATH_END.split(rest[end:], maxsplit=1)[0]


def rule_keys(host: str, path: str, path_lengths: list[int]) -> list[str]:
    """Every rule that could fit, longest first."""
    labels = host.split(".") if host else []
    hosts = [".".join(labels[k:]) for k in range(len(labels))]
    return sorted((h + path[:n] for h in hosts for n in path_lengths if n <= len(path)), key=len, reverse=True)


def word_keys(host: str) -> list[str]:
    """The words in the host's labels, as keys that no rule can equal."""
    return [f"word:{word}" for label in host.split(".") for word in label.split("-") if word]


def build_cascade(universe: DataFrame, listed: set[str]) -> Cascade:
    """The cascade that is exact for ``listed`` over all keys of ``universe`` (one column, distinct)."""
    first = BloomFilter(listed, min(0.5, max(1, len(listed)) / max(1, universe.count())), 0)

    def admitted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [key for key in batch.column(0).to_pylist() if key in first and key not in listed]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string())], ["key"])

    # About as many keys as are listed: the error rate above is chosen for that.
    mistakes = universe.mapInArrow(admitted, "key string").toArrow()["key"].to_pylist()
    return Cascade(first, listed, set(mistakes))


def filter_urls(pages: DataFrame, rules: dict[str, str] | None = None, blocked_words: Iterable[str] = BLOCKED_WORDS,
                id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``page_id``, ``host``, ``path``, the deciding ``rule`` and the ``verdict`` for every page.

    A null URL, or one without ``://``, has an empty host and path, fits no rule and is allowed. Each
    row is judged by itself, repeated rows too; URLs of any length are read whole; an empty table
    gives no rows; other columns are ignored.
    """
    rules = RULES if rules is None else rules
    lengths = sorted({len(rule) - rule.index("/") for rule in rules})

    longest = max(lengths, default=0)

    def keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = {(host, path[:longest]) for host, path in map(host_and_path, batch.column(0).to_pylist())}
            found = {key for part in parts for key in rule_keys(*part, lengths) + word_keys(part[0])}
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], ["key"])

    universe = materialize(pages.select(pages[url_col]).mapInArrow(keys, "key string").distinct(), "url-keys")
    allowed = build_cascade(universe, {rule for rule, verdict in rules.items() if verdict == "allow"})
    blocked = build_cascade(universe, {rule for rule, verdict in rules.items() if verdict == "block"}
                            | {f"word:{word}" for word in blocked_words})

    def judge(host: str, path_start: str) -> tuple[str | None, str]:
        for key in rule_keys(host, path_start, lengths):
            if key in blocked or key in allowed:
                return key, "block" if key in blocked else "allow"
        return None, "block" if any(key in blocked for key in word_keys(host)) else "allow"

    def verdicts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = functools.lru_cache(maxsize=100_000)(judge)
        for batch in batches:
            parts = [host_and_path(url) for url in batch.column(1).to_pylist()]
            found = [seen(host, path[:longest]) for host, path in parts]
            columns = [*zip(*parts), *zip(*found)] or [()] * 4
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.string()) for c in columns)],
                                             ["page_id", "host", "path", "rule", "verdict"])

    return pages.select(pages[id_col].cast("long"), pages[url_col]).mapInArrow(verdicts, SCHEMA)


def read_list(entries: DataFrame) -> tuple[dict[str, str], list[str]]:
    """Rules and blocked words from rows of ``entry`` and ``verdict``.

    The verdict is ``allow`` or ``block`` for a host, with or without the beginning of a path, and ``word``
    for a word that blocks the hosts it stands in.
    """
    rows = [(r.entry.strip().translate(_LOWER) if r.verdict == "word" else r.entry.strip(), r.verdict) for r in entries.collect()]
    if unknown := {verdict for _, verdict in rows} - {"allow", "block", "word"}:
        raise ValueError(f"unknown verdicts: {sorted(map(str, unknown))}")
    places = [(entry.partition("/"), verdict) for entry, verdict in rows if verdict != "word"]
    return ({f"{host.translate(_LOWER)}/{path}": verdict for (host, _, path), verdict in places},
            [entry for entry, verdict in rows if verdict == "word"])


def url_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every page of the crawl, by the CSV list at ``URL_LIST`` or else the built-in one."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    if path := os.environ.get("URL_LIST"):
        return filter_urls(pages, *read_list(spark.read.csv(path, "entry string, verdict string", header=True)))
    return filter_urls(pages)
