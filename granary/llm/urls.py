"""Judge pages by their urls: site rules first, then a vocabulary of telling terms.

A rule names a host, for itself and its subdomains, and how the path begins; the longest
rule that fits decides. Where none does, one Aho-Corasick pass finds the vocabulary's terms
in host and path. A term counts where no letter or digit touches it. One strict term blocks
the url, and so do soft terms whose weights, each term taken once, reach ``SOFT_LIMIT``.

The built-in terms are an example; :func:`weighted_terms` takes a vocabulary from a table.

A null url or one without ``://`` has an empty host and path, and is allowed. Each row is
judged on its own, so repeated rows get one verdict.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"

#: Terms that block a url alone.
STRICT_TERMS = ("adult", "casino", "hentai", "malware", "phishing", "porn", "porno", "spam", "viagra", "warez", "xxx")
#: Terms that block a url together.
SOFT_TERMS = {
    **dict.fromkeys(("nude", "poker", "sex"), 1.5),
    **dict.fromkeys(("ads", "bet", "bets", "bonus", "cheap", "crack", "dating", "free", "jackpot", "loan", "pills", "replica", "slots", "torrent", "track", "tracker"), 1.0),
    **dict.fromkeys(("discount", "win"), 0.5),
}
SOFT_LIMIT = 2.0
#: The most terms of a vocabulary; they take about 200 bytes each in every task.
MAX_TERMS = 500_000

VERDICT_TYPE = "struct<host: string, path: string, rule: string, verdict: string, terms: array<string>>"
_ARROW_VERDICT = pa.struct(
    [("host", pa.string()), ("path", pa.string()), ("rule", pa.string()), ("verdict", pa.string()), ("terms", pa.list_(pa.string()))]
)
_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def host_and_path(url: str | None) -> tuple[str, str]:
    """The host in lower case, and the path without query and fragment."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    rest = rest.partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return host.translate(_LOWER), slash + path


class UrlJudge:
    """Site rules and a vocabulary, ready to judge urls."""

    def __init__(self, rules: Iterable[tuple[str, str]], strict: Iterable[str], soft: Mapping[str, float], soft_limit: float):
        import ahocorasick

        self._rules: dict[str, list[tuple[str, str, str]]] = {}
        for site, verdict in rules:
            host, slash, path = site.partition("/")
            self._rules.setdefault(host.translate(_LOWER), []).append((slash + path, site, verdict))
        self._terms = ahocorasick.Automaton()
        for term, weight in {**soft, **dict.fromkeys(strict, soft_limit)}.items():
            self._terms.add_word(term, (term, weight))
        self._terms.make_automaton()
        self._limit = soft_limit

    def rule(self, host: str, path: str) -> tuple[str, str] | None:
        """The longest rule that fits, with its verdict."""
        fits, at = [], 0
        while host:
            fits += [(site, verdict) for start, site, verdict in self._rules.get(host[at:], ()) if path.startswith(start)]
            at = host.find(".", at) + 1
            if not at:
                break
        return max(fits, key=lambda fit: len(fit[0]), default=None)

    def terms(self, text: str) -> dict[str, float]:
        """The terms that stand alone in a lower-case text, with their weights."""
        if not len(self._terms):
            return {}
        found = {}
        for last, (term, weight) in self._terms.iter(text):
            first = last - len(term) + 1
            if not (first and text[first - 1].isalnum()) and not text[last + 1 : last + 2].isalnum():
                found[term] = weight
        return found

    def judge(self, url: str | None) -> dict:
        host, path = host_and_path(url)
        terms = self.terms(host + path.translate(_LOWER))
        rule = self.rule(host, path) or (None, BLOCK if sum(terms.values()) >= self._limit else ALLOW)
        return {"host": host, "path": path, "rule": rule[0], "verdict": rule[1], "terms": sorted(terms)}


def weighted_terms(table: DataFrame, max_terms: int = MAX_TERMS) -> dict[str, dict[str, float] | list[str]]:
    """The ``strict`` and ``soft`` terms of :func:`judge_urls` from a table of ``term`` and ``weight``.

    A NULL weight makes a term strict, and so does any row of a term that has several;
    otherwise its greatest weight counts. Terms are put in lower case; rows without one are
    left out. Every task holds the vocabulary, so more than ``max_terms`` are an error.
    """
    term = F.translate("term", ascii_uppercase, ascii_lowercase).alias("term")
    known = table.where("term <> ''").groupBy(term).agg(F.max("weight").alias("weight"), F.bool_or(F.col("weight").isNull()).alias("strict"))
    rows = known.limit(max_terms + 1).collect()
    if len(rows) > max_terms:
        raise ValueError(f"the vocabulary has more than {max_terms} terms")
    return {"strict": [r.term for r in rows if r.strict], "soft": {r.term: float(r.weight) for r in rows if not r.strict}}


def judge_urls(
    url: Column,
    rules: Iterable[tuple[str, str]] = (),
    strict: Iterable[str] = STRICT_TERMS,
    soft: Mapping[str, float] = SOFT_TERMS,
    soft_limit: float = SOFT_LIMIT,
) -> Column:
    """The verdict on each url, as ``VERDICT_TYPE``. Rules are pairs like ``("example.com/en/", "block")``."""
    made: list[UrlJudge] = []
    rules, strict, soft = list(rules), list(strict), dict(soft)

    def judge(column: pa.Array) -> pa.Array:
        if not made:
            made.append(UrlJudge(rules, strict, soft, soft_limit))
        return pa.array([made[0].judge(u) for u in column.to_pylist()], _ARROW_VERDICT)

    return F.arrow_udf(judge, VERDICT_TYPE)(url)
