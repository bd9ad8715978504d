"""Judging web pages by their address: site rules first, then a weighted vocabulary.

A rule names a host and the start of a path; it holds for the host's subdomains
too, and the longest rule that fits decides.  Other addresses are searched for
terms, from the first character to the last.  One strict term is enough to block an
address, soft terms only if several different ones occur.  Terms count as whole
words: ``essex.example`` has no ``sex``.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from unicodedata import combining, normalize
from urllib.parse import unquote

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_FROM = 2
"""Terms whose weights sum to this block an address: one strict term, or two soft ones."""

# Words that by themselves mark an address as gambling, pornography, drug sale or spam.
STRICT_TERMS = {
    "any": "casino casinos escort escorts hentai poker porn porno sex spam viagra cialis xxx",
    "de": "gluecksspiel sexkontakte sportwetten spielautomaten",
    "es": "apuestas putas tragaperras",
    "fr": "machines-a-sous paris-sportifs putes",
}
# Words that do so only together with others.
SOFT_TERMS = {
    "en": "ads adult bet bets bonus buy cam cams cheap click credit deals farm free hot jackpot loan loans nude pharmacy pills prize slots track tracker win x",
    "de": "billig einsatz erotik gewinn gewinnspiel gratis guenstig heiss kaufen kostenlos kredit nackt pillen wetten",
    "es": "apuesta barato baratos comprar desnudas farmacia ganar prestamo prestamos pastillas premio",
    "fr": "acheter gagner gratuit gratuits nue nues pari paris-en-ligne pilules pret rencontres",
}
TERMS = {term: weight for weight, terms in ((1, SOFT_TERMS), (BLOCK_FROM, STRICT_TERMS)) for line in terms.values() for term in line.split()}

MAX_TERMS = 1_000_000
"""Every task holds the whole vocabulary, so a larger one is refused."""

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def host_and_path(url: str | None) -> tuple[str, str]:
    """Host with A-Z lower-cased, and path without query; both empty without ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    ends = [k for k in map(rest.find, "/?#") if k >= 0]
    host = rest[: min(ends, default=len(rest))]
    path = rest[len(host) :].partition("?")[0].partition("#")[0]
    return host.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass"), path


def terms_of(table: DataFrame) -> dict[str, int]:
    """The vocabulary in a table with columns ``term`` and ``weight``; the largest weight of a repeated term counts.

    Rows without a term or weight are left out.
    """
    least = table.select(F.col("term").cast("string"), F.col("weight").cast("int")).where("term != '' and weight is not null")
    rows = least.groupBy("term").agg(F.max("weight").alias("weight")).limit(MAX_TERMS + 1).collect()
    if len(rows) > MAX_TERMS:
        raise ValueError(f"a vocabulary has at most {MAX_TERMS} terms")
    return {r["term"]: r["weight"] for r in rows}


def _plain(text: str) -> str:
    """Lower case, without accents and percent codes."""
    text = unquote(text).lower()
    return text if text.isascii() else "".join(c for c in normalize("NFKD", text) if not combining(c))


class UrlFilter:
    def __init__(self, rules: Mapping[str, str], terms: Mapping[str, int]):
        self.rules: dict[str, list[tuple[str, str, str]]] = {}
        for rule in sorted(rules, key=len, reverse=True):
            host, _, path = rule.partition("/")
            self.rules.setdefault(host, []).append((f"/{path}", rule, rules[rule]))
        self.terms = ahocorasick.Automaton()
        for term, weight in terms.items():
            self.terms.add_word(_plain(term), (_plain(term), weight))
        self.terms.make_automaton()

    def rule(self, host: str, path: str) -> tuple[str, str] | None:
        """The longest rule for the address, and its verdict."""
        fitting, name = [], host
        while name:
            fitting += [(rule, verdict) for start, rule, verdict in self.rules.get(name, ()) if path.startswith(start)]
            name = name.partition(".")[2]
        return max(fitting, key=lambda x: len(x[0]), default=None)

    def _found(self, text: str, shortest: int = 1) -> dict[str, int]:
        """The terms that stand in ``text`` as whole words, with their weights."""
        text, found = _plain(text), {}
        for end, (term, weight) in self.terms.iter(text) if len(self.terms) else ():
            start = end - len(term) + 1
            if len(term) >= shortest and not text[max(0, start - 1) : start].isalnum() and not text[end + 1 : end + 2].isalnum():
                found[term] = weight
        return found

    def weight(self, url: str) -> int:
        """The summed weight of the different terms in an address.

        After ``?`` or ``#`` single letters are values like any other, not terms.
        """
        ends = [k for k in map(url.find, "?#") if k >= 0]
        end = min(ends, default=len(url))
        return sum((self._found(url[:end]) | self._found(url[end:], shortest=2)).values())

    def judge(self, url: str | None) -> tuple[str, str, str | None, str]:
        host, path = host_and_path(url)
        if decided := self.rule(host, path):
            return host, path, *decided
        return host, path, None, "block" if self.weight(url or "") >= BLOCK_FROM else "allow"


def judged(pages: DataFrame, rules: Mapping[str, str] = RULES, terms: Mapping[str, int] = TERMS, name: str = "judged") -> DataFrame:
    """Add a struct with ``host``, ``path``, ``rule`` and ``verdict`` for each ``url`` of ``pages``.

    ``rule`` is null where the vocabulary decided; ``terms_of`` reads one from a
    table.  Addresses without ``://`` have an empty host and path, so no rule fits,
    but their terms count.  Null and empty ones are allowed.  Every row is judged by
    itself, so repeated rows agree.  A column called ``name`` is replaced.
    """
    rules, terms = dict(rules), dict(terms)

    @F.pandas_udf("host string, path string, rule string, verdict string")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        each = UrlFilter(rules, terms)
        for urls in batches:
            yield pd.DataFrame([each.judge(x) for x in urls], columns=["host", "path", "rule", "verdict"], dtype="object")

    return pages.withColumn(name, judge("url"))
