"""URL filter: rules for hosts and paths, and a weighted vocabulary for everything else.

A strict term in a URL is enough to block it; soft terms block it when ``SOFT_LIMIT`` different ones
occur. An Aho-Corasick automaton finds all terms in one pass over the URL; a hit counts only where no
letter or digit stands directly before or after it, so a term inside a longer word does not.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Terms that mark adult, gambling and piracy sites.
STRICT = ("porn", "porno", "xxx", "hentai", "camgirl", "camgirls", "milf", "nsfw", "onlyfans", "warez")
SOFT = (
    "adult", "babes", "bet", "casino", "crack", "dating", "erotic", "escort", "gambling", "hookup", "keygen", "naked",
    "nude", "poker", "sex", "sexy", "slots", "torrent", "viagra",
)
SOFT_LIMIT = 2

ASCII_UPPER, ASCII_LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, query or fragment, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, PARTS, 1), ASCII_UPPER, ASCII_LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to a query or fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of ``rules`` (such as ``example.com/de/``) that fits, or null.

    A rule fits its host and all subdomains of it where the URL's path starts with the rule's path.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, rest = rule.partition("/")
        fits = (host == name) | host.endswith(f".{name}")
        found = F.when(fits & path.startswith(slash + rest), F.lit(rule)).otherwise(found)
    return found


def term_counts(url: str, automaton: ahocorasick.Automaton) -> tuple[int, int]:
    """Strict hits and different soft terms in a URL."""
    text = url.lower()
    strict, soft = 0, set()
    for end, (term, is_strict) in automaton.iter(text):
        start = end + 1 - len(term)
        if (start and text[start - 1].isalnum()) or text[end + 1 : end + 2].isalnum():
            continue
        if is_strict:
            strict += 1
        else:
            soft.add(term)
    return strict, len(soft)


def term_automaton(strict: Sequence[str] = STRICT, soft: Sequence[str] = SOFT) -> ahocorasick.Automaton:
    """The automaton over both vocabularies; a term in both is strict."""
    automaton = ahocorasick.Automaton()
    for terms, is_strict in ((soft, False), (strict, True)):
        for term in terms:
            automaton.add_word(term.lower(), (term.lower(), is_strict))
    automaton.make_automaton()
    return automaton


def judge_urls(
    pages: DataFrame, rules: dict[str, str], url: str = "url", strict: Sequence[str] = STRICT,
    soft: Sequence[str] = SOFT, soft_limit: int = SOFT_LIMIT,
) -> DataFrame:
    """``pages`` as a struct column ``page`` with host, path, the rule that fits and the verdict.

    ``rules`` maps each rule to ``allow`` or ``block``; without a fitting rule the vocabulary decides.
    A null URL, or one without ``://``, has an empty host and path; a null URL has no terms.
    """

    @F.pandas_udf("boolean")
    def listed(urls: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = term_automaton(strict, soft)
        for part in urls:
            counts = [term_counts(u or "", automaton) for u in part]
            yield pd.Series([hard > 0 or mild >= soft_limit for hard, mild in counts], dtype=bool)

    rows = pages.select(F.struct("*").alias("page"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    rows = rows.select("page", "host", "path", matching_rule(F.col("host"), F.col("path"), list(rules)).alias("rule"))
    verdict = F.when(listed(F.col("page")[url]), F.lit("block")).otherwise(F.lit("allow"))
    for rule, decision in rules.items():
        verdict = F.when(F.col("rule") == rule, F.lit(decision)).otherwise(verdict)
    return rows.select("page", "host", "path", "rule", verdict.alias("verdict"))
