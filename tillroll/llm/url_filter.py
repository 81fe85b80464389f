"""URL filter: rules indexed by their rarest literal token.

A url's tokens fetch the rules that can match it at all; only those run their
regular expression.  A url with few rule tokens costs a few dictionary lookups,
however long the rule list is.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(r"[a-z0-9]+")


@dataclass(frozen=True)
class Rule:
    """A verdict for urls that the pattern matches: site rules see host and path, others the query too.

    ``tokens`` are literal runs of letters and digits that every match holds as
    whole tokens.  Site rules win over rules of words, and longer names over shorter.
    """
    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    site: bool

    @cached_property
    def expression(self) -> re.Pattern:
        """Compiled when a url first needs it."""
        return re.compile(self.pattern, re.S)

    def fits(self, host: str, path: str, rest: str = "") -> bool:
        return bool(self.expression.match(host + path + ("" if self.site else rest)))


def site_rule(verdict: str, name: str) -> Rule:
    """A rule such as ``example.com/en/``: a host with all its subdomains, and how the path starts."""
    host, slash, path = name.partition("/")
    # The last token of a path such as "/en" may go on in the url, so it is no whole token.
    whole = host.lower() + slash + (path if not path or not path[-1].isalnum() else re.sub(r"[A-Za-z0-9]+$", "", path))
    return Rule(name, verdict, r"(?:[^/]*\.)?" + re.escape(host.lower() + slash + path), tuple(TOKEN.findall(whole.lower())), True)


def words_rule(verdict: str, name: str) -> Rule:
    """A rule for urls that hold words in a given order, such as ``free * spins`` or ``casino* bonus``.

    Words are whole runs of letters and digits, whatever their case, with any
    marks between them.  ``*`` as a word of its own stands for anything in
    between, and behind a word for more letters and digits.  Host, path and
    query all count.
    """
    gap, pattern, tokens = "", "", []
    for word in name.lower().split():
        if word == "*":
            gap = "[^a-z0-9](?:.*[^a-z0-9])?"
            continue
        stem = word.removesuffix("*")
        if not TOKEN.fullmatch(stem):
            raise ValueError(f"not a word of letters and digits: {word!r} in {name!r}")
        pattern += (gap if pattern else "") + stem + ("[a-z0-9]*" if word != stem else "")
        gap = "[^a-z0-9]+"
        if word == stem:
            tokens.append(stem)
    if not pattern:
        raise ValueError(f"a rule needs a word: {name!r}")
    return Rule(name, verdict, rf"(?i:.*(?<![a-z0-9]){pattern}(?![a-z0-9]))", tuple(tokens), False)


SITE_RULES = (
    site_rule("allow", "com/"), site_rule("block", "example.com/en/"), site_rule("allow", "www.example.com/en/"),
    site_rule("block", "net/es/"), site_rule("block", "net/fr/"),
)
# Addresses of spam, gambling, adult pages and drug shops, and of pages that
# sites generate without end or that hold no text of their own.
WORDS_RULES = tuple(words_rule("block", name) for name in (
    "adult", "betting", "casino", "escort", "gambling", "jackpot", "payday", "pills", "poker", "porn", "slots", "spam",
    "viagra", "warez", "xxx",
    "adult* dating", "best * replica watches", "buy * backlinks", "buy * followers", "buy * online * prescription",
    "cheap * handbags outlet", "cheap * jerseys", "cheap * online pharmacy", "crack* software download", "earn money * home",
    "essay writing service", "free * movies download", "free * spins", "free cam* chat", "free robux", "get rich quick",
    "hot singles", "keygen * download", "live sex", "lose weight * fast", "no prescription", "online bet*", "online pharmacy",
    "replica handbags", "serial key* * crack", "sports bet*", "weight loss * pills", "work from home * money",
    "action edit", "add to cart", "calendar * day", "cart checkout", "cgi bin", "feed atom", "feed rss", "forgot password",
    "index php title special", "lost password", "my account orders", "print * version", "replytocom", "search results page",
    "sessionid", "share * facebook", "sort asc", "sort desc", "tag * page", "user login", "user register", "wp admin",
    "wp json", "wp login"))


def split_url(url: str | None) -> tuple[str, str, str]:
    """Host (A-Z lower-cased), path and the rest of a url; all empty for null or without ``://``."""
    whole = (url or "").partition("://")[2]
    before = re.split(r"[?#]", whole, maxsplit=1)[0]
    host, slash, path = before.partition("/")
    return (host.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass"), slash + path,
            whole[len(before):])


def token_counts(pages: DataFrame, rules: tuple[Rule, ...], url: str = "url") -> dict[str, int]:
    """How many urls hold each token that occurs in a rule; the result is no larger than the rules."""
    tokens = sorted({t for rule in rules for t in rule.tokens})
    if not tokens:
        return {}
    held = F.array_distinct(F.split(F.lower(F.col(url)), "[^a-z0-9]+"))
    found = pages.select(F.explode(F.array_intersect(held, F.array(*map(F.lit, tokens)))).alias("token"))
    return {r["token"]: r["count"] for r in found.groupBy("token").count().collect()}


class RuleIndex:
    """Rules by their rarest token; rules without a token are tried on every url."""

    def __init__(self, rules: tuple[Rule, ...], counts: dict[str, int]):
        self.by_token: dict[str, list[Rule]] = {}
        self.always = []
        for rule in rules:
            if rule.tokens:
                rarest = min(rule.tokens, key=lambda t: (counts.get(t, 0), t))
                self.by_token.setdefault(rarest, []).append(rule)
            else:
                self.always.append(rule)

    def candidates(self, url: str) -> list[Rule]:
        """The rules whose expressions must run on a url (host and all behind it), the winning ones first."""
        tokens = set(TOKEN.findall(url.lower()))
        found = [r for t in tokens & self.by_token.keys() for r in self.by_token[t]] + self.always
        return sorted(found, key=lambda r: (r.site, len(r.name), r.name), reverse=True)

    def best(self, host: str, path: str, rest: str = "") -> Rule | None:
        """The matching rule that wins, or none; ``rest`` is what follows the path."""
        for rule in self.candidates(host + path + rest):
            if rule.fits(host, path, rest):
                return rule
        return None


def judge(pages: DataFrame, sites: tuple[Rule, ...] = SITE_RULES, words: tuple[Rule, ...] = WORDS_RULES) -> DataFrame:
    """Verdict on the url of every page row.

    ``rule`` names the site rule that decided, and is null where none fits; then
    a rule of words may decide.  ``word_rule`` names that one.  Everything else
    is allowed, null urls included.
    """
    rules = sites + words
    counts = token_counts(pages, rules)

    def run(batches):
        index = RuleIndex(rules, counts)
        for batch in batches:
            parts = [split_url(u) for u in batch.column(1).to_pylist()]
            found = [index.best(*p) for p in parts]
            yield pa.record_batch(
                [batch.column(0), pa.array([h for h, _, _ in parts], pa.string()), pa.array([p for _, p, _ in parts], pa.string()),
                 pa.array([r.name if r and r.site else None for r in found], pa.string()),
                 pa.array([r.verdict if r else "allow" for r in found], pa.string()),
                 pa.array([r.name if r and not r.site else None for r in found], pa.string())],
                names=["page_id", "host", "path", "rule", "verdict", "word_rule"])
    return pages.select(F.col("page_id").cast("long"), "url").mapInArrow(
        run, "page_id long, host string, path string, rule string, verdict string, word_rule string")
