"""Allow or block pages by URL, using explicit rules first and then a weighted blocklist matched with Aho-Corasick."""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_extract,
    struct,
    translate,
    when,
)

from comove.llm.columns import unused_column_prefix, select_with_results


class UrlRule(NamedTuple):
    """A rule to ``allow`` or ``block`` paths that start with ``path`` on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"


class TermBlocklist(NamedTuple):
    """Terms and thresholds for blocking URLs.

    A URL is blocked if it matches any strict term, or at least ``soft_terms`` distinct soft terms whose
    total weight is at least ``soft_weight``.
    """

    strict: Sequence[str]
    soft: Mapping[str, float]
    soft_terms: int = 2
    soft_weight: float = 4


# Terms associated with adult, gambling, pharma-spam and ad-farm sites. Soft terms also have legitimate uses:
# weight 3 is suspicious in any context, while weight 1 is suspicious only alongside other terms.
SPAM_BLOCKLIST = TermBlocklist(
    strict=(
        "casino",
        "casinos",
        "cialis",
        "hentai",
        "porn",
        "porno",
        "sportsbook",
        "viagra",
        "warez",
        "xxx",
    ),
    soft={
        **dict.fromkeys(
            (
                "adult",
                "bets",
                "betting",
                "escort",
                "jackpot",
                "nude",
                "payday",
                "pills",
                "sex",
                "spam",
            ),
            3,
        ),
        **dict.fromkeys(
            (
                "ads",
                "bet",
                "bonus",
                "cams",
                "clicks",
                "dating",
                "loans",
                "poker",
                "slots",
                "track",
            ),
            2,
        ),
        **dict.fromkeys(
            ("cash", "cheap", "farm", "free", "girls", "hot", "prize", "win", "x"), 1
        ),
    },
)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    blocklist: TermBlocklist = SPAM_BLOCKLIST,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``strict_hits``, ``soft_hits`` and ``soft_weight``.

    The host extends from the first ``://`` in ``url`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased.
    The path follows it up to ``?`` or ``#``. The longest matching rule determines the verdict, with ties going
    to the earlier rule. If none matches, ``rule`` is null and the blocklist applies. Terms are matched
    case-insensitively against the full percent-decoded URL. Each term counts once, and matches adjacent to a
    letter are ignored. No shuffle is required.

    Without ``://``, host and path are empty but terms are still matched. A null or empty URL is allowed.
    """
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("a rule's verdict must be allow or block")
    url = make_valid_utf8(coalesce("url", lit("")))
    host, path = (
        regexp_extract(url, r"://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    temp_prefix = unused_column_prefix(pages)
    parsed = pages.withColumns({f"{temp_prefix}host": host, f"{temp_prefix}path": path})
    host = col(f"{temp_prefix}host")
    path = col(f"{temp_prefix}path")

    rule = _longest_matching_rule(host, path, rules)
    hits = _match_terms(url, blocklist)
    meets_soft_thresholds = (hits.soft_hits >= blocklist.soft_terms) & (
        hits.soft_weight >= blocklist.soft_weight
    )
    blocklist_verdict = when(
        (hits.strict_hits > 0) | meets_soft_thresholds, "block"
    ).otherwise("allow")
    return select_with_results(
        parsed,
        pages,
        host=host,
        path=path,
        rule=rule.text,
        verdict=coalesce(rule.verdict, blocklist_verdict),
        strict_hits=hits.strict_hits,
        soft_hits=hits.soft_hits,
        soft_weight=hits.soft_weight,
    )


def _longest_matching_rule(
    host: Column, path: Column, rules: Sequence[UrlRule]
) -> Column:
    rule_exprs = []
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        domain = rule.host.lower()
        is_match = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(
            rule.path
        )
        rule_struct = struct(
            lit(domain + rule.path).alias("text"), lit(rule.verdict).alias("verdict")
        )
        rule_exprs.append(when(is_match, rule_struct))
    return coalesce(
        *rule_exprs, lit(None).cast("struct<text: string, verdict: string>")
    )


def _match_terms(url: Column, blocklist: TermBlocklist) -> Column:
    strict_terms = {term.lower() for term in blocklist.strict}
    soft_weights = {term.lower(): weight for term, weight in blocklist.soft.items()}
    automaton = ahocorasick.Automaton()
    for term in (*strict_terms, *soft_weights):
        automaton.add_word(term, term)
    automaton.make_automaton()

    def score_url(raw_url: str) -> tuple[int, int, float]:
        padded = f" {unquote(raw_url).lower()} "
        matches = automaton.iter(padded) if len(automaton) else ()
        terms = {
            term
            for end, term in matches
            if not (padded[end - len(term)].isalpha() or padded[end + 1].isalpha())
        }
        return (
            len(terms & strict_terms),
            len(terms - strict_terms),
            sum(soft_weights[term] for term in sorted(terms - strict_terms)),
        )

    @arrow_udf("strict_hits int, soft_hits int, soft_weight double")
    def score_urls(urls: pa.Array) -> pa.Array:
        fields = {
            "strict_hits": pa.int32(),
            "soft_hits": pa.int32(),
            "soft_weight": pa.float64(),
        }
        return pa.array(map(score_url, urls.to_pylist()), pa.struct(fields))

    return score_urls(url)
