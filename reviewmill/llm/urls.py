"""Judging URLs by explicit rules and, where none fits, by boosted trees on how the URL is spelt.

Training and judging use built-in functions only.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewmill.functions.literals import string_array
from reviewmill.llm.boosting import BoostedTrees, fit_trees, to_bin
from reviewmill.llm.frames import evaluate_once
from reviewmill.operators.joins import prepare_lookup
from reviewmill.sources.workspace import materialize

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"

# A suffix needs this many labelled URLs to get statistics, or the trees would learn each URL's own label from them.
_MIN_SUPPORT = 10


class UrlRule(NamedTuple):
    """Fits ``host`` and its subdomains where the path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """The trees, and for each kind of suffix a table of its values' support and share of blocked URLs."""

    trees: BoostedTrees
    suffix_statistics: Sequence[DataFrame]


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; empty if there is none."""
    host = F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 2), F.lit(""))


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add each ``url``'s host and path, and the longest ``rule`` that fits with its ``verdict``, or nulls.

    Between equally long rules, blocking wins.
    """
    ordered = sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block", rule),
    )
    fields = [
        string_array(getattr(rule, name) for rule in ordered).alias(name)
        for name in UrlRule._fields
    ]

    def fits(rule: Column) -> Column:
        within = F.concat(F.lit("."), "host").endswith(F.concat(F.lit("."), rule.host))
        return within & F.col("path").startswith(rule.path)

    parsed = pages.withColumns(
        {"host": url_host(F.col("url")), "path": url_path(F.col("url"))}
    )
    matched = parsed.withColumn("rule", F.get(F.filter(F.arrays_zip(*fields), fits), 0))
    return matched.withColumns(
        {"rule": F.concat("rule.host", "rule.path"), "verdict": F.col("rule.verdict")}
    )


def label_by_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """The URLs that a rule decides, as training examples, for when no hand-labelled list is at hand."""
    return apply_rules(pages.select("url"), rules).select(
        "url", (F.col("verdict") == "block").alias("blocked")
    )


def train_url_model(
    labelled: DataFrame, trees: int = 10, depth: int = 3, learning_rate: float = 0.5
) -> UrlModel:
    """Learn from all rows of ``url`` and ``blocked``. Those with a null label are skipped; repeats all count.

    The features are the lengths of URL and host, the depth of path and host, the shares of digits, the entropy of
    the characters, the numbers of parameters and of hyphens in the host, and how often URLs with the same top-level
    domain, domain, first folder and file extension occur and are blocked.
    """
    examples = materialize(
        labelled.select("url", F.col("blocked").cast("int").alias("label")).dropna(
            subset="label"
        )
    )
    counted = examples.select(
        "label", F.posexplode(_suffix_keys(F.col("url"))).alias("kind", "key")
    )
    counted = counted.groupBy("kind", "key").agg(
        F.count("*").alias("support"), F.avg("label").alias("blocked_share")
    )
    stored = materialize(counted.filter(F.col("support") >= _MIN_SUPPORT))
    total = stored.count()
    statistics = [
        prepare_lookup(stored.filter(F.col("kind") == kind).drop("kind"), total)
        for kind in range(4)
    ]
    return UrlModel(
        fit_trees(_add_bins(examples, statistics), trees, depth, learning_rate),
        statistics,
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add host, path, rule, ``verdict`` (allow or block) and the model's ``block_probability`` to each ``url``.

    The verdict is the rule's, if one fits. Otherwise a probability above the threshold blocks, and a tie allows.
    A null URL, or one without ``://``, has an empty host and path and is judged by the model. URLs are read whole,
    however long. Every row is kept, repeated or not, an empty table stays empty, and columns with the names above
    are replaced.
    """
    ruled = apply_rules(pages, rules).drop("block_probability")
    binned = _add_bins(
        ruled.select(F.struct("*").alias("page"), "url"), model.suffix_statistics
    )
    scored = binned.select(
        "page.*", model.trees.probability("bins").alias("block_probability")
    )
    predicted = F.when(F.col("block_probability") > threshold, "block").otherwise(
        "allow"
    )
    return scored.withColumn("verdict", F.coalesce("verdict", predicted))


def character_entropy(text: Column) -> Column:
    """Bits per character under the text's own character frequencies."""

    def from_sorted(letters: Column) -> Column:
        marked = F.transform(
            letters,
            lambda letter, at: F.when(
                ~letter.eqNullSafe(F.get(letters, at + 1)), at + 1
            ),
        )

        def from_run_ends(ends: Column) -> Column:
            counts = F.transform(
                ends, lambda end, at: end - F.coalesce(F.get(ends, at - 1), F.lit(0))
            )
            shares = F.transform(counts, lambda count: count / F.size(letters))
            return F.aggregate(
                shares, F.lit(0.0), lambda bits, share: bits - share * F.log2(share)
            )

        return evaluate_once(
            F.filter(marked, lambda end: end.isNotNull()), from_run_ends
        )

    return evaluate_once(F.sort_array(F.split(text, "")), from_sorted)


def _suffix_keys(url: Column) -> Column:
    """Hashes of the top-level domain, the domain, the first folder and the file extension."""

    def keys(parts: Column) -> Column:
        host, path = parts[0], parts[1]
        domains = [F.substring_index(host, ".", -labels) for labels in (1, 2)]
        places = [
            F.regexp_extract(path, pattern, 1)
            for pattern in ("^/([^/]*)/", r"\.([A-Za-z0-9]{1,8})\z")
        ]
        return F.array(*map(F.xxhash64, domains + places))

    return evaluate_once(F.array(url_host(url), url_path(url)), keys)


def _add_bins(rows: DataFrame, suffix_statistics: Sequence[DataFrame]) -> DataFrame:
    url = F.coalesce(F.col("url"), F.lit(""))
    host = F.col("host")
    path = F.col("path")

    def count(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    features = [
        F.log2(F.length(url) + 1) / 12,
        F.log2(F.length(host) + 1) / 8,
        count(path, "[^/]+") / 64,
        count(host, "[^.]+") / 64,
        count(url, "[0-9]") / (F.length(url) + 1),
        count(host, "[0-9]") / (F.length(host) + 1),
        character_entropy(url) / 8,
        count(F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1), "[^&;]+") / 64,
        count(host, "-") / 64,
    ]
    rows = rows.withColumns(
        {"host": url_host(url), "path": url_path(url), "keys": _suffix_keys(url)}
    )
    rows = rows.withColumn("bins", F.array(*map(to_bin, features))).drop("host", "path")
    # A suffix without statistics falls into the lowest bins.
    known = F.array(
        to_bin(F.log2("support") / 40), to_bin(0.02 + 0.98 * F.col("blocked_share"))
    )
    for kind, statistics in enumerate(suffix_statistics):
        rows = rows.withColumn("key", F.col("keys")[kind]).join(
            statistics, "key", "left"
        )
        rows = rows.withColumn("bins", F.concat("bins", known)).drop(
            *statistics.columns
        )
    return rows
