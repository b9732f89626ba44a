"""URL filtering by explicit rules and, where none fits, gradient-boosted trees on lexical features.

Parsing, features, training and scoring all use built-in functions only.

Odd rows: a URL that is null or has no ``://`` has an empty host and path, fits no rule, and is scored by the trees like
any other. Examples without a label teach nothing, repeated ones teach twice, and with no examples the trees allow
everything. Of two rules of one length, the longer host wins, and then ``block``. URLs of any length are read whole. No
rows give no rows, and columns named like the added ones are replaced.
"""

import string
from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from songshelf.functions.columns import bind, quoted, record
from songshelf.llm import boosting
from songshelf.operators.skew import lookup_join
from songshelf.sources.scratch import materialize

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# A suffix counts as if it had this many more allowed examples, so that a few blocked ones do not condemn it.
_SUFFIX_SMOOTHING = 20
_NUM_FOLDS = 5
_SUFFIX_FEATURES = ("suffix_frequency", "suffix_block_rate")


class UrlRule(NamedTuple):
    """Fits the lower-case ``host`` and all its subdomains, where the URL's path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


class UrlModel(NamedTuple):
    """The trees, and the table of statistics per host suffix that two of their features come from."""

    trees: boosting.Ensemble
    suffixes: DataFrame


def train(
    labelled: DataFrame,
    *,
    url: str = "url",
    label: str = "blocked",
    trees: int = 12,
    depth: int = 3,
) -> UrlModel:
    """Learn from all rows whose boolean ``label`` says whether the URL is to be blocked.

    An example sees the share of its suffix that is blocked in the other folds, which never gives its own label away.
    """
    known = labelled.filter(quoted(label).isNotNull())
    parsed = _parse_urls(known, url, quoted(label).cast("boolean").alias("blocked"))
    examples = parsed.withColumn("fold", F.pmod(F.xxhash64("url"), F.lit(_NUM_FOLDS)))
    counts = F.count("*").alias("seen"), F.count_if("blocked").alias("unwanted")
    folds = materialize(examples.groupBy("suffix", "fold").agg(*counts))
    seen, unwanted = (
        F.sum(name).over(Window.partitionBy("suffix")) for name in ("seen", "unwanted")
    )
    elsewhere = seen * F.try_divide(unwanted - F.col("unwanted"), seen - F.col("seen"))
    featured = _add_features(
        examples, folds.select("suffix", "fold", *_suffix_features(seen, elsewhere))
    )
    ensemble = boosting.fit(
        featured,
        [*_lexical_features(), *_SUFFIX_FEATURES],
        "blocked",
        trees=trees,
        depth=depth,
    )
    return UrlModel(
        ensemble,
        folds.groupBy("suffix").agg(
            *_suffix_features(F.sum("seen"), F.sum("unwanted"))
        ),
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    *,
    url: str = "url",
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, the longest ``rule`` that fits, the ``verdict`` and the trees' ``block_score``.

    A rule's verdict stands. Without one, a URL is blocked if its score is above ``threshold``.
    """
    featured = _add_features(
        _parse_urls(pages, url, F.struct(*map(quoted, pages.columns)).alias("row")),
        model.suffixes,
    )
    scored = featured.withColumns(
        {"block_score": model.trees.probability(), "fit": _longest_matching_rule(rules)}
    )
    learned = F.when(F.col("block_score") > threshold, "block").otherwise("allow")
    added = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": F.col("fit.rule"),
        "verdict": F.coalesce("fit.verdict", learned),
        "block_score": F.col("block_score"),
    }
    own = {
        name: F.col("row")[name] for name in pages.columns if name.lower() not in added
    }
    return scored.select(*(value.alias(name) for name, value in (own | added).items()))


def entropy(text: Column) -> Column:
    """The Shannon entropy of the text's characters, in bits; 0 for an empty text."""

    def of(own: Column) -> Column:
        def share(character: Column) -> Column:
            return 1 - F.length(F.replace(own, character)) / F.length(own)

        shares = F.transform(
            F.array_remove(F.array_distinct(F.split(own, "")), ""), share
        )
        return F.aggregate(
            shares, F.lit(0.0), lambda bits, part: bits - part * F.log2(part)
        )

    return bind(text, of)


def _parse_urls(rows: DataFrame, url: str, carried: Column) -> DataFrame:
    address = F.coalesce(quoted(url), F.lit(""))
    host, path, query = (
        F.regexp_extract(address, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    lowered = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    parts = rows.select(
        carried,
        address.alias("url"),
        lowered.alias("host"),
        path.alias("path"),
        query.alias("query"),
    )
    return parts.withColumn("suffix", F.substring_index("host", ".", -1))


def _lexical_features() -> dict[str, Column]:
    """Each is scaled so that its telling range lies within the trees' bins."""

    def count(part: str, pattern: str) -> Column:
        return F.regexp_count(part, F.lit(pattern))

    def percent(part: str, pattern: str) -> Column:
        return 100.0 * count(part, pattern) / F.greatest(F.length(part), F.lit(1))

    return {
        "url_length": 16 * F.log2(F.length("url") + 1),
        "host_length": F.length("host"),
        "path_length": F.length("path"),
        "query_length": F.length("query"),
        "host_depth": count("host", "[^.]+"),
        "path_depth": count("path", "[^/]+"),
        "url_digits": percent("url", "[0-9]"),
        "host_digits": percent("host", "[0-9]"),
        "host_vowels": percent("host", "[aeiou]"),
        "host_hyphens": count("host", "-"),
        "escapes": count("url", "%[0-9A-Fa-f]{2}"),
        "url_entropy": 16 * entropy(F.col("url")),
        "host_entropy": 16 * entropy(F.col("host")),
        "parameters": count("query", "[^&;]+"),
        "tracking_parameters": count(
            "query", "(?i)(?:^|[&;])(?:utm_[a-z]+|ref|aff[a-z_]*|[a-z]*clid)="
        ),
        "suffix_length": F.length("suffix"),
        "extension_length": F.length(
            F.regexp_extract("path", r"\.([A-Za-z0-9]{1,8})\z", 1)
        ),
    }


def _suffix_features(seen: Column, unwanted: Column) -> list[Column]:
    statistics = 4 * F.log2(seen + 1), 100 * unwanted / (seen + _SUFFIX_SMOOTHING)
    return [value.alias(name) for name, value in zip(_SUFFIX_FEATURES, statistics)]


def _bin_feature(value: Column) -> Column:
    return F.least(F.floor(F.coalesce(value, F.lit(0))), F.lit(boosting.MAX_BIN)).cast(
        "int"
    )


def _add_features(parsed: DataFrame, suffixes: DataFrame) -> DataFrame:
    values = _lexical_features() | {name: F.col(name) for name in _SUFFIX_FEATURES}
    key = [name for name in suffixes.columns if name not in _SUFFIX_FEATURES]
    return lookup_join(parsed, suffixes, key).withColumns(
        {name: _bin_feature(value) for name, value in values.items()}
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    choices = [F.lit(None).cast("struct<rule: string, verdict: string>")]
    for verdict, host, path in sorted(
        rules, key=lambda own: (len(own.host + own.path), len(own.host), own.verdict)
    ):
        if verdict not in ("allow", "block") or not host:
            raise ValueError(
                f"A rule needs a host and the verdict allow or block: {(verdict, host, path)}"
            )
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col(
            "path"
        ).startswith(path)
        choices.append(F.when(fits, record(rule=host + path, verdict=verdict)))
    return F.coalesce(*reversed(choices))
