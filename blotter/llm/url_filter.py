"""URL filtering with explicit rules, falling back to boosted trees on lexical URL features.

Training and scoring both use built-in Spark expressions only.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    exists,
    greatest,
    length,
    lit,
    log2,
    regexp_count,
    regexp_extract,
    struct,
    substring_index,
    when,
)

from blotter.llm import boosting
from blotter.llm.columns import (
    ascii_lower,
    entropy,
    find_all_matches,
    null_to_empty,
    pack_rows,
    unpack_rows,
)
from blotter.workspace import materialize, release

ALLOW, BLOCK = "allow", "block"

# Host name keywords that indicate advertising, adult, gambling and pharmacy spam sites.
SPAM_WORDS = tuple(
    "ads adult bet bets casino pills poker porn slots spam viagra xxx".split()
)

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"


@dataclass(frozen=True)
class UrlModel:
    """Boosted trees and a lookup table of labelled and blocked URL counts per host suffix."""

    trees: list[boosting.Tree]
    suffixes: DataFrame


def fit_url_model(
    labelled: DataFrame,
    *,
    n_trees: int = 12,
    depth: int = 3,
    learning_rate: float = 0.5,
    url_col: str = "url",
    label_col: str = "blocked",
) -> UrlModel:
    """Train a classifier that predicts which URLs to block, using all rows with a non-null label.

    Rows are not deduplicated. A model trained on no examples allows every URL.
    """
    if depth < 1:
        raise ValueError("A tree needs a depth of 1 at least.")
    examples = labelled.select(
        null_to_empty(url_col).alias("url"),
        col(label_col).cast("boolean").alias("label"),
    )
    examples = materialize(_with_url_parts(examples.filter(col("label").isNotNull())))
    suffix_counts = materialize(
        examples.groupBy("suffix").agg(
            count("*").alias("n_labelled"), count_if("label").alias("n_blocked")
        )
    )
    trees = boosting.fit_trees(
        _with_binned_features(examples, suffix_counts), n_trees, depth, learning_rate
    )
    release(examples)
    return UrlModel(trees, suffix_counts)


def filter_urls(
    pages: DataFrame, model: UrlModel, rules: Mapping[str, str], *, url_col: str = "url"
) -> DataFrame:
    """Add each URL's `host`, `path`, matched `rule`, `block_score` and `verdict`.

    `rules` maps `host/path` to `allow` or `block`. A rule matches its host and all subdomains when
    its path is a prefix of the URL's path. The longest rule takes precedence, and ties resolve to
    `block`. If no rule matches, the URL is blocked when its model score is above 0.5.

    The host extends from the first `://` to the next `/`, `?` or `#` and is ASCII-lowercased. The
    path extends from there to `?` or `#`. Both are empty if the URL is null or has no `://`. Such
    URLs are still scored, and there is no length limit. Each row is classified independently,
    including duplicates. Output columns overwrite existing columns of the same name. Empty input
    gives an empty result.
    """
    urls = _with_binned_features(
        _with_url_parts(pack_rows(pages, url=null_to_empty(url_col))), model.suffixes
    )
    scored = urls.withColumns(
        {
            "ruling": _match_url_rule(rules),
            "score": boosting.probability(model.trees, "bins"),
        }
    )
    model_verdict = when(col("score") > 0.5, BLOCK).otherwise(ALLOW)
    output_columns = {
        "host": col("host"),
        "path": col("path"),
        "rule": col("ruling.rule"),
        "block_score": col("score"),
        "verdict": coalesce("ruling.verdict", model_verdict),
    }
    return unpack_rows(scored, output_columns)


def label_by_host_words(
    pages: DataFrame, *, words: Collection[str] = SPAM_WORDS, url_col: str = "url"
) -> DataFrame:
    """Generate weak labels for an unlabelled crawl from host name keywords.

    Returns `url, blocked`. URLs without a host are dropped.
    """
    urls = _with_url_parts(pages.select(null_to_empty(url_col).alias("url"))).filter(
        col("host") != ""
    )
    has_keyword = exists(
        find_all_matches("host", "[a-z]+"), lambda word: word.isin(list(words))
    )
    return urls.select("url", has_keyword.alias("blocked"))


def _with_url_parts(urls: DataFrame) -> DataFrame:
    host, path, query = (
        regexp_extract("url", _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    parsed = urls.withColumns({"host": ascii_lower(host), "path": path, "query": query})
    return parsed.withColumn("suffix", substring_index("host", ".", -1))


def _with_binned_features(urls: DataFrame, suffix_counts: DataFrame) -> DataFrame:
    """Add lexical features binned on fixed scales: logarithmic for counts, linear for ratios."""

    def count_matches(column: str, pattern: str) -> Column:
        return regexp_count(column, lit(pattern))

    n_labelled, n_blocked = (
        coalesce(name, lit(0)) for name in ("n_labelled", "n_blocked")
    )
    counts = [
        *(length(part) for part in ("url", "host", "path", "query", "suffix")),
        count_matches("path", "/[^/]"),
        count_matches("host", r"\."),
        count_matches("host", "-"),
        count_matches("query", "[^&;]+"),
        length(regexp_extract("path", r"\.([^./]*+)\z", 1)),
    ]
    ratios = [
        *(
            count_matches(part, "[0-9]") / greatest(length(part), lit(1))
            for part in ("url", "host")
        ),
        *(entropy(col(part)) / 8 for part in ("url", "host")),
        (n_blocked + 1) / (n_labelled + 2),
        log2(n_labelled + 1) / 64,
    ]
    scaled = [6 * log2(n + 1) for n in counts] + [
        boosting.N_BINS * ratio for ratio in ratios
    ]
    return urls.join(suffix_counts, "suffix", "left").withColumn(
        "bins", boosting.bin_features(scaled)
    )


def _match_url_rule(rules: Mapping[str, str]) -> Column:
    """Return the highest-priority matching rule and its verdict, or null if no rule matches."""
    cases = []
    for rule in sorted(
        rules, key=lambda rule: (-len(rule), rules[rule] != BLOCK, rule)
    ):
        if rules[rule] not in (ALLOW, BLOCK):
            raise ValueError(
                f"The rule {rule!r} must {ALLOW} or {BLOCK}, not {rules[rule]!r}."
            )
        host, slash, path = rule.partition("/")
        is_match = concat(lit("."), "host").endswith(f".{host.lower()}")
        is_match &= col("path").startswith(slash + path)
        rule_result = struct(lit(rule).alias("rule"), lit(rules[rule]).alias("verdict"))
        cases.append(when(is_match, rule_result))
    return coalesce(*cases, lit(None).cast("struct<rule: string, verdict: string>"))
