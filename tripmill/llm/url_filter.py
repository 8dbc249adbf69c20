"""Allow or block URLs by a list of host and path rules, using only Spark SQL.

Each URL is expanded into lookup expressions: a host suffix followed by a path prefix. These are
equi-joined to the rules on a SHA-256 prefix, the full digest confirms each match, and the longest
rule takes precedence. Expressions are limited to the label counts and path lengths the rules need,
so a URL with a thousand labels or segments costs no more than a typical one.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    expr,
    lit,
    regexp_extract,
    rtrim,
    sha2,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    translate,
)

from tripmill.llm.joins import salted_join

VERDICTS = ("allow", "block")

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host from the first `://` to `/`, `?` or `#`; empty if absent."""
    return _ascii_lowercase(
        coalesce(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1), lit(""))
    )


def url_path(url: Column | str) -> Column:
    """Extract the path from after the host up to `?` or `#`; empty if absent."""
    return coalesce(regexp_extract(url, _HOST_AND_PATH_PATTERN, 2), lit(""))


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    prefix_bytes: int = 4,
    max_broadcast_rules: int = 100_000,
) -> DataFrame:
    """Return `page_id`, `url`, `host`, `path`, `rule` and `verdict` for each row of `pages`.

    `rules` has a `host`, a `path` that starts with a slash, and a `verdict`. A rule matches its
    host and all subdomains when its path is a prefix of the URL's path. The longest rule takes
    precedence, with ties broken by the longer host and then in favour of `block`.

    If no rule matches the original URL, `rule` is null. To prevent bypasses, the URL is then
    matched in normalized form: without its user, port and trailing dot, and with `/` for an empty
    path. If nothing matches, as for a null URL or one without `://`, the verdict is `default`.
    Rules containing nulls are ignored, and other malformed rules raise `ValueError`. Duplicate rows
    get the same result, null ids pass through, other columns are ignored, and empty input produces
    empty output.
    """
    if default not in VERDICTS:
        raise ValueError(f"default must be one of {VERDICTS}")
    rules = rules.select(
        _ascii_lowercase(col("host")).alias("host"), "path", "verdict"
    ).dropna()
    well_formed = col("verdict").isin(*VERDICTS) & col("path").startswith("/")
    rule_stats = rules.agg(
        F.count("*").alias("rules"),
        count_if(~well_formed | col("host").contains("/")).alias("malformed"),
        coalesce(F.max(size(split("host", r"\."))), lit(1)).alias("labels"),
        collect_set(expr("if(endswith(path, '/'), length(path), NULL)")).alias(
            "to_slash"
        ),
        collect_set(expr("if(endswith(path, '/'), NULL, length(path))")).alias(
            "to_any"
        ),
    ).first()
    if rule_stats.malformed:
        raise ValueError(
            f"{rule_stats.malformed} rules lack a bare host, a leading slash or a verdict"
        )

    parsed = pages.select(
        "page_id", "url", url_host("url").alias("host"), url_path("url").alias("path")
    )
    expressions = _build_lookup_expressions(
        parsed.select("host", "path").distinct(),
        rule_stats.labels,
        rule_stats.to_slash,
        rule_stats.to_any,
    ).withColumn("digest", sha2("expression", 256))
    rule = concat("host", "path")
    precedence = struct(F.length(rule), F.length("host"), "verdict", rule.alias("rule"))
    hashed_rules = rules.select(
        sha2(rule, 256).alias("rule_digest"), precedence.alias("precedence")
    )

    expressions = expressions.withColumn(
        "prefix", substring("digest", 1, 2 * prefix_bytes)
    )
    hashed_rules = hashed_rules.withColumn(
        "prefix", substring("rule_digest", 1, 2 * prefix_bytes)
    )
    if rule_stats.rules <= max_broadcast_rules:
        candidates = expressions.join(broadcast(hashed_rules), "prefix")
    else:
        candidates = salted_join(
            expressions, hashed_rules, ["prefix"], ["host", "path"]
        )
    # Comparing the digests within the aggregate keeps them from becoming a second join key.
    confirmed = expr("if(digest = rule_digest, struct(as_written, precedence), NULL)")
    best_matches = candidates.groupBy("host", "path").agg(
        F.max(confirmed).alias("winner")
    )
    return salted_join(
        parsed, best_matches, ["host", "path"], ["page_id"], "left"
    ).select(
        *parsed.columns,
        expr("if(winner.as_written, winner.precedence.rule, NULL) AS rule"),
        coalesce("winner.precedence.verdict", lit(default)).alias("verdict"),
    )


def _ascii_lowercase(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _build_lookup_expressions(
    host_paths: DataFrame,
    max_labels: int,
    slash_lengths: list[int],
    other_lengths: list[int],
) -> DataFrame:
    """Explode each `host` and `path` into `expression` rows; `as_written` marks the original URL's.

    Host suffixes have at most `max_labels` labels. Paths are truncated to each of `other_lengths`,
    and to each of `slash_lengths` where the path has a slash at that position.
    """
    bare_host = regexp_extract(
        substring_index("host", "@", -1), r"^(\[[^\]]*\]|[^:]*)", 1
    )
    original = struct("host", "path")
    normalized = struct(
        rtrim(bare_host, lit(".")).alias("host"),
        expr("if(path = '', '/', path) AS path"),
    )
    variants = host_paths.withColumn(
        "form", explode(array_distinct(array(original, normalized)))
    )

    host = col("form.host")
    path = col("form.path")
    suffixes = array(
        *(substring_index(host, ".", -count) for count in range(1, max_labels + 1))
    )
    slash_positions = F.filter(
        lit(sorted(slash_lengths)).cast("array<int>"),
        lambda length: substring(path, length, 1) == "/",
    )
    prefix_lengths = concat(
        slash_positions, lit(sorted(other_lengths)).cast("array<int>")
    )
    prefixes = transform(prefix_lengths, lambda length: substring(path, 1, length))
    return (
        variants.withColumn("path_prefix", explode(array_distinct(prefixes)))
        .withColumn("host_suffix", explode(array_distinct(suffixes)))
        .select(
            "host",
            "path",
            (col("form") == original).alias("as_written"),
            concat("host_suffix", "path_prefix").alias("expression"),
        )
    )
