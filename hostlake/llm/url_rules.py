"""URL filtering with allow and block rules for hosts, their subdomains and path prefixes.

Blocklists can contain millions of rules, so rules and pages are both DataFrames and neither has a broadcast hint. With
its labels reversed, as in ``net.example.www.``, a host is a prefix of only itself and its subdomains. One range join
finds the rule hosts that match each URL, and a second finds the longest matching path prefix for each of those hosts.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    raise_error,
    regexp_extract,
    reverse,
    split,
    struct,
    translate,
    when,
)

from hostlake.llm.corpus import null_to_empty
from hostlake.llm.prefix_join import join_prefixes
from hostlake.session import ScratchSpace, materialize

ALLOW, BLOCK = "allow", "block"
RULES_SCHEMA = "host string, path string, verdict string"

_HOST_AND_PATH = r"://([^/?#]*+)([^?#]*+)"


def extract_url_parts(url: Column | str) -> dict[str, Column]:
    """Extract the ASCII-lowercased ``host`` after the first ``://``, and the ``path`` without query or fragment.

    The host includes any user info and port. Both parts are empty if the URL is null or has no ``://``.
    """
    host, path = (
        regexp_extract(null_to_empty(url), _HOST_AND_PATH, group) for group in (1, 2)
    )
    return {"host": _ascii_lower(host), "path": path}


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the ``host`` and ``path`` of each page's ``url``, the best matching ``rule`` and its ``verdict``.

    ``rules`` follows ``RULES_SCHEMA``. A rule matches URLs on its host or any subdomain whose path starts with the
    rule's path. The match with the longest combined host and path takes precedence; ties go to the longer host, then
    to the block rule. Unmatched pages get a null rule and the ``default`` verdict. In a rule, an empty host matches
    all hosts and a null path matches all paths. Rules with a null host or verdict are ignored, and any verdict other
    than allow or block raises an error.

    All rows are preserved, including duplicates, and URLs are never truncated. Existing columns with the four output
    names are replaced and all others are kept, so drop wide columns first. Empty input produces an empty result.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default must be {ALLOW!r} or {BLOCK!r}, not {default!r}")
    parsed_pages = pages.withColumns(extract_url_parts("url")).drop("rule", "verdict")
    joined = parsed_pages.join(
        _resolve_matching_rules(parsed_pages, rules), ["host", "path"], "left"
    )
    return joined.select(
        parsed_pages["*"], "rule", coalesce("verdict", lit(default)).alias("verdict")
    )


def drop_blocked(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """Return the ``pages`` that ``apply_url_rules`` allows, with only their original columns."""
    exceptions = apply_url_rules(pages.select("url").distinct(), rules, default).where(
        col("verdict") != default
    )
    urls = exceptions.select(col("url").alias("exception"))
    return pages.join(
        urls,
        pages["url"].eqNullSafe(urls["exception"]),
        "anti" if default == ALLOW else "semi",
    )


def _resolve_matching_rules(parsed_pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best ``rule`` and its ``verdict`` for each distinct host and path that matches a rule."""
    with ScratchSpace() as scratch:
        normalized_rules = scratch.write(_normalize_rules(rules))
        targets = parsed_pages.select("host", "path").distinct()
        host_matches = join_prefixes(
            targets.select(
                _reversed_host_key("host").alias("key"),
                struct("host", "path").alias("probe"),
            ),
            normalized_rules.select(
                col("host_key").alias("key"), col("host_key").alias("match")
            ).distinct(),
            scratch,
        )
        rule = concat("host", "path")
        ranked = struct(
            length(rule).alias("size"),
            length("host").alias("depth"),
            rule.alias("rule"),
            "verdict",
        )
        path_matches = join_prefixes(
            host_matches.select(
                concat_ws("/", "match", "probe.path").alias("key"), "probe"
            ),
            normalized_rules.select(
                concat_ws("/", "host_key", "path").alias("key"), ranked.alias("match")
            ),
            scratch,
            longest_only=True,
        )
        best_matches = path_matches.groupBy("probe.host", "probe.path").agg(
            F.max("match").alias("winner")
        )
        return materialize(
            best_matches.select("host", "path", "winner.rule", "winner.verdict")
        )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Validate rules and deduplicate by host and path. Hosts containing a slash can never match and are dropped."""
    verdict = col("verdict")
    validated_verdict = when(verdict.isin(ALLOW, BLOCK), verdict).otherwise(
        raise_error(concat(lit("a rule must allow or block, not "), verdict))
    )
    valid_rules = rules.where(~col("host").contains("/") & verdict.isNotNull())
    grouped = valid_rules.groupBy(
        _ascii_lower(col("host")).alias("host"), null_to_empty("path").alias("path")
    )
    host_key = when(col("host") == "", "").otherwise(_reversed_host_key("host"))
    return grouped.agg(F.max(validated_verdict).alias("verdict")).withColumn(
        "host_key", host_key
    )


def _reversed_host_key(host_col: str) -> Column:
    return concat(array_join(reverse(split(host_col, r"\.")), "."), lit("."))


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
