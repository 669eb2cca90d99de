"""Allow or block URLs using rule lists of any size.

Each rule is indexed by whichever of its literal tokens appears in the fewest URLs of the corpus. Joining a URL's
tokens to this index gives a few candidate rules, and only their regular expressions are evaluated.

A rule is a row of `kind`, `rule` and `verdict` (`allow` or `block`). There are two kinds:

- A `site` rule such as `example.org/es/` matches that host and its subdomains if the path starts with the rule's path.
- A `pattern` rule such as `free^bets` or `/ads/*.js` matches anywhere in the host, path and query, ignoring ASCII
  case. `*` matches any sequence of characters and `^` matches one separator or the end of the URL. A match never
  starts or ends inside a token unless a `*` allows it.
"""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    struct,
    when,
)

from martwright.llm.tables import lower_ascii, temp_column_name, expand_struct
from martwright.operators.joins import lookup, semi_join
from martwright.operators.versions import get_earliest_version
from martwright.session import configure
from martwright.sources.scratch import materialize

_TOKEN_PATTERN = "[a-z0-9]+"
_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"

# Added to every URL's tokens. Rules with no literal token are indexed by it, so they are checked against all URLs.
_WILDCARD_TOKEN = ""


def create_rule_table(
    spark: SparkSession, sites: Mapping[str, str], patterns: Mapping[str, str]
) -> DataFrame:
    """Create a rules DataFrame from rule-to-verdict mappings. Prefer reading large rule lists from files."""
    kinds = ["site"] * len(sites) + ["pattern"] * len(patterns)
    columns = {
        "kind": kinds,
        "rule": [*sites, *patterns],
        "verdict": [*sites.values(), *patterns.values()],
    }
    return spark.createDataFrame(
        pa.table(
            {name: pa.array(values, pa.string()) for name, values in columns.items()}
        )
    )


def _parse_url(url: Column) -> Column:
    host, path, query = (
        regexp_extract(coalesce(url, lit("")), _URL_PATTERN, group)
        for group in (1, 2, 3)
    )
    return struct(
        lower_ascii(host).alias("host"), path.alias("path"), query.alias("query")
    )


def _tokenize_urls(pages: DataFrame) -> DataFrame:
    text = lower_ascii(concat("address.host", "address.path", "address.query"))
    tokens = array_union(
        regexp_extract_all(text, lit(_TOKEN_PATTERN), 0), array(lit(_WILDCARD_TOKEN))
    )
    return pages.select(_parse_url(col("url")).alias("address")).select(
        "address", explode(tokens).alias("token")
    )


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate valid rules and add each rule's regex and the tokens that a matching URL must contain."""

    def escape_regex(text: Column) -> Column:
        return regexp_replace(text, r"\p{Punct}", r"\\$0")

    host, path = (regexp_extract("rule", "(?s)([^/]*)(.*)", group) for group in (1, 2))
    site = concat(lower_ascii(host), path)
    site_regex = concat(
        lit(r"\A([^/]*\.)?"),
        escape_regex(site),
        when(path == "", r"(/|\z)").otherwise(""),
    )
    wildcard_regex = replace(
        escape_regex(regexp_replace("rule", r"\A\*+|\*+\z", "")), lit(r"\*"), lit(".*")
    )
    pattern_regex = concat(
        when(col("rule").rlike(r"(?i)\A[a-z0-9]"), "(?is)(?<![a-z0-9])").otherwise(
            "(?is)"
        ),
        replace(wildcard_regex, lit(r"\^"), lit(r"([^a-z0-9]|\z)")),
        when(col("rule").rlike(r"(?i)[a-z0-9]\z"), "(?![a-z0-9])").otherwise(""),
    )
    is_site = col("kind") == "site"
    rule_glob = when(is_site & (path != ""), concat(site, lit("*"))).otherwise(
        col("rule")
    )
    valid_rules = rules.where(
        "kind IN ('site', 'pattern') AND rule != '' AND verdict IN ('allow', 'block')"
    )
    return (
        valid_rules.select("kind", "rule", "verdict")
        .distinct()
        .withColumns(
            {
                "regex": when(is_site, site_regex).otherwise(pattern_regex),
                "tokens": regexp_extract_all(
                    lower_ascii(rule_glob),
                    lit(f"(?<![a-z0-9*]){_TOKEN_PATTERN}(?![a-z0-9*])"),
                    0,
                ),
            }
        )
    )


def index_rules(rules: DataFrame, pages: DataFrame) -> DataFrame:
    """Materialize an index of each rule with its `regex` and its least frequent `token` across the pages' URLs.

    Rules with null or empty text, or an unknown kind or verdict, are dropped. The index gives correct verdicts for
    any other pages too; only its performance depends on the pages used to build it.
    """
    rule_tokens = _compile_rules(rules).select(
        "kind", "rule", "verdict", "regex", explode_outer("tokens").alias("token")
    )
    rule_tokens = materialize(
        rule_tokens.fillna({"token": _WILDCARD_TOKEN}), "rule_tokens"
    )
    token_counts = semi_join(
        _tokenize_urls(pages).groupBy("token").count(), rule_tokens, "token"
    )
    with_counts = lookup(rule_tokens, token_counts, "token", "left")
    rarest_tokens = get_earliest_version(
        with_counts, ["kind", "rule", "verdict"], ["count", "-length(token)", "token"]
    )
    return materialize(rarest_tokens.drop("count"), "rule_index")


def classify_urls(
    pages: DataFrame, rule_index: DataFrame, default_verdict: str = "allow"
) -> DataFrame:
    """Add the `host` and `path` of each page's `url`, the best matching site `rule` and `pattern`, and the `verdict`.

    Within each kind the longest matching rule is selected, and ties resolve to block. Site rules take precedence over
    patterns, and patterns over the default. A null URL, or one without `://`, has an empty host and path. The host
    includes any port or username. Duplicate rows are each classified, and empty input returns an empty DataFrame.
    """
    match_target = concat(
        "address.host", "address.path", expr("if(kind = 'site', '', address.query)")
    )
    matches = lookup(_tokenize_urls(pages), rule_index, "token").where(
        regexp_like(match_target, col("regex"))
    )
    best_site, best_pattern = (
        expr(
            f"max(struct(length(rule) AS size, verdict, rule)) FILTER (WHERE kind = '{kind}')"
        ).alias(kind)
        for kind in ("site", "pattern")
    )
    address_col = temp_column_name()
    match_col = temp_column_name()
    best_matches = matches.groupBy(col("address").alias(address_col)).agg(
        struct(best_site, best_pattern).alias(match_col)
    )
    result = struct(
        col(f"{address_col}.host").alias("host"),
        col(f"{address_col}.path").alias("path"),
        col(f"{match_col}.site.rule").alias("rule"),
        coalesce(
            f"{match_col}.site.verdict",
            f"{match_col}.pattern.verdict",
            lit(default_verdict),
        ).alias("verdict"),
        col(f"{match_col}.pattern.rule").alias("pattern"),
    )
    configure(pages.sparkSession)
    joined = lookup(
        pages.withColumn(address_col, _parse_url(col("url"))),
        best_matches,
        address_col,
        "left",
    )
    return expand_struct(joined, result).drop(address_col, match_col)
