"""URL filtering that scales to arbitrarily large rule lists.

Each rule is indexed by its literal token that occurs in the fewest URLs. Joining on a URL's tokens
yields a small set of candidate rules, and only their regular expressions are evaluated. Duplicate URLs
are evaluated once. A fixed-size Bloom filter drops most tokens that have no indexed rule, so common
tokens such as ``www`` do not reach the join, regardless of the size of the rule list.

A rule has a ``host``, a ``path``, a ``verdict`` (``allow`` or ``block``) and a ``priority``. It matches
its host and all subdomains when its path is a prefix of the URL's path. An empty or null host or path
matches anything. In both fields, ``*`` is a wildcard and ``^`` is a token boundary, so the host
``*^casino^*`` matches ``best-casino.example`` but not ``casinos.example``.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    explode,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    struct,
    when,
)
from pyspark.sql.types import StructType

from proxylake.llm.columns import ascii_lower, null_to_empty
from proxylake.llm.tables import (
    ScratchSpace,
    materialize,
    read_corpus,
    unnest_row,
    nest_row,
)
from proxylake.operators.joins import (
    is_hot_key,
    skew_aware_left_join,
    prefilter_by_keys,
)
from proxylake.session import create_local_dataframe

URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"
TOKEN_PATTERN = "[A-Za-z0-9]+"
TOKEN_BOUNDARY_PATTERN = "(?:(?<![A-Za-z0-9])|(?![A-Za-z0-9]))"
# A rule token that is not adjacent to a wildcard, so it must appear as a whole token in every matching URL.
WHOLE_TOKEN_PATTERN = r"(?<![A-Za-z0-9*])[A-Za-z0-9]++(?!\*)"
# Sentinel token added to every URL and rule, so that rules with no literal token can still be looked up.
ANY_TOKEN = ""

SITE_PRIORITY, KEYWORD_PRIORITY = 1, 0
# Site rules as (host, path, verdict). They take precedence over keyword rules.
SITE_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
# Hostname keywords that indicate gambling, drug sales, pornography, spam or advertising.
BLOCKED_HOST_WORDS = (
    "casino",
    "poker",
    "bets",
    "pills",
    "viagra",
    "adult",
    "porn",
    "xxx",
    "spam",
    "ads",
)


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]], priority: int = 0
) -> DataFrame:
    """Build a DataFrame from a short list of (host, path, verdict) rules. Load large lists from files instead."""
    schema = StructType.fromDDL(
        "host string, path string, verdict string, priority int"
    )
    return create_local_dataframe(spark, schema, [(*rule, priority) for rule in rules])


def _pattern_to_regex(pattern: Column, wildcard: str) -> Column:
    escaped = regexp_replace(pattern, r"[\p{Punct}&&[^*^]]", r"\\$0")
    return replace(
        replace(escaped, lit("^"), lit(TOKEN_BOUNDARY_PATTERN)), lit("*"), lit(wildcard)
    )


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Return one row per rule and whole ``token``, with its ``regex`` and precedence struct ``claim`` (highest wins)."""
    host = ascii_lower(null_to_empty("host"))
    path = null_to_empty("path")
    host_regex = when(host == "", "[^/]*").otherwise(
        concat(lit(r"(?:[^/]*\.)?"), _pattern_to_regex(host, "[^/]*"))
    )
    rule = concat(host, path)
    precedence = struct(
        "priority", length(rule).alias("length"), "verdict", rule.alias("rule")
    )
    tokens = regexp_extract_all(
        concat(host, lit(" "), path, lit("*")), lit(WHOLE_TOKEN_PATTERN), 0
    )
    return rules.filter(col("verdict").isin("allow", "block")).select(
        precedence.alias("claim"),
        concat(
            lit(r"(?s)\A"), host_regex, lit(r"(?=/|\z)"), _pattern_to_regex(path, ".*")
        ).alias("regex"),
        explode(array_append(tokens, ANY_TOKEN)).alias("token"),
    )


def _explode_tokens(addresses: DataFrame) -> DataFrame:
    tokens = array_append(
        array_distinct(regexp_extract_all("address", lit(TOKEN_PATTERN), 0)), ANY_TOKEN
    )
    return addresses.withColumn("token", explode(tokens))


def index_rules(rules: DataFrame, addresses: DataFrame) -> DataFrame:
    """Index each rule by its least frequent ``token`` in ``addresses``, dropping the rule if that token never occurs."""
    token_counts = (
        _explode_tokens(addresses).groupBy("token").agg(count("*").alias("addresses"))
    )
    sort_key = struct(
        coalesce("addresses", lit(0)).alias("addresses"), -length("token"), "token"
    )
    rarest = (
        _compile_rules(rules)
        .join(token_counts, "token", "left")
        .groupBy("claim", "regex")
        .agg(F.min(sort_key).alias("key"))
    )
    return rarest.filter("key.addresses > 0").select("key.token", "regex", "claim")


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the best matching ``rule``, its ``priority`` and the ``verdict``.

    Precedence is highest priority, then longest rule, then ``block``, then the last rule in code point order.
    If no rule matches, the rule is null and the verdict is ``default``. A null URL, or one without
    ``://``, has an empty host and path. Rules with a verdict other than ``allow`` or ``block`` are ignored.
    All rows are preserved, including duplicates, and the five output columns overwrite any with the same names.
    """
    host, path = (
        regexp_extract(null_to_empty("url"), URL_PARTS_PATTERN, group)
        for group in (1, 2)
    )
    parsed = nest_row(pages, ascii_lower(host).alias("host"), path.alias("path"))
    parsed = parsed.withColumn("address", concat("host", "path"))
    with ScratchSpace(pages.sparkSession, "url-filter") as scratch:
        addresses = scratch.materialize(parsed.groupBy("address").count())
        rule_index = scratch.materialize(index_rules(rules, addresses))
        candidates = prefilter_by_keys(
            _explode_tokens(addresses), rule_index, col("token")
        ).join(rule_index, "token")
        matches = candidates.filter(regexp_like("address", "regex"))
        with_hot_keys = matches.unionByName(
            addresses.filter(is_hot_key()), allowMissingColumns=True
        )
        best_matches = materialize(
            with_hot_keys.groupBy("address", "count").agg(F.max("claim").alias("claim"))
        )
    return unnest_row(
        skew_aware_left_join(parsed, best_matches, "address"),
        host=col("host"),
        path=col("path"),
        rule=col("claim.rule"),
        priority=col("claim.priority"),
        verdict=coalesce("claim.verdict", lit(default)),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by its matching site ``rule``, falling back to a ``keyword_rule`` on its host."""
    keyword_rules = [(f"*^{word}^*", "", "block") for word in BLOCKED_HOST_WORDS]
    rules = build_rule_table(spark, SITE_RULES, SITE_PRIORITY).union(
        build_rule_table(spark, keyword_rules, KEYWORD_PRIORITY)
    )
    is_site_rule = col("priority") == SITE_PRIORITY
    return apply_url_rules(
        read_corpus(spark, data_dir, "pages").select("page_id", "url"), rules
    ).select(
        "page_id",
        "host",
        "path",
        when(is_site_rule, col("rule")).alias("rule"),
        "verdict",
        when(~is_site_rule, col("rule")).alias("keyword_rule"),
    )
