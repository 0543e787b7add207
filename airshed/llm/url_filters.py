"""Allow and block rules for URLs, indexed by their rarest literal token. No Python runs on the executors.

Each rule compiles to a regular expression plus the tokens (runs of letters and digits) that a matching URL must
contain. It is indexed by the token that appears in the fewest URLs. An equi-join on tokens then finds the few candidate
rules for each URL, and only those are evaluated, so a million rules cost little more than ten.

There are two kinds of rule, both with a ``verdict`` of ``allow`` or ``block``:

- A *site rule* has a ``host`` and a ``path``. It matches that host and its subdomains when the URL's path starts with
  the rule's path. The longest matching rule takes precedence.
- A *pattern rule* has a ``pattern`` matched case-insensitively within one ``part`` of the URL: ``host``, ``path`` or
  ``url``. ``*`` matches any text, ``^`` matches a separator or either end, and a leading or trailing ``|`` anchors
  that end. Patterns apply only when no site rule matches, and an allow pattern overrides all block patterns.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.errors import InvalidRequestError
from airshed.llm.batches import create_local_dataframe
from airshed.llm.columns import ascii_lower, columns_except
from airshed.operators.joins import skew_join, broadcast_if_small

# Host name keywords, path segments and file extensions that indicate pages unsuitable as training text.
SPAM_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)
ACCOUNT_PATHS = ("cart", "checkout", "login", "signup", "wp-admin")
BINARY_SUFFIXES = ("apk", "exe", "gif", "iso", "jpg", "mp3", "mp4", "png", "zip")

_TOKEN_PATTERN = "[a-z0-9]+"
# Added to every URL's tokens and used as the join key for rules with no literal token.
_MATCH_ALL_TOKEN = ""
_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_OUTPUT_COLUMNS = ("host", "path", "rule", "verdict", "pattern")


def compile_site_rules(rules: DataFrame) -> DataFrame:
    """Compile rows of ``host``, ``path`` (null matches any path) and ``verdict`` for ``apply_url_rules``."""
    host = ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    name = F.concat(host, path)
    is_host_only = path == ""
    any_subdomain = F.lit(r"\A(?:[^/]*\.)?")
    end_of_host = F.when(is_host_only, r"(?:/|\z)").otherwise("")
    return rules.select(
        name.alias("name"),
        F.lit("site").alias("part"),
        "verdict",
        F.concat(any_subdomain, _escape_regex(name), end_of_host).alias("regex"),
        _literal_tokens(
            F.when(is_host_only, host).otherwise(F.concat(name, F.lit("*")))
        ).alias("tokens"),
    )


def compile_pattern_rules(rules: DataFrame) -> DataFrame:
    """Compile rows of ``part``, ``pattern`` and ``verdict`` for ``apply_url_rules``."""
    pattern = ascii_lower(F.col("pattern"))
    prefix, suffix = (
        F.when(is_anchored, "").otherwise("*")
        for is_anchored in (pattern.like("|%"), pattern.like("%|"))
    )
    padded = F.concat(prefix, F.regexp_replace(pattern, r"\A\||\|\z", ""), suffix)
    compiled = _wildcard_regex(padded).alias("regex"), _literal_tokens(padded).alias(
        "tokens"
    )
    return rules.select(F.col("pattern").alias("name"), "part", "verdict", *compiled)


def default_patterns(spark: SparkSession) -> DataFrame:
    """Return compiled pattern rules that block spam hosts, account pages and binary files."""
    rules = [
        *(("host", f"^{word}^", "block") for word in SPAM_HOST_WORDS),
        *(("path", f"/{segment}^", "block") for segment in ACCOUNT_PATHS),
        *(("path", f".{suffix}|", "block") for suffix in BINARY_SUFFIXES),
    ]
    return compile_pattern_rules(
        create_local_dataframe(
            spark, rules, "part string, pattern string, verdict string"
        )
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add each ``url``'s ``host``, ``path`` and ``verdict``, plus the site ``rule`` or ``pattern`` that determined it.

    ``rules`` is a union of compiled rules. The host follows the first ``://``, is lowercased and includes any port or
    user name. A null URL, or one without ``://``, has an empty host and path. If no rule matches, the verdict is
    ``default``. Ties between site rules of equal length resolve to ``block``. URLs are never truncated. All rows are
    preserved, including duplicates, and empty input gives empty output. The added columns replace existing columns
    with the same names.
    """
    url = F.coalesce("url", F.lit("")).alias("url")
    urls = pages.select(url)
    host, path = _parse_host_and_path()
    candidates = (
        urls.select("url", host, path)
        .withColumn("token", F.explode(_url_tokens()))
        .join(index_by_rarest_token(rules, urls), "token")
    )
    part = F.col("part")
    is_site = F.col("part") == "site"
    is_block = F.col("verdict") == "block"
    match_target = (
        F.when(is_site, F.concat("host", "path"))
        .when(part == "host", F.col("host"))
        .when(part == "path", F.col("path"))
        .otherwise(F.col("url"))
    )
    precedence = F.struct(
        is_site.alias("is_site"),
        F.when(is_site, F.length("name"))
        .otherwise((~is_block).cast("int"))
        .alias("strength"),
        "verdict",
        "name",
    )
    best_matches = (
        candidates.filter(F.regexp_like(match_target, "regex"))
        .groupBy("url")
        .agg(F.max(precedence).alias("best"))
    )
    pages = pages.select(
        F.struct(*columns_except(pages, _OUTPUT_COLUMNS)).alias("page"), url
    )
    return skew_join(pages, best_matches, ["url"], "left").select(
        "page.*",
        host,
        path,
        F.when(F.col("best.is_site"), F.col("best.name")).alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
        F.when(~F.col("best.is_site"), F.col("best.name")).alias("pattern"),
    )


def index_by_rarest_token(rules: DataFrame, urls: DataFrame) -> DataFrame:
    """Return each distinct rule with its least frequent ``token`` in ``urls``, with a broadcast hint if small."""
    is_valid = F.col("verdict").isin("allow", "block") & F.col("part").isin(
        "site", "host", "path", "url"
    )
    n_rules, n_valid, n_tokens = rules.agg(
        F.count("*"),
        F.count_if(is_valid & F.col("name").isNotNull()),
        F.sum(F.size("tokens")),
    ).first()
    if n_valid < n_rules:
        raise InvalidRequestError(
            f"{n_rules - n_valid} URL rules lack a host or pattern, a known part or a verdict"
        )
    rule_tokens = rules.select(
        "name", "part", "verdict", "regex", F.explode("tokens").alias("token")
    )
    frequencies = (
        urls.select(F.explode(_url_tokens()).alias("token"))
        .join(
            broadcast_if_small(rule_tokens.select("token"), n_tokens or 0),
            "token",
            "left_semi",
        )
        .groupBy("token")
        .count()
    )
    sort_key = F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    index = skew_join(rule_tokens, frequencies, ["token"], "left").groupBy(
        "name", "part", "verdict", "regex"
    )
    return broadcast_if_small(
        index.agg(F.min(sort_key)["token"].alias("token")), n_tokens or 0
    )


def _parse_host_and_path() -> tuple[Column, Column]:
    host, path = (
        F.regexp_extract("url", _HOST_PATH_PATTERN, group) for group in (1, 2)
    )
    return ascii_lower(host).alias("host"), path.alias("path")


def _url_tokens() -> Column:
    tokens = F.regexp_extract_all(ascii_lower(F.col("url")), F.lit(_TOKEN_PATTERN), 0)
    return F.array_union(tokens, F.array(F.lit(_MATCH_ALL_TOKEN)))


def _literal_tokens(pattern: Column) -> Column:
    """Extract the tokens of ``pattern``, skipping those adjacent to ``*``, which may match only part of a URL token."""
    tokens = F.regexp_extract_all(
        ascii_lower(pattern), F.lit(f"(?<![a-z0-9*]){_TOKEN_PATTERN}(?![a-z0-9*])"), 0
    )
    return F.when(F.size(tokens) > 0, tokens).otherwise(
        F.array(F.lit(_MATCH_ALL_TOKEN))
    )


def _wildcard_regex(pattern: Column) -> Column:
    """Convert a wildcard ``pattern`` to a regular expression anchored at both ends.

    Atomic groups fix each segment between two ``*`` at its first occurrence. This prevents catastrophic backtracking
    and keeps matching linear on long adversarial URLs.
    """
    segments = F.split(pattern, r"\*")

    def segment_to_regex(segment: Column, index: Column) -> Column:
        regex = F.replace(
            _escape_regex(segment), F.lit(r"\^"), F.lit(r"(?:\A|[^a-z0-9]|\z)")
        )
        return (
            F.when(index == 0, regex)
            .when(index == F.size(segments) - 1, F.format_string(".*%s", regex))
            .otherwise(F.format_string("(?>.*?%s)", regex))
        )

    return F.format_string(
        r"(?is)\A%s\z", F.array_join(F.transform(segments, segment_to_regex), "")
    )


def _escape_regex(literal: Column) -> Column:
    return F.regexp_replace(literal, r"\p{Punct}", r"\\$0")
