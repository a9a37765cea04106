"""URL allowlists and blocklists, matched by hash prefix using only Spark SQL functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortline.operators.columns import column
from cohortline.operators.joins import null_safe_join
from cohortline.sources.storage import materialise

VERDICTS = ("allow", "block")
# Broadcast the rule index up to this size in bytes; above it, use a shuffle join.
BROADCAST_BYTES = 32 << 20
# The shuffle join salts up to this many of the most frequent hash prefixes to reduce skew. Any
# prefix beyond this limit accounts for less than 1 / SALTED_PREFIXES of all URL expressions.
SALTED_PREFIXES = 100_000
PROBES_PER_SALT = 250_000

_URL_PATTERN = r"(?s)://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_BYTES_PER_RULE = 128


def _hash_host_path(host: Column, path: Column) -> Column:
    # A parsed host or path cannot contain "#", so it is an unambiguous separator.
    return F.unhex(F.sha2(F.concat(host, F.lit("#"), path), 256))


def _validate_rules(rules: DataFrame) -> DataFrame:
    verdict = F.col("verdict")
    verdict_error = F.raise_error(F.lit(f"a rule's verdict must be one of {VERDICTS}"))
    return rules.where(F.col("host") != "").select(
        F.translate("host", _UPPER, _LOWER).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        F.when(verdict.isin(*VERDICTS), verdict)
        .otherwise(verdict_error)
        .alias("verdict"),
    )


def _build_rule_index(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """Deduplicate rules and index them by hash prefix. The maximum ``entry`` takes precedence."""
    digest = _hash_host_path(F.col("host"), F.col("path"))
    entry = F.struct(
        (F.length("host") + F.length("path")).alias("length"),
        F.length("host").alias("host_length"),
        "verdict",
        F.concat("host", "path").alias("rule"),
    )
    index = rules.groupBy(digest.alias("rule_digest")).agg(F.max(entry).alias("entry"))
    return index.withColumn("hash_prefix", F.substring("rule_digest", 1, prefix_bytes))


def _expand_url_expressions(
    urls: DataFrame, host_depths: list[int], path_lengths: list[int]
) -> DataFrame:
    """Explode URLs into hashed (host suffix, path prefix) pairs, with at least one row per URL.

    Only host depths and path lengths that occur in the rules are generated.
    """

    def filter_sizes(sizes: list[int], max_size: Column) -> Column:
        return F.filter(F.lit(sizes).cast("array<int>"), lambda size: size <= max_size)

    host, path = F.col("host"), F.col("path")
    labels = F.split(host, r"\.")
    suffixes = F.transform(
        filter_sizes(host_depths, F.size(labels)),
        lambda n: F.array_join(F.slice(labels, -n, n), "."),
    )
    prefixes = F.transform(
        filter_sizes(path_lengths, F.length(path)), lambda n: F.left(path, n)
    )
    return (
        urls.withColumn("suffix", F.explode_outer(suffixes))
        .withColumn("prefix", F.explode_outer(prefixes))
        .select(
            *urls.columns,
            _hash_host_path(F.col("suffix"), F.col("prefix")).alias("digest"),
        )
    )


def _salt_join_keys(probes: DataFrame, index: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add a ``salt`` to both join sides, scaling the salt count with each prefix's frequency.

    Hot keys such as ``com/`` spread over more tasks as they grow, and only their rules are
    replicated.
    """
    counts = (
        probes.groupBy("hash_prefix").count().where(F.col("count") > PROBES_PER_SALT)
    )
    required_salts = F.ceil(F.col("count") / PROBES_PER_SALT).alias("salts")
    hot_keys = (
        counts.orderBy(F.desc("count"))
        .limit(SALTED_PREFIXES)
        .select("hash_prefix", required_salts)
    )
    hot_keys, n_salts = F.broadcast(materialise(hot_keys)), F.coalesce(
        "salts", F.lit(1)
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            null_safe_join(df, hot_keys, ["hash_prefix"])
            .withColumn("salt", salt)
            .drop("salts")
        )

    row_salt = F.pmod(F.xxhash64("row"), n_salts)
    all_salts = F.sequence(F.lit(0), n_salts - 1)
    return with_salt(probes, row_salt), with_salt(index, F.explode(all_salts))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    *,
    default: str = "allow",
    prefix_bytes: int = 4,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Assign each URL the verdict of the longest matching rule.

    A rule matches its host and all subdomains if the URL's path starts with the rule's path. Each
    URL is expanded into host-suffix and path-prefix expressions, which are joined to the rules on a
    short prefix of their SHA-256; the full digest confirms a match. Ties on rule length are broken
    by the longer host, then by ``block`` over ``allow``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lower-cased.
    The path runs from there to ``?`` or ``#``. Both are empty for a null URL or one without
    ``://``, which matches no rule. Rows are classified independently, including duplicate rows and
    rows with null IDs.

    Args:
        rules: ``host``, ``path`` (null matches any path) and ``verdict``. Rules without a host are
            ignored.
        default: the verdict when no rule matches.
        prefix_bytes: the length of the join key. It does not affect the result.

    Returns:
        ``page_id``, ``host``, ``path``, ``rule`` (host and path, or null) and ``verdict``.
    """
    if default not in VERDICTS:
        raise ValueError(f"default must be one of {VERDICTS}")
    rules = materialise(_validate_rules(rules))
    host_depths, path_lengths, index_bytes = rules.agg(
        F.collect_set(F.size(F.split("host", r"\."))),
        F.collect_set(F.length("path")),
        F.sum(F.octet_length(F.concat("host", "path")) + _BYTES_PER_RULE),
    ).first()

    url = F.coalesce(column(url_col).cast("string"), F.lit(""))
    # Materialise the non-deterministic row IDs so that task retries cannot reassign them.
    urls = materialise(
        pages.select(
            F.monotonically_increasing_id().alias("row"),
            column(id_col).alias("page_id"),
            F.translate(F.regexp_extract(url, _URL_PATTERN, 1), _UPPER, _LOWER).alias(
                "host"
            ),
            F.regexp_extract(url, _URL_PATTERN, 2).alias("path"),
        )
    )
    probes = _expand_url_expressions(urls, host_depths, path_lengths)
    probes = probes.withColumn("hash_prefix", F.substring("digest", 1, prefix_bytes))
    index = _build_rule_index(rules, prefix_bytes)
    if (index_bytes or 0) <= BROADCAST_BYTES:
        candidates = probes.join(F.broadcast(index), "hash_prefix", "left")
    else:
        probes, salted_index = _salt_join_keys(probes, index)
        candidates = probes.join(salted_index, ["hash_prefix", "salt"], "left")

    matched_entry = F.when(F.col("digest") == F.col("rule_digest"), F.col("entry"))
    best_matches = candidates.groupBy(*urls.columns).agg(
        F.max(matched_entry).alias("best")
    )
    verdict = F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    return best_matches.select("page_id", "host", "path", "best.rule", verdict)
