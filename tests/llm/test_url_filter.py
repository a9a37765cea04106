"""Tests for URL filtering rules. All URLs are synthetic."""

import random

import pytest

from cohortline.llm import job_sql, jobs, url_filter
from cohortline.llm.url_filter import classify_urls
from cohortline.operators.rows import create_local_df
from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows_equal


def run_url_filter(spark, pages, rules=jobs.URL_RULES, **options):
    pages_df = with_conflicting_columns(
        create_local_df(spark, pages, "page_id long, url string")
    )
    rules = create_local_df(spark, rules, "host string, path string, verdict string")
    return classify_urls(
        pages_df.selectExpr("*", "1 AS host", "2 AS verdict"), rules, **options
    )


def test_job_matches_reference_sql_without_python_udfs(
    spark, corpus_dir, corpus, capsys
):
    expected = corpus.sql(job_sql.URL_VERDICTS)
    actual = jobs.url_verdicts(spark, corpus_dir)
    assert actual.columns == expected.columns
    assert_rows_equal(actual, expected.fetchall())
    actual.explain()
    assert "Python" not in capsys.readouterr().out


def test_url_parsing_and_rule_precedence(spark):
    long_path = "/es/" + "x/" * 50_000
    cases = {
        "https://A.Example.COM/en/1?x=/y#z": (
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "http://www.example.com/en/": (
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "http://example.net:80/es/": ("example.net:80", "/es/", None, "allow"),
        "://É.net/fr/\nx://y": ("É.net", "/fr/\nx://y", "net/fr/", "block"),
        f"ftp://net{long_path}": ("net", long_path, "net/es/", "block"),
        "example.com/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = [*enumerate(cases), *enumerate(cases), (None, None)]
    assert_rows_equal(
        run_url_filter(spark, pages), [(page_id, *cases[url]) for page_id, url in pages]
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_resolves_hash_prefix_collisions_and_rule_ties(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(url_filter, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(url_filter, "PROBES_PER_SALT", 10)
    monkeypatch.setattr(url_filter, "SALTED_PREFIXES", 20)
    rng = random.Random(0)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab", "c", "d"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 5)))

    rules = [
        (*generate_host_and_path(), rng.choice(url_filter.VERDICTS)) for _ in range(600)
    ]
    url_parts = [generate_host_and_path() for _ in range(400)]
    expected = []
    for n, (host, path) in enumerate(url_parts):
        matching_rules = [
            (len(rule_host + rule_path), len(rule_host), verdict, rule_host + rule_path)
            for rule_host, rule_path, verdict in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
        ]
        *_, verdict, rule = max(matching_rules, default=("block", None))
        expected.append((n, host, path, rule, verdict))
    pages = [(n, f"http://{host}{path}") for n, (host, path) in enumerate(url_parts)]
    assert_rows_equal(
        run_url_filter(spark, pages, rules, prefix_bytes=1, default="block"), expected
    )


def test_salts_hot_prefixes_and_replicates_only_their_rules(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "PROBES_PER_SALT", 100)
    prefix_expr = (
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id) END AS hash_prefix"
    )
    index = create_local_df(
        spark, [("hot",), ("1",), ("unasked",)], "hash_prefix string"
    )
    probes, salted_index = url_filter._salt_join_keys(
        spark.range(15_000).selectExpr("id AS row", prefix_expr), index
    )
    key_counts = [
        row["count"] for row in probes.groupBy("hash_prefix", "salt").count().collect()
    ]
    assert sum(key_counts) == 15_000 and max(key_counts) < 150
    assert_rows_equal(
        salted_index, [("1", 0), ("unasked", 0), *(("hot", salt) for salt in range(50))]
    )


def test_handles_null_rule_fields_and_rejects_invalid_verdicts(spark):
    rules = [(None, "/", "allow"), ("A.org", None, "block")]
    assert_rows_equal(
        run_url_filter(spark, [(1, "x://a.org")], rules),
        [(1, "a.org", "", "a.org", "block")],
    )
    with pytest.raises(Exception, match="verdict must be one of"):
        run_url_filter(spark, [], [("a.org", "/", "deny")])


def test_empty_pages_or_rules(spark):
    assert run_url_filter(spark, []).isEmpty()
    assert_rows_equal(
        run_url_filter(spark, [(1, "x://a/b")], []), [(1, "a", "/b", None, "allow")]
    )
