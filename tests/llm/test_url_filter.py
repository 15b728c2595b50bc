"""Test the Bloom filter cascade and the URL filtering built on it. All URLs are synthetic."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql.functions import col

from martforge.llm import queries, url_filter
from martforge.llm.cascade import build_cascade
from martforge.llm.url_filter import apply_url_rules, create_rule_table
from martforge.sources.tables import create_small_table
from martforge.statements import load_sql
from tests.comparison import assert_matches_sql, get_physical_plan
from tests.llm.corpora import with_conflicting_columns


def create_pages_df(spark, urls):
    return create_small_table(spark, [(url,) for url in urls], "url string")


def test_cascade_is_exact_with_undersized_first_level(spark):
    universe = spark.range(20_000).toDF("key")
    is_listed = col("key") % 23 == 0
    cascade = build_cascade(universe.where(is_listed), universe, universe_size=1)
    assert len(cascade.levels) > 2
    assert universe.where(cascade.contains(col("key")) != is_listed).count() == 0


def test_full_table_matches_sql_without_joins_shuffles_or_python_udfs(spark, large_dir):
    verdicts = queries.url_verdicts(spark, large_dir)
    assert not re.search(
        "Join|Exchange|Python|Arrow|Pandas", get_physical_plan(verdicts)
    )
    assert_matches_sql(verdicts, load_sql("llm", "url_verdicts"), large_dir)


def test_handles_edge_case_urls(spark):
    expected = {
        "HTTP://WWW.Example.COM/en/A?q=/#f": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        "https://a.b.example.com/en/": (
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "https://example.com?to=://net/es/": ("example.com", "", None, "unlisted"),
        "://net/fr/\n": ("net", "/fr/\n", "net/fr/", "block"),
        "https://É.net:80/es/": ("É.net:80", "/es/", None, "unlisted"),
        f"x://{'a.' * 50_000}net/es/": (
            f"{'a.' * 50_000}net",
            "/es/",
            "net/es/",
            "block",
        ),
        "example.com/en/": ("", "", None, "unlisted"),
        "": ("", "", None, "unlisted"),
        None: ("", "", None, "unlisted"),
    }
    pages_df = with_conflicting_columns(create_pages_df(spark, [*expected] * 2))
    rows = apply_url_rules(
        pages_df, create_rule_table(spark, queries.URL_RULES), default="unlisted"
    ).collect()
    assert [(row.host, row.path, row.rule, row.verdict) for row in rows] == [
        *expected.values()
    ] * 2
    assert {row.key for row in rows} == {"mine"}


def test_applies_large_rule_list_in_multiple_passes(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "RULES_PER_PASS", 40)
    rng = random.Random(0)

    def generate_host_path() -> tuple[str, str]:
        labels = rng.choices("abc", k=rng.randint(1, 4))
        segments = rng.choices(["/", "/x"], k=rng.randint(0, 3))
        return ".".join(labels), "".join(segments)

    rules = [(rng.choice(["allow", "block"]), *generate_host_path()) for _ in range(70)]
    host_paths = [generate_host_path() for _ in range(400)]
    rules_df = create_small_table(
        spark,
        [(verdict, host + path) for verdict, host, path in rules],
        "verdict string, rule string",
    )
    for row in apply_url_rules(
        create_pages_df(spark, [f"http://{host}{path}" for host, path in host_paths]),
        rules_df,
    ).collect():
        matching_rules = [
            (len(host + path), len(host), host + path, verdict)
            for verdict, host, path in rules
            if f".{row.host}".endswith(f".{host}") and row.path.startswith(path)
        ]
        assert (row.rule, row.verdict) == max(
            matching_rules, default=(0, 0, None, "allow")
        )[2:]


def test_handles_empty_page_and_rule_tables(spark):
    assert (
        apply_url_rules(
            create_pages_df(spark, []), create_rule_table(spark, queries.URL_RULES)
        ).collect()
        == []
    )
    assert apply_url_rules(
        create_pages_df(spark, ["http://a/"]), create_rule_table(spark, [])
    ).first()[1:] == ("a", "/", None, "allow")


@pytest.mark.parametrize(
    "rule", [("deny", "com/"), ("block", "/path"), ("block", None), (None, "com/")]
)
def test_rejects_malformed_rule(spark, rule):
    with pytest.raises(ValueError, match="1 rules"):
        apply_url_rules(
            create_pages_df(spark, []),
            create_small_table(spark, [rule], "verdict string, rule string"),
        )
