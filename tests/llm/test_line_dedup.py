"""Test boilerplate removal based on the fraction of a host's pages that contain each line."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from haulbook.llm.line_dedup import (
    BOILERPLATE_RATIO,
    MIN_PAGES,
    drop_boilerplate,
    extract_host,
    line_dedup,
    extract_visible_lines,
)
from haulbook.llm.tables import read_corpus_table
from tests.llm.support import (
    CLASHING_NAMES,
    EDGE_CASE_TEXTS,
    make_df,
    with_clashing_columns,
)
from tests.support import records, collect_sorted_rows

SCHEMA = "id bigint, host string, text string"


def brute_force(pages, ratio=BOILERPLATE_RATIO, min_pages=MIN_PAGES) -> dict:
    pages_per_host = Counter(host for _, host, _ in pages)
    pages_per_line = Counter(
        (host, line)
        for _, host, text in pages
        for line in {line.strip(" \t\r") for line in (text or "").split("\n")} - {""}
        if host is not None
    )

    def should_keep(host: str, line: str) -> bool:
        count = pages_per_line[host, line.strip(" \t\r")]
        return count < min_pages or count / pages_per_host[host] <= ratio

    return {
        page_id: text
        and "\n".join(line for line in text.split("\n") if should_keep(host, line))
        for page_id, host, text in pages
    }


def test_matches_brute_force_with_skewed_hosts(either_spark):
    rng = random.Random(0)
    hosts = ["big"] * 6 + ["b", "c", "", None]

    def make_page() -> str:
        line_ids = (int(rng.paretovariate(0.5)) for _ in range(rng.randrange(12)))
        return "\n".join(
            f"{rng.choice(['', ' '])}line {n}" if n > 1 else " " for n in line_ids
        )

    texts = [*(make_page() for _ in range(400)), *EDGE_CASE_TEXTS * 3]
    pages = [(page_id, rng.choice(hosts), text) for page_id, text in enumerate(texts)]

    result = drop_boilerplate(make_df(either_spark, SCHEMA, pages), ratio=0.05)

    assert dict(collect_sorted_rows(result, "id", "text")) == brute_force(pages, 0.05)


def test_matches_brute_force_on_web_pages(spark, any_corpus):
    pages = read_corpus_table(spark, any_corpus, "pages").select(
        "page_id", extract_host(col("url")), extract_visible_lines(col("html"))
    )
    result = line_dedup(spark, any_corpus)
    assert dict(collect_sorted_rows(result, "page_id", "text")) == brute_force(
        pages.collect()
    )


def test_boilerplate_threshold_is_relative_to_host_size(spark):
    pages_per_host = {"small": 5, "at the ratio": 6, "large": 50}
    pages = [
        (n, host, f"own {n}" + "\nfooter\nfooter" * (n < 3))
        for host, size in pages_per_host.items()
        for n in range(size)
    ]
    result = drop_boilerplate(make_df(spark, SCHEMA, pages), ratio=0.5).filter("id = 0")

    assert collect_sorted_rows(result, "host", "n_lines", "n_dropped") == [
        ("at the ratio", 3, 0),
        ("large", 3, 0),
        ("small", 3, 2),
    ]


def test_empties_long_duplicate_pages_and_preserves_other_columns(spark):
    long_page = (None, "site", "\n".join(map(str, range(30_000))))
    pages = with_clashing_columns(
        make_df(spark, SCHEMA, [long_page] * 3 + [(1, "site", None)])
    )

    result = drop_boilerplate(pages.withColumn("n_lines", lit("old"))).toArrow()

    assert (
        collect_sorted_rows(result, "id", "text", "n_lines")
        == [(1, None, 0)] + [(None, "", 30_000)] * 3
    )
    assert all(row[name] == name for row in records(result) for name in CLASHING_NAMES)


def test_extracts_hosts_and_visible_lines(spark):
    expected_hosts = {
        "HTTPS://Me:pw@WWW.Example.org:8080/a@b?c": "www.example.org",
        "//example.org#top": "example.org",
        "http://[::1]:80/": "[::1]",
        "/only/a/path": None,
    }
    html = '<nav><li>Home</li></nav><script>"</p>"</script><!-- x --><p>1 < 2, <b>yes</b><br>no'
    columns = [
        *(extract_host(lit(url)) for url in expected_hosts),
        extract_visible_lines(lit(html)),
    ]

    *actual_hosts, text = spark.range(1).select(columns).first()
    assert actual_hosts == list(expected_hosts.values())
    assert text == "\nHome\n1 < 2, yes\nno"


def test_rejects_out_of_range_ratio(spark):
    with pytest.raises(ValueError, match="ratio"):
        drop_boilerplate(make_df(spark, SCHEMA, []), ratio=0)
