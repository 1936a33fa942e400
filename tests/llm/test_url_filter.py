import random

from pyspark.sql import functions as F

from searchlens.llm import queries, queries_sql
from searchlens.llm.url_filter import build_alias_edges, filter_urls, create_rule_table
from tests.llm.texts import PAGES_SCHEMA
from tests.support import assert_matches_sql, assert_same_rows, make_df

EDGES_SCHEMA = "source_url STRING, target_url STRING"


def test_url_verdicts_match_reference_sql(spark, sample_dir, tmp_path):
    urls = [
        None,
        "",
        "example.net/en/",
        "://",
        "x://NET/",
        "x://net",
        "x://planet/",
        "x://a.net?/",
        "x://a.net:80/",
    ]
    urls += [
        "x://A.Example.NET/en/1",
        "x://example.net/EN/",
        "x://badexample.net/en/",
        "x://example.net/en",
    ]
    urls += [
        "x://É.org/fr/#a?b",
        "a?b=x://example.com/de/\n?u=y://org/fr/",
        "x://.net/",
        "x://a..net//",
        "x:///fr/",
    ]
    make_df(
        spark, PAGES_SCHEMA, [(n, url, None) for n, url in enumerate(urls)]
    ).write.parquet(str(tmp_path / "pages.parquet"))
    for data_dir in (sample_dir, str(tmp_path)):
        action_col = F.when(F.col("rule").isNotNull(), F.col("verdict")).alias("action")
        result_df = queries.url_verdicts(spark, data_dir)
        rule_matches_df = result_df.select(
            "page_id", "host", "path", "rule", action_col
        )
        assert_matches_sql(rule_matches_df, data_dir, queries_sql.MATCHING_URL_RULES)
    blocked_by_alias_df = result_df.filter("rule IS NULL AND verdict = 'block'").select(
        "page_id", "alias_rule"
    )
    assert_same_rows(
        blocked_by_alias_df,
        [
            (urls.index(url), "net/")
            for url in ("x://net", "x://a.net?/", "x://a.net:80/")
        ],
    )


def test_builds_alias_edges_from_canonical_links_meta_refresh_and_normalized_urls(
    spark,
):
    html = """<LINK href='../c?x=1&amp;y=2' REL="Canonical"><meta http-equiv=Refresh content="0; URL='//b.example/r'">
        <!-- <link rel=canonical href=/commented> --><script>"<link rel=canonical href=/scripted>"</script>
        <link rel=stylesheet href=/s><link rel=canonical href="http://[broken"><meta http-equiv=refresh content=30>
        <base href="http://d.example/e/"><link rel=canonical href=f>"""
    url = "https://me@A.example.:443/a/b?utm_source=x&k=1&gclid=2#top"
    edges_df = build_alias_edges(
        make_df(spark, PAGES_SCHEMA, [(1, url, html), (2, None, None)])
    ).dropna()
    targets = [
        "https://me@A.example.:443/c?x=1&y=2",
        "https://b.example/r",
        "http://d.example/e/f",
    ]
    assert_same_rows(
        edges_df, [(url, target) for target in [*targets, "://a.example/a/b?k=1"]]
    )


def test_block_propagation_through_connected_components_matches_brute_force(
    spark, hot_groups
):
    rng = random.Random(3)
    hosts = (
        rng.choices(["bad", "good", "plain"], [3, 1, 30], k=400)
        + ["plain"] * 340
        + ["bad"]
    )
    urls = [f"https://{host}.example/{n}" for n, host in enumerate(hosts)]
    links = [rng.sample(range(400), 2) for _ in range(170)]
    links += [(n, n + 1) for n in range(700, 740)] + [(n, 700) for n in range(400, 700)]
    components = list(range(len(urls)))
    for a, b in links:
        components = [
            components[a] if label == components[b] else label for label in components
        ]

    def get_expected_verdict(n):
        alias_hosts = {
            hosts[other]
            for other in range(len(urls))
            if components[other] == components[n]
        }
        return (
            "block"
            if hosts[n] == "bad" or ("bad" in alias_hosts and "good" not in alias_hosts)
            else "allow"
        )

    crawled_ids = [n for n in range(len(urls)) if n % 10]
    pages_df = make_df(
        spark, "page_id BIGINT, url STRING", [(n, urls[n]) for n in crawled_ids]
    )
    edges_df = make_df(
        spark,
        EDGES_SCHEMA,
        [(urls[a].replace("https", "http"), f"{urls[b]}#top") for a, b in links],
    )
    result_df = filter_urls(
        pages_df,
        create_rule_table(
            spark, [("block", "bad.example/"), ("allow", "good.example/")]
        ),
        edges_df,
    )
    assert_same_rows(
        result_df.select("page_id", "verdict"),
        [(n, get_expected_verdict(n)) for n in crawled_ids],
    )


def test_handles_rule_ties_nulls_duplicates_column_collisions_and_empty_input(spark):
    rules_df = create_rule_table(
        spark,
        [
            ("block", "A.example/"),
            ("allow", "a.example/"),
            ("block", "b.example"),
            (None, "c"),
        ],
    )
    rows = [
        (1, "x://a.example/", "?", "?"),
        (None, "x://b.example", "?", "?"),
        (None, "x://b.example", "?", "?"),
    ]
    pages_df = make_df(
        spark, "page_id BIGINT, url STRING, address STRING, verdict STRING", rows
    )
    null_source_edges_df = make_df(spark, EDGES_SCHEMA, [(None, "x://b.example")])
    expected = [
        (1, "a.example/", "allow"),
        (None, "b.example", "block"),
        (None, "b.example", "block"),
    ]
    assert_same_rows(
        filter_urls(pages_df, rules_df, null_source_edges_df).select(
            "page_id", "rule", "verdict"
        ),
        expected,
    )
    assert {
        row.verdict
        for row in filter_urls(
            pages_df, create_rule_table(spark, []), null_source_edges_df
        ).collect()
    } == {"allow"}
    assert (
        filter_urls(
            pages_df.limit(0), rules_df, null_source_edges_df.limit(0)
        ).collect()
        == []
    )


def test_long_urls_and_pages_are_not_truncated(spark):
    path = "/step" * 40_000
    host = "sub." * 500 + "bad.example"
    html = f'{"<p>filler</p>" * 200_000}<link rel="canonical" href="http://{host}{path}/one">'
    rows = [
        (1, f"http://{host}{path}/one", None),
        (2, f"http://a.example{path}/two", html),
    ]
    pages_df = make_df(
        spark, PAGES_SCHEMA, [*rows, (3, f"http://a.example{path}/three", None)]
    )
    result_df = filter_urls(
        pages_df,
        create_rule_table(spark, [("block", "bad.example/step")]),
        build_alias_edges(pages_df),
    )
    assert_same_rows(
        result_df.select("page_id", "verdict"),
        [(1, "block"), (2, "block"), (3, "allow")],
    )
