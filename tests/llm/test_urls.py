import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from onomast.llm import queries, urls
from tests.llm import brute_force
from tests.llm.made_up import to_multiset

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"
HOSTS = st.lists(st.sampled_from(["a", "b", "ab"]), min_size=1, max_size=3).map(
    ".".join
)
PATHS = st.lists(st.sampled_from(["/", "/a", "/ab"]), max_size=3).map("".join)
# These URLs are synthetic test data.
EXPECTED_URL_RESULTS = {
    "https://WWW.Example.ORG/es/1?x=/#y": (
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    "http://example.org/es": ("example.org", "/es", "org/", "allow"),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://example.org/en/17.html": (
        "example.org",
        "/en/17.html",
        "example.org/en/1",
        "block",
    ),
    "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
    "http://example.org?/es/": ("example.org", "", None, "allow"),
    "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
    "://Ü.example.com/de/a://b\n": ("Ü.example.com", "/de/a://b\n", "com/de/", "block"),
    "example.org/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


@given(
    st.lists(
        st.tuples(HOSTS, PATHS, st.sampled_from([urls.ALLOW, urls.BLOCK])), max_size=20
    ),
    HOSTS,
    PATHS,
)
@settings(max_examples=400)
def test_trie_lookup_matches_brute_force(rules, host, path):
    *_, verdict, rule = urls.RuleTrie(rules).best(host, path) or ("allow", None)
    assert (host, path, rule, verdict) == brute_force.classify_url(
        f"x://{host}{path}", rules
    )


def test_sample_matches_brute_force(spark, sample_dir):
    pages = spark.read.parquet(f"{sample_dir}/pages.parquet").collect()
    expected = [
        (page.page_id, *brute_force.classify_url(page.url, queries.URL_RULES))
        for page in pages
    ]
    assert to_multiset(
        queries.url_verdicts(spark, sample_dir).collect()
    ) == to_multiset(expected)


@pytest.mark.parametrize("trie_bytes", [urls.MAX_TRIE_BYTES, 3000])
def test_edge_case_rows_with_single_and_multiple_passes(spark, clashing, trie_bytes):
    long_url = "x://" + "a." * 50_000 + "com/fr/" + "b/" * 50_000
    expected = EXPECTED_URL_RESULTS | {
        long_url: brute_force.classify_url(long_url, queries.URL_RULES)
    }
    pages = [*enumerate(expected), (None, None), (None, None)]
    ignored_rules = [
        (None, "/", "block"),
        ("org", "/es", None),
        ("", None, "block"),
        ("EXAMPLE.org", "/es/", "allow"),
    ]
    rules_df = spark.createDataFrame([*queries.URL_RULES, *ignored_rules], RULES)
    result_df = urls.apply_url_rules(
        clashing(spark.createDataFrame(pages, PAGES)), rules_df, trie_bytes=trie_bytes
    )
    assert to_multiset(result_df.collect()) == to_multiset(
        (page_id, *expected[url]) for page_id, url in pages
    )


def test_empty_input(spark):
    empty_rules_df = spark.createDataFrame([], RULES)
    pages_df = spark.createDataFrame([(1, "x://a/")], PAGES)
    assert urls.apply_url_rules(
        pages_df, empty_rules_df, default=urls.BLOCK
    ).collect() == [(1, "a", "/", None, "block")]
    assert urls.apply_url_rules(pages_df.limit(0), empty_rules_df).collect() == []
