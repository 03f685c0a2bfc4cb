import re
from random import Random

from pyspark.sql.functions import lit

from sprintlake.llm.queries import URL_RULES
from sprintlake.llm.url_filter import classify_urls
from tests.llm.corpora import CONFLICTING_COLUMNS, at_scale
from tests.support import assert_same_rows, to_sorted_tuples

RULES_SCHEMA = "host string, path string, verdict string"


def create_pages_df(spark, rows):
    return spark.createDataFrame(rows, "page_id bigint, url string").withColumns(
        {name: lit(0) for name in CONFLICTING_COLUMNS}
    )


def reference_url_filter(url: str, rules) -> tuple:
    host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
    matching_rules = [
        (len(rule_host + path_prefix), len(rule_host), verdict, rule_host + path_prefix)
        for rule_host, path_prefix, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


def test_classifies_known_urls(spark):
    cases = {
        "https://WWW.Example.ORG/es/1?x=/": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/15#top": (
            "example.org",
            "/en/15",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "http://É.com/de/http://a.org/": (
            "É.com",
            "/de/http://a.org/",
            "com/de/",
            "block",
        ),
        "x://com/de/\U0010ffff\n": ("com", "/de/\U0010ffff\n", "com/de/", "block"),
        "x://a.com/fr/"
        + "y" * 100_000: ("a.com", "/fr/" + "y" * 100_000, "com/fr/", "allow"),
        "file:///de/": ("", "/de/", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [*enumerate(cases), *[(None, "http://example.org/ES/")] * 2]
    rules_df = spark.createDataFrame(
        [*URL_RULES, (None, "/", "block"), ("org", "/", None)], RULES_SCHEMA
    )
    assert_same_rows(
        classify_urls(create_pages_df(spark, rows), rules_df),
        [(page_id, *cases[url]) for page_id, url in rows],
    )


def test_matches_reference_with_nested_rules_and_skewed_urls_across_partitions(spark):
    rng = Random(14)

    def random_host() -> str:
        return ".".join(rng.choices(["a", "ab", "a-b", "b"], k=rng.randint(1, 4)))

    def random_path() -> str:
        return (
            "/"
            + "x" * rng.randrange(60)
            + "".join(rng.choices("xy/", k=rng.randrange(3)))
        )

    rules = [
        (
            random_host(),
            random_path()[: rng.randrange(70)],
            rng.choice(["allow", "block"]),
        )
        for _ in range(400)
    ]
    urls = [
        *(f"https://{random_host()}{random_path()}" for _ in range(600)),
        *["https://a.a/xx"] * 300,
    ]
    with at_scale(spark):
        result_df = classify_urls(
            create_pages_df(spark, enumerate(urls)),
            spark.createDataFrame(rules + rules[:20], RULES_SCHEMA),
        )
        assert_same_rows(
            result_df,
            [
                (page_id, *reference_url_filter(url, rules))
                for page_id, url in enumerate(urls)
            ],
        )


def test_handles_empty_tables(spark):
    assert classify_urls(
        create_pages_df(spark, []), spark.createDataFrame(URL_RULES, RULES_SCHEMA)
    ).isEmpty()
    result_df = classify_urls(
        create_pages_df(spark, [(1, "http://a.org/")]),
        spark.createDataFrame([], RULES_SCHEMA),
        default="block",
    )
    assert to_sorted_tuples(result_df) == [(1, "a.org", "/", None, "block")]
