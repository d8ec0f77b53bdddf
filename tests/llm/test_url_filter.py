"""Test URL rule matching on examples and the tree ensemble on held-out labels. All URLs are synthetic."""

import random

from pyspark.sql.functions import avg, col, crc32

from blotter.llm.queries import URL_RULES, read_table
from blotter.llm.url_filter import filter_urls, fit_url_model, label_by_host_words

LABELLED_URL_SCHEMA = "url string, blocked boolean"


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://A.Example.NET/en/x?q=/#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "ftp://net/": ("net", "/", "net/", "block"),
        "http://example.net?x=/en/": ("example.net", "", None, "allow"),
        "http://internet/": ("internet", "/", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "x://m.example.com/de/\n://y": (
            "m.example.com",
            "/de/\n://y",
            "example.com/de/",
            "block",
        ),
        "://É.org/fr/#": ("É.org", "/fr/", "org/fr/", "allow"),
        "http://ab.org/fr/": ("ab.org", "/fr/", "ab.org/", "block"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = spark.createDataFrame(
        [(url, None) for url in cases], LABELLED_URL_SCHEMA
    )
    result_df = filter_urls(
        pages_df, fit_url_model(pages_df, n_trees=2), URL_RULES | {"ab.org/": "block"}
    )
    rows = result_df.collect()
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == cases


def test_model_learns_xor_feature_interaction(spark):
    rng = random.Random(1)

    def make_labelled_url():
        has_digits = rng.random() < 0.4
        is_deep = rng.random() < 0.3
        alphabet = "0123456789a" if has_digits else "abcdefgh"
        host = "".join(rng.choices(alphabet, k=rng.randrange(6, 14)))
        path = "/page" * (rng.randrange(4, 7) if is_deep else rng.randrange(3))
        return (
            f"https://{host}.example.{rng.choice(['com', 'org'])}{path}",
            has_digits != is_deep,
        )

    splits = ([make_labelled_url() for _ in range(600)] for _ in range(2))
    train_df, test_df = (
        spark.createDataFrame(rows, LABELLED_URL_SCHEMA) for rows in splits
    )
    predictions = filter_urls(test_df, fit_url_model(train_df, n_trees=4), {}).collect()
    assert sum(
        row.blocked == (row.verdict == "block") for row in predictions
    ) > 0.97 * len(predictions)


def test_blocks_spam_hosts_in_held_out_pages(spark, samples):
    labelled_df = label_by_host_words(read_table(spark, samples / "sf0.1", "pages"))
    is_held_out = crc32("url") % 4 == 0
    model = fit_url_model(labelled_df.filter(~is_held_out))
    result_df = filter_urls(labelled_df.filter(is_held_out), model, {})
    block_rate = avg((col("verdict") == "block").cast("int"))
    block_rate_by_label = dict(result_df.groupBy("blocked").agg(block_rate).collect())
    assert block_rate_by_label[True] > 0.9 and block_rate_by_label[False] < 0.01
