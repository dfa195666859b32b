"""URL rules against a plain reading of them, and WARC archives against their pages."""

import gzip
import hashlib
import os
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from curbside.llm import jobs, url_filter, warc
from tests.conftest import data_dir

URLS = [
    None,
    "",
    "no scheme",
    "http://ORG/",
    "http://org",
    "https://a.example.org/es/1?q#f",
    "http://example.org/en/12",
    "http://notexample.org/es/",
    "http://x.com/y.org/de/",
    "http://x.com/fr/é",
    "http://x.com/de/" + "long/" * 3000,
    "ftp://x.com?/fr/",
]


def _rule(url, rules):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (found[1].lower(), found[2]) if found else ("", "")
    fits = []
    for rule in rules:
        rule_host, slash, rest = rule.partition("/")
        if (host == rule_host or host.endswith("." + rule_host)) and path.startswith(slash + rest):
            fits.append(rule)
    return host, path, max(fits, key=len, default=None)


def test_site_rules_follow_their_definition(spark):
    urls = URLS + [row[0] for row in spark.read.parquet(data_dir("sf0.01") + "/pages.parquet").select("url").collect()]
    rows = spark.createDataFrame([(u,) for u in urls], "url string").select(
        "url", url_filter.url_host(F.col("url")).alias("host"), url_filter.url_path(F.col("url")).alias("path")
    )
    rules = list(jobs.SITE_RULES)
    for row in rows.withColumn("rule", url_filter.site_rule(F.col("host"), F.col("path"), rules)).collect():
        assert (row["host"], row["path"], row["rule"]) == _rule(row["url"], rules)


@pytest.mark.parametrize("count", [1, 40])
def test_wildcards_match_like_regular_expressions(count):
    patterns = ["a*c", "**/x?z", "*.b/**", "?", "\\*", "a**", "é?"] * count
    meant = [r"a[^/]*c", r"(?s:.*)/x[^/]z", r"[^/]*\.b/(?s:.*)", r"[^/]", r"\*", r"a(?s:.*)", r"é[^/]"] * count
    texts = ["", "abc", "a/c", "q/xyz", "q/x/z", "r.b/", "é", "*", "éé", "a/b/c", "日/x日z", "c" * 200]
    found = url_filter.WildcardAutomaton(patterns).first_match(pa.array(texts)).tolist()
    assert found == [next((i for i, m in enumerate(meant) if re.fullmatch(m, t)), -1) for t in texts]


def test_archives_give_back_every_page(spark, tmp_path):
    page = "<p>" + "x" * 200
    trap = "y" * 100 + warc.NEXT_RECORD + "1.1\r\n\r\n" + warc.NEXT_RECORD
    rows = [(1, "http://a/", page), (2, "a b\r\nX: y", page), (3, None, None), (4, "", ""), (5, "u", trap), (6, "u", trap), (7, "u", "é\0"), (8, "u", "é\0")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit("own"))
    warc.write_archives(warc.page_records(pages), str(tmp_path / "in"))
    index = warc.normalize_archives(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    found = {warc_row["record_id"].rpartition(":")[2]: warc_row for warc_row in warc.read_records(index).collect()}
    for number, _, html in rows:
        data = (html or "").encode()
        row = found[str(number)]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())
        assert row["payload"] is None if number in (2, 6) else bytes(row["payload"]) == data
    assert found["2"]["refers_to"].endswith(":1") and found["6"]["refers_to"].endswith(":5")
    whole = b"".join(gzip.decompress((tmp_path / "out/archives" / n).read_bytes()) for n in os.listdir(tmp_path / "out/archives"))
    assert whole.count(b"WARC-Record-ID") == len(rows)
    assert warc.read_records(index.limit(0)).isEmpty()


def test_archives_with_like_names_stay_apart(spark, tmp_path):
    names = ["crawl.2024-01.warc.gz", "crawl.2024-02.warc.gz", "more/crawl.2024-01.warc.gz"]
    for i, name in enumerate(names):
        path = tmp_path / "in" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        head = f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x-page:{i}>\r\nContent-Length: 2\r\n\r\n"
        path.write_bytes(gzip.compress(f"{head}ok\r\n\r\n".encode()))
    index = warc.normalize_archives(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert sorted(row["record_id"] for row in warc.read_records(index).collect()) == [f"urn:x-page:{i}" for i in range(3)]
    assert {row["file"].partition("/archives/")[2] for row in index.collect()} == set(names)
