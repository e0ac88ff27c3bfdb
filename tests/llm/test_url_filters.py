"""Verdicts on addresses.  All addresses and labels are made up for the test."""

from versiontrail.llm.url_filters import SITE_RULES, judge_urls, path_templates

URLS = "page_id long, url string, host string"


def judged(spark, urls, **more):
    pages = spark.createDataFrame([(i, u, "other") for i, u in enumerate(urls)], URLS)
    return {r["page_id"]: r for r in judge_urls(pages, **more).collect()}


def by_hand(url):
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    cut = min([i for i in map(rest.find, "/?#") if i >= 0], default=len(rest))
    host, rest = "".join(c.lower() if c.isascii() else c for c in rest[:cut]), rest[cut:]
    path = rest[: min([i for i in map(rest.find, "?#") if i >= 0], default=len(rest))]
    fits = [r for r, _ in SITE_RULES if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0])) and path.startswith(r[r.index("/") :])]
    return host, path, max(fits, key=len, default=None)


def test_hosts_paths_and_rules(spark):
    urls = [
        None, "", "no address", "http://", "https://WWW.Example.ORG/es/1?x=/de/", "http://example.org/es", "http://example.org/en/12#a", "http://example.org/en/2",
        "http://myexample.org/es/1", "http://org/", "http://org", "http://shop.com/fr/?q", "http://shop.com/de/", "http://shop.com?x=http://b.org/", "http://a.b.com#/fr/",
        "x://É.com/fr/\n/b", "http://u:p@host.com:80/de/1", "http://com.net/de/", "http://a.net/" + "deep/" * 5000, "://a.org//", "a://b://c.org/",
    ]
    found = judged(spark, urls)
    assert [(found[i]["host"], found[i]["path"], found[i]["rule"]) for i in range(len(urls))] == [by_hand(u) for u in urls]
    verdicts = dict(SITE_RULES)
    assert [found[i]["verdict"] for i in range(len(urls))] == [verdicts.get(by_hand(u)[2], "allow") for u in urls]


def test_templates_learn_from_labels(spark):
    urls = [f"http://shop.net/offers/{i}/win" for i in range(60)] + [f"http://shop.net/news/{i}" for i in range(60)] + [f"http://shop.net/{w}/1" for w in ("a", "b")]
    labels = spark.createDataFrame([(i, "block") for i in range(40)] + [(i, "allow") for i in range(60, 110)] + [(3, "allow"), (5, None), (None, "block")], "page_id long, verdict string")
    found = judged(spark, urls, labels=labels)
    assert {found[i]["verdict"] for i in range(60)} == {"block"}  # those without a label too
    assert {found[i]["verdict"] for i in range(60, len(urls))} == {"allow"}


def test_few_labels_reject_nothing(spark):
    urls = [f"http://shop.net/offers/{i}" for i in range(5)]
    labels = spark.createDataFrame([(0, "block"), (1, "block")], "page_id long, verdict string")
    assert {r["verdict"] for r in judged(spark, urls, labels=labels).values()} == {"allow"}


def test_variable_segments_and_like_branches_are_one_template(spark):
    rows = [("h", f"/user/{name}/posts/{i}", None) for i, name in enumerate("abcdefghij")]
    rows += [("h", f"/{lang}/{i}/", verdict) for lang, verdict in (("en", "allow"), ("fr", "allow"), ("de", "block")) for i in range(100)]
    found = path_templates(spark.createDataFrame(rows, "host string, path string, verdict string")).collect()
    templates = {"/".join(r["kind"]): "/".join(r["template"]) for r in found}
    assert {templates[f"user/{n}/posts/*"] for n in "abcdefghij"} == {"user/*/posts/*"}
    assert templates["en/*"] == templates["fr/*"] != templates["de/*"]
    purity = {"/".join(r["template"]): r["purity"] for r in found}
    assert purity["de/*"] > 0.9 and purity[templates["en/*"]] < 0.1


def test_no_pages_and_repeated_rows(spark):
    assert judge_urls(spark.createDataFrame([], URLS)).count() == 0
    twice = spark.createDataFrame([(1, "http://a.org/x", None)] * 2, URLS)
    assert [r["verdict"] for r in judge_urls(twice).collect()] == ["allow", "allow"]
