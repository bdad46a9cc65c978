import pytest

from storelens.llm import urls as job

CASES = [
    (None, "", "", None),
    ("no scheme", "", "", None),
    ("https://A.Example.COM/en/1?x=/fr/", "a.example.com", "/en/1", "example.com/en/"),
    ("http://x.www.example.com/en/#top", "x.www.example.com", "/en/", "www.example.com/en/"),
    ("http://example.com/En/", "example.com", "/En/", "com/"),
    ("http://com/", "com", "/", "com/"),
    ("http://example.com", "example.com", "", None),
    ("http://telecom/", "telecom", "/", None),
    ("ftp://a.net/fr/x://b.com/", "a.net", "/fr/x://b.com/", "net/fr/"),
    ("http://É.net?/es/", "É.net", "", None),
    ("http://a.net:80/es/", "a.net:80", "/es/", None),
]


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up URLs: gambling names are unwanted."""
    rows = [(f"http://{n}{i}.org/{i}", b) for b, names in ((1, ("casino", "poker")), (0, ("garden", "museum"))) for n in names for i in range(20)]
    return spark.createDataFrame([*rows, (None, 1), ("http://x.org/", None)], "url string, blocked int")


def test_parts_and_rules(spark, labelled):
    pages = spark.createDataFrame([(i, c[0], "clash") for i, c in enumerate(CASES)], "page_id long, url string, host string")
    got = {r.page_id: r for r in job.judged(pages, labelled).collect()}
    verdicts = {text: verdict for verdict, text in job.RULES}
    for i, (url, host, path, rule) in enumerate(CASES):
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule), url
        assert got[i].verdict == verdicts[rule] if rule else got[i].verdict in ("allow", "block")


def test_held_out_hosts(spark, labelled):
    urls = [("http://www.best-casino.org/a", "block"), ("http://pokerhall.org/b", "block"), ("http://city-museum.org/c", "allow"), ("http://gardens.org/d", "allow")]
    pages = spark.createDataFrame([(i, u) for i, (u, _) in enumerate(urls)], "page_id long, url string")
    assert [r.verdict for r in job.judged(pages, labelled).orderBy("page_id").collect()] == [v for _, v in urls]
    assert job.judged(pages.limit(0), labelled).count() == 0
