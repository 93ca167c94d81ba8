from plantwatch.llm.url_filter import RULES, judge_urls


def test_longest_rule_decides(spark):
    urls = {1: "http://a.net/x", 2: "https://B.Example.NET/en/1?q#f", 3: "http://example.net/en", 4: None,
            5: "example.com/de/1", 6: "http://www.example.com/de/", 7: "x://org/fr/a#b", 8: "http://notnet/",
            9: "http://net", 10: "", 11: "http://example.net?x=/en/", 12: "http://ÉX.net/"}
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    pages = spark.createDataFrame([(i, u, "x") for i, u in urls.items()], "page_id long, url string, rule string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert got == {
        1: ("a.net", "/x", "net/", "block"), 2: ("b.example.net", "/en/1", "example.net/en/", "allow"),
        3: ("example.net", "/en", "net/", "block"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"),
        6: ("www.example.com", "/de/", "example.com/de/", "block"), 7: ("org", "/fr/a", "org/fr/", "allow"),
        8: ("notnet", "/", None, "allow"), 9: ("net", "", None, "allow"), 10: ("", "", None, "allow"),
        11: ("example.net", "", None, "allow"), 12: ("Éx.net", "/", "net/", "block")}
    assert {r.verdict for r in judge_urls(pages, rules.limit(0)).collect()} == {"allow"}
    assert judge_urls(pages.limit(0), rules).count() == 0
