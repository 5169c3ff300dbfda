"""Rules against reading them one by one, and the classifier on urls held back. All urls are made up."""

import random

import pytest

from talentlake.llm import url_filter

RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "bad.net": "block"}
URLS = [
    None, "", "no scheme/at.all", "://", "http://", "HTTP://WWW.Example.ORG/es/a?b#c", "https://example.org/en/12/",
    "https://example.org/en/2", "https://notexample.org/es/", "http://example.org?x=/es/", "http://a.com/fr/x://y.org/",
    "http://x.bad.net", "http://bad.net:80/", "ftp://user@example.org/ES/", "http://org/", "http://a.org#/es/",
    "http://é.org/\nline", "http://.org/", "http://xn--a.com/fr",
]


def plainly(url):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, rest = rest[:end], rest[end:]
        path = rest.split("?")[0].split("#")[0]
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = []
    for rule in RULES:
        own, slash, start = rule.partition("/")
        if (host == own or host.endswith("." + own)) and path.startswith(slash + start):
            fits.append(rule)
    return host, path, max(fits, key=len, default=None)


def test_hosts_paths_and_rules_equal_a_plain_reading(spark):
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(URLS * 2)], "page_id long, url string, rule string")
    out = url_filter.judge(pages, RULES, url_filter.fit(pages, RULES))
    assert out.columns == ["page_id", "url", "host", "path", "rule", "verdict", "blocking"]
    rows = out.collect()
    assert len(rows) == len(URLS) * 2
    for r in rows:
        assert (r.host, r.path, r.rule) == plainly(r.url)
        assert r.verdict == RULES[r.rule] if r.rule else r.verdict in ("allow", "block")


def test_names_written_together_are_split():
    words = {"cheap": -5.0, "pills": -5.0, "pill": -6.0, "chea": -9.0}
    model = url_filter.UrlModel(words, total=100_000)
    assert model.split("cheappills") == ["cheap", "pills"]
    assert model.split("zzcheappillsqq") == ["zz", "cheap", "pills", "qq"]
    assert model.split("qwrtz") == ["qwrtz"]
    assert "".join(model.split("cheapxx" * 3000)) == "cheapxx" * 3000
    assert model.tokens_of("cheappills.example", "/Pill/2024") == ["cheap", "pills", "example", "/pill", "/#4"]


def test_unseen_combinations_of_known_words_are_judged_like_their_parts(spark):
    chance = random.Random(4)
    bad, good = ["casino", "bets", "pills", "loans"], ["garden", "school", "museum", "poetry"]

    def site(words, joint):
        return joint.join(chance.sample(words, 2))

    urls = [f"http://{site(words, '-')}.{end}/p{i}" for i in range(300) for words, end in ((bad, "blocked"), (good, "allowed"))]
    rules = {"blocked": "block", "allowed": "allow"}
    asked = [(f"http://{site(words, '')}.example/", verdict) for words, verdict in ((bad, "block"), (good, "allow")) for _ in range(12)]
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    model = url_filter.fit(pages, rules)
    out = url_filter.judge(spark.createDataFrame(asked, "url string, want string"), rules, model).collect()
    assert sum(r.verdict == r.want for r in out) >= 0.9 * len(out)


@pytest.mark.parametrize("url", [None, "http://a.zz/"])
def test_without_decided_urls_the_rest_is_allowed(spark, url):
    pages = spark.createDataFrame([(url,)] if url else [], "url string")
    out = url_filter.judge(pages, RULES, url_filter.fit(pages, RULES)).collect()
    assert [r.verdict for r in out] == (["allow"] if url else [])
