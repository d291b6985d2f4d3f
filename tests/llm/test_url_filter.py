"""Verdicts on web addresses, against rules read one by one."""

from __future__ import annotations

import random
import re

from portolan.llm import queries, url_filter

ADDRESSES = [
    None, "", "no address", "://", "http://", "http://example.com", "http://example.com/",
    "HTTP://WWW.Example.COM/en/1?q=/x#y", "https://example.com/en/", "http://example.com/EN/1",
    "http://notexample.com/en/1", "http://a.net/es/1", "http://a.net/fr", "http://net/fr/",
    "http://a.org/x.net/es/1", "http://a.net?b=/es/", "a://b://c.com/d", "http://a.com:80/en/",
    "http://best-casino.org/en/1", "http://a.org/casino/1", "http://spam.org", "http://ä.com/ß/\n",
    "http://Ä.NET/es/" + "x/" * 3000, "http://a.com#/b", "//a.com/b", "http://u@a.com/b"]


def plain(url: str | None) -> tuple[str, str, str | None, str | None]:
    """Host, path, and the rule that decides with its verdict, by comparing text."""
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host):])[0]
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [(len(rule), rule, verdict) for rule, verdict in url_filter.SITE_RULES
            if ("." + host).endswith("." + rule.split("/", 1)[0])
            and path.startswith("/" + rule.split("/", 1)[1])]
    return host, path, *(max(fits)[1:] if fits else (None, None))


def test_site_rules_and_junk_words(spark, scratch):
    rows = [(i, url, "x") for i, url in enumerate([*ADDRESSES, "http://a.net/es/1"])]
    spark.createDataFrame(rows, "page_id long, url string, rule string").write.parquet(
        f"{scratch}/pages.parquet")
    out = queries.page_verdicts(spark, scratch)
    assert out.dtypes == [("page_id", "bigint"), ("host", "string"), ("path", "string"),
                          ("rule", "string"), ("verdict", "string")]
    got = {r.page_id: tuple(r)[1:] for r in out.collect()}
    assert len(got) == len(rows)
    for page_id, url, _ in rows:
        host, path, rule, verdict = plain(url)
        if rule is None:
            verdict = "block" if "casino" in host or "spam" in host else "allow"
        assert got[page_id] == (host, path, rule, verdict), url


def test_no_addresses(spark, scratch):
    spark.createDataFrame([], "page_id long, url string").write.parquet(f"{scratch}/pages.parquet")
    assert queries.page_verdicts(spark, scratch).count() == 0


def as_pattern(glob: str) -> re.Pattern:
    parts = {"?": "[^/]", "*": "[^/]*"}
    return re.compile("".join(
        "[\\s\\S]*" if len(t) > 1 else parts.get(t, re.escape(t))
        for t in re.findall(r"\*\*+|[\s\S]", glob)))


def test_the_automaton_finds_what_single_patterns_find():
    """Over 64 states, so that rules cross the ends of words."""
    rng = random.Random(3)
    globs = ["".join(rng.choices(["a", "b", "/", "é", "*", "**", "?"], k=rng.randint(0, 7)))
             for _ in range(60)]
    texts = ["".join(rng.choices("ab/éz", k=rng.randint(0, 9))) for _ in range(400)] + [""]
    patterns = [as_pattern(g) for g in globs]
    expected = [next((i for i, p in enumerate(patterns) if p.fullmatch(t)), -1) for t in texts]
    assert url_filter.GlobAutomaton.build(globs).first_matches(texts).tolist() == expected
    assert len(set(expected)) > 10


def test_without_rules_or_texts():
    assert url_filter.GlobAutomaton.build([]).first_matches(["a", ""]).tolist() == [-1, -1]
    assert url_filter.GlobAutomaton.build(["a*"]).first_matches([]).tolist() == []
