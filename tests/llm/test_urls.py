from __future__ import annotations

import random
import re

from tarmac.llm import urls


def plain(url: str | None) -> tuple:
    if not url or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    host = re.split(r"[/?#]", rest, maxsplit=1)[0]
    path = re.split(r"[?#]", rest[len(host) :], maxsplit=1)[0]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    best = None
    for rule in urls.RULES:
        domain, _, below = rule.partition("/")
        if (host == domain or host.endswith("." + domain)) and path.startswith("/" + below) and len(rule) > len(best or ""):
            best = rule
    return host, path, best


def pages(spark, addresses: list):
    return spark.createDataFrame([(i, u, "") for i, u in enumerate(addresses)], "page_id bigint, url string, html string")


def test_parts_and_rules_equal_plain_parsing(spark):
    addresses = [
        None, "", "no scheme", "http://", "https://A.Example.ORG/es/1?x#y", "http://example.org/en/12", "http://example.org/en/2",
        "http://org", "http://org/", "x://myorg/a", "http://a.com/fr/", "http://a.com/fr", "http://com/de/9#z", "ftp://É.com?u=http://b.org/",
        "http://a.net#x/", "a\nb://c.org/p\nq", "http://h.net/" + "long/" * 5_000, "http://a.com/fr/", "http://a.com/fr/",
    ]
    got = {r["page_id"]: r for r in urls.judged_urls(pages(spark, addresses)).collect()}
    assert len(got) == len(addresses)
    for i, address in enumerate(addresses):
        assert (got[i]["host"], got[i]["path"], got[i]["rule"]) == plain(address), address
        if got[i]["rule"]:
            assert got[i]["verdict"] == urls.RULES[got[i]["rule"]]


def test_verdicts_of_the_corpus_rules(spark):
    wanted = {
        "http://a.org/x": "allow", "http://example.org/es/1": "block", "http://www.example.org/en/12": "block",
        "http://example.org/en/2": "allow", "http://a.com/fr/": "allow", "http://a.com/de/x": "block",
    }
    got = {r["page_id"]: r["verdict"] for r in urls.judged_urls(pages(spark, list(wanted))).collect()}
    assert [got[i] for i in range(len(wanted))] == list(wanted.values())


def test_the_model_learns_from_the_rules(spark):
    rng = random.Random(1)
    name = lambda letters: "".join(rng.choice(letters) for _ in range(8))
    known = [f"http://{name('abcde')}.good/x" for _ in range(200)] + [f"http://{name('vwxyz')}.bad/x" for _ in range(200)]
    held_out = [f"http://{name('abcde')}.net/x" for _ in range(50)] + [f"http://{name('vwxyz')}.net/x" for _ in range(50)]
    got = {r["page_id"]: r["verdict"] for r in urls.judged_urls(pages(spark, known + held_out), {"good/": "allow", "bad/": "block"}).collect()}
    right = [got[400 + i] == ("allow" if i < 50 else "block") for i in range(100)]
    assert sum(right) >= 97


def test_empty_table_and_repeated_rows(spark):
    assert urls.judged_urls(pages(spark, [])).count() == 0
    twice = pages(spark, ["http://a.net/"]).union(pages(spark, ["http://a.net/"]))
    assert [r["verdict"] for r in urls.judged_urls(twice).collect()] == ["allow", "allow"]


def share_told_apart(spark, good, bad) -> float:
    """Share of unknown hosts judged right after 200 of each kind, the names made up by the two functions."""
    known = [f"http://{good()}.good/x" for _ in range(200)] + [f"http://{bad()}.bad/x" for _ in range(200)]
    held_out = [f"http://{good()}.net/x" for _ in range(50)] + [f"http://{bad()}.net/x" for _ in range(50)]
    got = {r["page_id"]: r["verdict"] for r in urls.judged_urls(pages(spark, known + held_out), {"good/": "allow", "bad/": "block"}).collect()}
    return sum(got[400 + i] == ("allow" if i < 50 else "block") for i in range(100)) / 100


def test_letters_of_any_script_are_told_apart(spark):
    rng = random.Random(2)
    name = lambda letters: "".join(rng.choice(letters) for _ in range(8))
    assert share_told_apart(spark, lambda: name("абвгд"), lambda: name("шщэюя")) >= 0.97


def test_longer_pieces_are_learnt(spark):
    rng = random.Random(3)
    # Both kinds have the same runs of three characters.
    name = lambda pieces: "-".join(rng.choice(pieces) for _ in range(10))
    assert share_told_apart(spark, lambda: name(("1ab2", "3ab4")), lambda: name(("1ab4", "3ab2"))) >= 0.97


def test_few_blocked_urls_do_not_block_the_rest(spark):
    rng = random.Random(4)
    name = lambda letters: "".join(rng.choice(letters) for _ in range(8))
    good, bad = "abcdefghijklm", "jklmnopqrstuvwxyz"
    known = [f"http://{name(good)}.good/x" for _ in range(1_000)] + [f"http://{name(bad)}.bad/x" for _ in range(30)]
    held_out = [f"http://{name(good)}.net/x" for _ in range(200)] + [f"http://{name(bad)}.net/x" for _ in range(200)]
    got = {r["page_id"]: r["verdict"] for r in urls.judged_urls(pages(spark, known + held_out), {"good/": "allow", "bad/": "block"}).collect()}
    assert sum(got[1_030 + i] == "allow" for i in range(200)) >= 170
    assert sum(got[1_230 + i] == "block" for i in range(200)) >= 170
