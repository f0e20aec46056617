import random

import pytest
from pyspark.sql import functions as F

from rentlens.llm import urls

CASES = [
    ("https://www.Example.COM/en/1?x=/fr/", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
    ("http://a.www.example.com/en/", "a.www.example.com", "/en/", "www.example.com/en/", "allow"),
    ("http://shop.example.com/en/a://b", "shop.example.com", "/en/a://b", "example.com/en/", "block"),
    ("http://shop.example.com/fr/", "shop.example.com", "/fr/", "com/", "allow"),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://x.com", "x.com", "", None, "allow"),
    ("http://x.com#/en/", "x.com", "", None, "allow"),
    ("http://x.net/es/\n?q", "x.net", "/es/\n", "net/es/", "block"),
    ("//x.net/es/", "", "", None, "allow"),
    ("http://É.NET/fr/", "É.net", "/fr/", "net/fr/", "block"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_hosts_paths_and_rules(frame):
    pages = frame([(i, c[0], "x") for i, c in enumerate(CASES)] + [(None, "http://x.net/es/", "x")], "page_id long, url string, host string")
    judged = urls.judge_urls(pages, frame([], "page_id long, bad boolean")).collect()
    assert len(judged) == len(CASES) + 1
    for r in judged:
        if r.page_id is not None:
            assert (r.host, r.path, r.rule, r.verdict) == CASES[r.page_id][1:]


def test_reputation_needs_evidence_and_borrows_it_from_the_domain(frame):
    rng = random.Random(1)
    pages, outcomes = [], []
    rates = {f"h{d}.good{d}.org": 0.05 for d in range(30)} | {f"h{i}.farm.org": 0.95 for i in range(20)}
    for host, rate in rates.items():
        for _ in range(40):
            pages.append((len(pages), f"http://{host}/"))
            outcomes.append((len(pages) - 1, rng.random() < rate))
    pages += [(90_000, "http://new.farm.org/"), (90_001, "http://new.good1.org/"), (90_002, "http://once.org/")]
    outcomes += [(90_002, True), (90_002, None), (None, True)]
    judged = urls.judge_urls(frame(pages, "page_id long, url string"), frame(outcomes, "page_id long, bad boolean"), rules=[]).collect()
    by_host = {r.host: r for r in judged}
    assert all((by_host[h].verdict == "block") == (rate > 0.5) for h, rate in rates.items())
    assert by_host["new.farm.org"].bad_share > by_host["new.good1.org"].bad_share + 0.3
    assert by_host["once.org"].verdict == "allow"


def plain_reputation(hosts, certainty):
    """The same estimate, written out for one table of (host, pages, bad)."""

    def shrink(groups, prior_of):
        used = [(n, bad, *prior_of(name)) for name, (n, bad) in groups.items() if n]
        seen = sum((bad - n * p) ** 2 / n / (p * (1 - p)) for n, bad, p, _ in used)
        total = sum(n for n, *_ in used)
        room = total - sum(n * n for n, *_ in used) / total
        alike = min(max((seen - len(used)) / max(room, 1), 0.001), 1 / 3)
        found = {}
        for name, (n, bad) in groups.items():
            prior, known = prior_of(name)
            weight = min((1 - alike) / alike, known)
            found[name] = (bad + weight * prior) / (n + weight), n + weight
        return found

    def grouped(cut):
        sums = {}
        for host, n, bad in hosts:
            before = sums.get(cut(host), (0, 0))
            sums[cut(host)] = before[0] + n, before[1] + bad
        return sums

    def suffix(host):
        labels = host.partition(":")[0].split(".")
        return labels[-2:] if len(labels) > 1 and labels[-2] in ("co", "com") and len(labels[-1]) == 2 else labels[-1:]

    domain = lambda host: ".".join(host.partition(":")[0].split(".")[-len(suffix(host)) - 1 :])
    pages, bad = sum(n for _, n, _ in hosts), sum(b for *_, b in hosts)
    suffixes = shrink(grouped(lambda host: ".".join(suffix(host))), lambda _: ((bad + 0.5) / (pages + 1), 1 + pages))
    domains = shrink(grouped(domain), lambda name: suffixes[".".join(suffix(name))])
    judged = shrink(grouped(lambda host: host), lambda host: domains[domain(host)])
    return {host: (mean, mean - certainty * (mean * (1 - mean) / (n + 1)) ** 0.5) for host, (mean, n) in judged.items()}


def test_reputation_equals_the_estimate_written_out(frame):
    rng = random.Random(2)
    names = [f"{a}{b}" for b in ("x.org", "y.org", "x.co.uk", "y.co.uk", "shop.com.au", "z.com", "z.com:8080", "net") for a in ("", "a.", "b.c.", "d.")]
    hosts = [(name, n := rng.choice([0, 1, 5, 60]), rng.randint(0, n)) for name in names]
    got = {r.host: (r.mean, r.bound) for r in urls.host_reputation(frame(hosts, "host string, pages long, bad long"), certainty=1.5).collect()}
    expected = plain_reputation(hosts, 1.5)
    assert got.keys() == expected.keys()
    for host, values in expected.items():
        assert got[host] == pytest.approx(values)


def test_posterior_matches_hand_computation(frame):
    hosts = frame([("a.x.org", 10, 9), ("b.x.org", 10, 1), ("c.y.org", 0, 0)], "host string, pages long, bad long")
    got = {r.host: r for r in urls.host_reputation(hosts, certainty=0.0).collect()}
    assert got["a.x.org"].mean == got["a.x.org"].bound
    assert got["a.x.org"].mean + got["b.x.org"].mean == pytest.approx(1.0, abs=0.02)
    assert 0.5 < got["a.x.org"].mean < 0.9
    assert got["c.y.org"].mean == pytest.approx(0.5, abs=0.02)
    assert urls.judge_urls(hosts.select(F.lit(1).alias("page_id"), F.col("host").alias("url")).limit(0), frame([], "page_id long, bad boolean")).collect() == []
