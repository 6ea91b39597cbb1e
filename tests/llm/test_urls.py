"""URL rules against a plain version, and held-out accuracy of the trees."""

from __future__ import annotations

import random

from wxframe.llm import urls

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def plain(url: str | None) -> tuple:
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", "", None, None
    end = min([rest.index(c) for c in "/?#" if c in rest], default=len(rest))
    host, rest = rest[:end], rest[end:]
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host)
    path = rest[: min([rest.index(c) for c in "?#" if c in rest], default=len(rest))]
    fits = [(len(h + p), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, None)))


def test_rules(spark):
    made = ["http://a.Example.NET/en/1?x=1", "http://example.net/de/", "https://x.net", "http://net/", "http://b.example.com/de/5#t", "http://c.org/fr/é?u=http://z.net/", None, "", "no scheme", "://", "http://notexample.com/de/", "a://b://net/", "http://x.net/" + "long/" * 20_000, "http://x.net/\n?"]
    rows = [(i, u, "c", "c") for i, u in enumerate(made)] + [(0, made[0], "c", "c"), (None, "http://a.org/fr/", "c", "c")]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, verdict string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = urls.judge(pages, rules, None).collect()
    key = lambda r: (r[0] is None, r[0] or 0)
    want = [(i, h, p, r, v or "allow") for i, u, *_ in rows for h, p, r, v in [plain(u)]]
    assert sorted(map(tuple, got), key=key) == sorted(want, key=key)
    assert urls.judge(pages.limit(0), rules, None).collect() == []


def test_held_out_accuracy(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("aeinrst", k=rng.randint(4, 8)))
    good = lambda: f"https://{word()}.org/{word()}/{word()}"
    bad = lambda: f"http://{word()}-{word()}{rng.randint(10, 999)}.biz/{rng.randint(1, 10**6)}?id={rng.randint(1, 999)}&ref={word()}"
    data = [((bad if i % 4 == 0 else good)(), int(i % 4 == 0)) for i in range(800)]
    labelled = spark.createDataFrame(data[:500] + [(None, 1), ("x", None)], "url string, bad int")
    model = urls.train(labelled)
    pages = spark.createDataFrame([(i, u) for i, (u, _) in enumerate(data[500:])], "page_id long, url string")
    verdicts = {r.page_id: r.verdict == "block" for r in urls.judge(pages, spark.createDataFrame([], "host string, path string, verdict string"), model).collect()}
    assert sum(verdicts[i] == bool(b) for i, (_, b) in enumerate(data[500:])) > 290
    assert urls.train(labelled.where("bad = 1")) is None


def test_suffix_shares_count_all_labelled_urls(spark):
    data = [(f"http://www.h{i % 50}.com/{i}", int(i % 50 < 10)) for i in range(1000)]
    model = urls.train(spark.createDataFrame(data, "url string, bad int"), rows=60)
    got = {r.suffix: round(r.suffix_bad_share, 6) for r in model.suffixes.collect()}
    assert got == {f"h{k}.com": round((20 * (k < 10) + 2) / 30, 6) for k in range(50)}
