"""URL filter against a brute-force version. All URLs are made up for the tests."""

import itertools
import random
import re
from collections import Counter

from basketry.llm import urls

RULES = [urls.Rule("allow", "org"), urls.Rule("block", "example.org", "/es/"), urls.Rule("allow", "com", "/fr/"),
         urls.Rule("block", "com", "/de/"), urls.Rule("block", "bad.com", "")]
SUPPORT, CONFIDENCE = 0.05, 0.9


def _parts(url):
    if url is None or "://" not in url:
        return "", ""
    host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
    return "".join(c.lower() if c.isascii() else c for c in host), path


def _tokens(host, path):
    found = {f"{kind}:{w}" for kind, text in (("host", host), ("path", path.lower())) for w in re.split(r"[\W_]+", text)}
    return {t for t in found if not t.endswith(":")}


def _judge(pages):
    decided, labels = {}, []
    for i, url in pages:
        host, path = _parts(url)
        fits = [r for r in RULES if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)]
        best = max(fits, key=lambda r: len(r.name), default=None)
        decided[i] = (host, path, best and best.name, best and best.verdict)
        if best:
            labels.append((_tokens(host, path), best.verdict == "block"))
    held, blocked = Counter(), Counter()
    for tokens, block in labels:
        for n in range(1, len(tokens) + 1):
            for some in itertools.combinations(sorted(tokens), n):
                held[some] += 1
                blocked[some] += block
    mined = [set(s) for s, n in blocked.items() if n >= SUPPORT * len(labels) and n >= CONFIDENCE * held[s]]
    for i, (host, path, name, verdict) in decided.items():
        block = any(s <= _tokens(host, path) for s in mined)
        decided[i] = (host, path, name, verdict or ("block" if block else "allow"))
    return decided, len(mined)


def test_verdicts_equal_brute_force(spark):
    r = random.Random(3)
    hosts = ["a.example.org", "Shop.COM", "blog.bad.com", "notbad.com", "casino-win.net", "x.casino-win.com", "é.net", "org"]
    made = [f"{r.choice(['http', 'https'])}://{r.choice(hosts)}/{r.choice(['en', 'de', 'fr', 'es', 'DE'])}/{r.choice('abc')}"
            f"{r.choice(['', '?q=://x/de/', '#top', '.html'])}" for _ in range(400)]
    made += [None, "", "no scheme", "http://", "://org/", "http://org?x", "http://bad.com", "a://b://c.org/x", "http://org:80/", "http://a.org/\nde"]
    pages = list(enumerate([*made, *made[:5]]))
    df = spark.createDataFrame([(i, u, "old") for i, u in pages], "page_id long, url string, verdict string").repartition(3)
    got = urls.judge_urls(df, RULES, min_support=SUPPORT, min_confidence=CONFIDENCE)
    assert sorted(got.columns) == ["host", "page_id", "path", "rule", "url", "verdict"]
    want, mined = _judge(pages)
    assert mined and {v[3] for v in want.values() if v[2] is None} == {"allow", "block"}
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got.collect()} == want


def test_without_labels_everything_else_is_allowed(spark):
    none = spark.createDataFrame([], "page_id long, url string")
    assert urls.judge_urls(none, RULES).count() == 0
    one = spark.createDataFrame([(None, "http://x.net/a"), (None, "http://x.net/a")], "page_id long, url string")
    assert [r.verdict for r in urls.judge_urls(one, RULES).collect()] == ["allow", "allow"]
