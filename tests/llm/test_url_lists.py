"""As-of verdicts against a search through all entries."""

import random
from datetime import datetime, timedelta

from cartwise.llm.url_lists import judge_captures


def test_equals_search_through_entries(spark):
    rng = random.Random(8)
    when = lambda: datetime(2020, 1, 1) + timedelta(days=rng.randint(0, 900), hours=rng.randint(0, 1))
    hosts = ["example.org", "News.example.org", "a.news.example.org", "example.net"]
    entries = [(rng.choice(hosts), rng.choice(["block", "allow"]), when()) for _ in range(40)]
    entries += [(None, "block", when()), ("example.net", "block", None), entries[0]]
    captures = [(i, rng.choice(["http://{}/x?u=//y", "https://u@{}:80", "https://{}#t"]).format(
        rng.choice([*hosts, "other.com", "EXAMPLE.ORG"])), when(), "x") for i in range(300)]
    captures += [(300, None, when(), "x"), (301, "no url", when(), "x"), (302, "http://example.org", None, "x")]
    got = {r.id: (r.action, r.blocked) for r in judge_captures(
        spark.createDataFrame(captures, "id long, url string, fetched_at timestamp, action string"),
        spark.createDataFrame(entries, "host string, action string, listed_at timestamp")).collect()}

    def verdict(url, at):
        host = url.split("//")[1].split("/")[0].split("@")[-1].split(":")[0].split("#")[0].lower()
        for i in range(host.count(".") + 1):
            own = [(t, -(a == "allow"), a) for h, a, t in entries
                   if h and t and at >= t and h.lower() == host.split(".", i)[-1]]
            if own:
                last = max(t for t, _, _ in own)
                return min(a for t, _, a in own if t == last)
        return None
    for i, url, at, _ in captures:
        action = verdict(url, at) if url and at and "//" in url else None
        assert got[i] == (action, action == "block"), (url, at)
