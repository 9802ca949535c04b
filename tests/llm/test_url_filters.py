import datetime
import random

from ordermill.llm.url_filters import judge_captures

DAY = datetime.date(2025, 1, 1)


def day(n: int) -> datetime.date:
    return DAY + datetime.timedelta(days=n)


def test_matches_a_plain_search(spark):
    r = random.Random(3)
    names = ["a.example.com", "b.a.example.com", "example.com", "other.net", "www.other.net", "com"]
    entries = [(r.choice(names), r.choice(["x", "y"]), r.random() < 0.7, r.random() < 0.6, day(r.randrange(30))) for _ in range(60)]
    captures = [(i, f"https://{r.choice(names).upper()}:80/p?q={i}", day(r.randrange(40)), "clash") for i in range(300)]
    captures += [(300, None, day(3), "clash"), (301, "no host", day(3), "clash"), (302, "http://example.com", None, "clash")]
    got = judge_captures(
        spark.createDataFrame(captures, "id int, url string, fetched_on date, blocked string"),
        spark.createDataFrame(entries, "domain string, category string, blocks boolean, listed boolean, entry_date date"),
    ).collect()
    assert len(got) == len(captures)
    for c in got:
        host = c.url.split("/")[2].split(":")[0].lower() if c.url and "//" in c.url else ""
        active = []
        for domain, category in {(e[0], e[1]) for e in entries}:
            before = [e for e in entries if e[:2] == (domain, category) and c.fetched_on and e[4] <= c.fetched_on]
            last = [e for e in before if e[4] == max(e[4] for e in before)]
            if last and all(e[3] for e in last) and (host == domain or host.endswith("." + domain)):
                active.append((len(domain), any(e[2] for e in last), domain, category))
        longest = [a for a in active if a[0] == max(a[0] for a in active)]
        assert c.blocked == any(a[1] for a in longest), c
        assert c.listed_domain == (longest[0][2] if longest else None)


def test_empty_tables(spark):
    captures = spark.createDataFrame([(1, "http://example.com/", DAY)], "id int, url string, fetched_on date")
    entries = spark.createDataFrame([], "domain string, category string, blocks boolean, listed boolean, entry_date date")
    assert judge_captures(captures, entries).collect()[0].blocked is False
    assert judge_captures(captures.limit(0), entries).count() == 0
