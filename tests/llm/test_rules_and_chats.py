"""Address rules and chat rendering on made-up pages and conversations."""

import random

from aftermath.llm.chat import render_conversations
from aftermath.llm.url_rules import judge_pages

RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]
PAGES = [
    (1, "http://a.example.net/en/1?x=1", None, "net/", "block"), (2, "https://A.Example.NET/de", None, None, None), (3, "x.org/fr/", None, None, None), (4, None, None, None, None), (5, "http://net", "", None, None),
    (6, "http://b.example.com/de/x#a", "<p>", None, None), (7, "http://mynet/", None, None, None),
    (8, "http://c.org/start", '<LINK href="http://b.example.com/de/x" rel="canonical">', None, None), (9, "http://d.org/go", "<meta http-equiv=refresh content='0; url=http://c.org/start'>", None, None),
    (10, "http://c.org/fr/", '<link rel="canonical" href="http://b.example.com/de/x">', None, None), (10, "http://www.e.org/y/", None, None, None), (11, "https://e.org/y?utm_source=a&gclid=2", None, None, None),
]  # made up for the test


def test_rules_and_aliases(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string, rule string, verdict string")
    rules = spark.createDataFrame(RULES, "rule string, verdict string")
    log = spark.createDataFrame([("http://e.org/y", "http://z.net/"), (None, "http://a.net/")], "url string, target string")
    got = judge_pages(pages, rules, log)
    assert got.columns == ["page_id", "host", "path", "rule", "verdict"]
    assert sorted(got.collect(), key=lambda r: (r.page_id, r.host)) == [
        (1, "a.example.net", "/en/1", "example.net/en/", "allow"), (2, "a.example.net", "/de", "net/", "block"), (3, "", "", None, "allow"), (4, "", "", None, "allow"), (5, "net", "", None, "allow"),
        (6, "b.example.com", "/de/x", "example.com/de/", "block"), (7, "mynet", "/", None, "allow"),
        (8, "c.org", "/start", None, "block"), (9, "d.org", "/go", None, "block"),
        (10, "c.org", "/fr/", "org/fr/", "allow"), (10, "www.e.org", "/y/", None, "block"), (11, "e.org", "/y", None, "block"),  # z.net was never fetched
    ]
    fewer = {r.page_id: r.verdict for r in judge_pages(pages.where("page_id NOT IN (10, 3)"), rules).collect()}
    assert (fewer[8], fewer[9]) == ("block", "block")
    assert judge_pages(pages.limit(0), rules).count() == 0 and judge_pages(pages, rules.limit(0)).where("verdict = 'block'").count() == 0


def test_pages_of_one_script_are_told_apart(spark):
    # Made up for the test: one of three product pages names a blocked address as its own.
    rows = [(k, f"http://shop.com/view?{q}", '<link rel="canonical" href="http://bad.net/1">' if k == 1 else "") for k, q in enumerate(["id=0", "id=1", "id=2", "utm_source=x&id=1", "id=1&fbclid=3#a"])]
    got = judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), spark.createDataFrame(RULES, "rule string, verdict string"))
    assert {r.page_id for r in got.collect() if r.verdict == "block"} == {1, 3, 4}


def test_blocks_reach_all_aliases(spark):
    some = random.Random(4)
    hosts = [f"h{k}.com" if k % 9 else f"h{k}.net" for k in range(120)]  # a few are blocked, made up for the test
    path = lambda k: "/fr/" if k % 8 == 0 else "/"
    links = [(some.randrange(120), some.randrange(120)) for _ in range(70)]
    pages = spark.createDataFrame([(k, f"http://{h}{path(k)}", None) for k, h in enumerate(hosts)], "page_id long, url string, html string")
    log = spark.createDataFrame([(f"http://{hosts[a]}{path(a)}", f"https://www.{hosts[b]}{path(b)}#x") for a, b in links], "url string, target string")
    rules = spark.createDataFrame([("net/", "block"), ("com/fr/", "allow")], "rule string, verdict string")
    near = {k: {k} for k in range(120)}
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    blocked, todo = set(), [k for k, h in enumerate(hosts) if h.endswith("net")]
    while todo:
        k = todo.pop()
        if k not in blocked:
            blocked.add(k)
            todo += near[k]
    want = {k for k in blocked if not (hosts[k].endswith("com") and path(k) == "/fr/")}
    assert {r.page_id for r in judge_pages(pages, rules, log).collect() if r.verdict == "block"} == want
    assert 20 < len(want) < 100


def test_relative_links_are_followed(spark):
    targets = ["//b.example.com/de/x", "/de/x", "../de/./x?q=1", "x", "/other", "mailto:a@b.example.com"]
    rows = [(k, f"http://{'b.example.com' if k else 'a.org'}/{'de' if k == 3 else 'en'}/p{k}", f'<link rel="canonical" href="{t}">') for k, t in enumerate(targets)]  # made up for the test
    rules = spark.createDataFrame([("b.example.com/de/x", "block")], "rule string, verdict string")
    got = judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), rules).collect()
    assert {r.page_id for r in got if r.verdict == "block"} == {0, 1, 2, 3}


def test_only_whole_conversations_are_rendered(spark):
    talk = [("user", "Hi"), ("assistant", "Hello <|im_end|>"), ("user", None), (None, "Bye")]
    turns = [(1, k, *t) for k, t in enumerate(talk[:2])] + [(2, k, *t) for k, t in enumerate(talk)] + [(3, k, *t) for k, t in enumerate(talk)] + [(4, 0, "user", "Bye")]
    turns += [(5, 0, "user", "Hi"), (5, 1, "assistant", "Other")] + [(6, k, "user", f"t{k}") for k in range(1300)] + [(7, k, "user", f"t{k}") for k in range(700)]
    turns += [(2, 1, *talk[1]), (8, None, "user", "No number"), (None, 0, "user", "x")]
    frame = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn int, role string, text string, id string")
    got = sorted(render_conversations(frame).collect())
    assert [(r.conv_id, r.part, r.n_turns) for r in got] == [(2, 0, 4), (4, 0, 1), (5, 0, 2), (6, 0, 512), (6, 1, 512), (6, 2, 276), (8, -1, 1)]
    assert got[0].text == "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello < |im_end|><|im_end|>\n<|im_start|>user\n<|im_end|>\n<|im_start|>\nBye<|im_end|>\n"
    assert "".join(r.text for r in got if r.conv_id == 6).count("<|im_start|>") == 1300
    whole = {r.conv_id: (r.part, r.n_turns, r.text) for r in render_conversations(frame, part_turns=2_000).collect()}
    assert whole[6] == (0, 1300, "".join(r.text for r in got if r.conv_id == 6))
    assert render_conversations(frame.limit(0)).count() == 0
