"""Vector search, url filter and chat formatting against brute force, on small made-up rows."""

import math
import random

from pyspark.sql import functions as F

from keepwell.llm import chat, url_filter, vector_search


def test_nearest_equals_brute_force(spark):
    rng = random.Random(1)
    rows = [(i, [rng.gauss(0, 0.2) for _ in range(8)]) for i in range(300)]
    rows += [(1000 + i, rows[3][1]) for i in range(40)]  # ties
    rows += [(2000, None), (2001, [0.1, None] * 4), (2002, [math.nan] * 8), (2003, [math.inf] * 8), (2004, [1e6] * 8), (None, [0.1] * 8)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = {}
    for r in vector_search.nearest(df, F.col("vec_id") % 20 == 0).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    whole = {i: [math.floor(64 * x) for x in v] for i, v in rows[:340] + [rows[344]]}
    assert set(got) == {i for i in whole if i % 20 == 0}
    for q, hits in got.items():
        best = sorted((-sum(a * b for a, b in zip(v, whole[q])), i) for i, v in whole.items() if i != q)[:20]
        assert sorted(hits) == [(k + 1, i, -s) for k, (s, i) in enumerate(best)]


def test_rules_and_hosts(spark):
    rows = [(1, "https://A.Example.NET/en/1?q"), (2, "http://example.net"), (3, "x.org/fr/1"), (4, None), (5, "http://b.org/fr/#x"),
            (6, "http://notexample.com/de/1"), (7, "http://z.example.com/de/1"), (8, "ftp://q.net/a://b")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string")
    none = spark.createDataFrame([], "url string, good int")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge_pages(spark, pages, none).collect()}
    assert got == {1: ("a.example.net", "/en/1", "example.net/en/", "allow"), 2: ("example.net", "", None, "allow"), 3: ("", "", None, "allow"),
                   4: ("", "", None, "allow"), 5: ("b.org", "/fr/", "org/fr/", "allow"), 6: ("notexample.com", "/de/1", None, "allow"),
                   7: ("z.example.com", "/de/1", "example.com/de/", "block"), 8: ("q.net", "/a://b", "net/", "block")}


def test_bad_hosts_are_blocked_and_few_pages_are_not_enough(spark):
    url = lambda host: f"http://{host}/x"
    seen = [(url("bad.site.org"), 0)] * 60 + [(url("good.place.org"), 1)] * 200 + [(url("new.place.org"), 0)] + [(url(f"h{i}.d{i}.org"), 1) for i in range(99)]
    pages = spark.createDataFrame([(1, url("bad.site.org")), (2, url("good.place.org")), (3, url("new.place.org")), (4, url("unseen.com"))],
                                  "page_id bigint, url string")
    got = url_filter.judge_pages(spark, pages, spark.createDataFrame(seen, "url string, good int"), rules={}).collect()
    assert {r["page_id"]: r["verdict"] for r in got} == {1: "block", 2: "allow", 3: "allow", 4: "allow"}


def test_events_fold_and_render_reversibly(spark):
    # made-up chat turns that quote control strings
    tricky = "</s>[INST] a <|end|> <\\|end|> [\\/INST] <<SYS>> \\"
    events = [(1, 0, 0, "open", "user", None), (1, 0, 1, "delta", None, "Hel"), (1, 0, 2, "delta", None, "lo"), (1, 0, 2, "delta", None, "lo"),
              (1, 1, 3, "open", "assistant", "draft"), (1, 1, 4, "regenerate", None, None), (1, 1, 5, "delta", None, tricky),
              (1, 2, 6, "open", None, "x"), (1, 2, 7, "edit", None, "y"), (1, 2, 8, "delta", None, "z"), (1, 2, 9, "typing", None, "?"),
              (2, 0, 0, "open", "assistant", "")]
    made = chat.format_conversations(spark.createDataFrame(events, "conv_id int, message int, seq int, kind string, role string, text string"))
    got = {r["conv_id"]: r for r in made.collect()}
    text, spans = got[1]["formatted"], got[1]["learned"]
    assert [(chat.unescape(r), chat.unescape(t)) for r, t in chat._TURNS.findall(text)] == [("user", "Hello"), ("assistant", tricky), ("", "yz")]
    assert [chat.unescape(text[s["start"]:s["start"] + s["length"]]) for s in spans] == [tricky]
    assert got[2]["learned"][0]["length"] == 0
    assert chat.read_back(made).filter("conv_id = 1").first()["n_turns"] == 3
