"""URL rules against plain string tests and shell-style patterns."""

from __future__ import annotations

import random
from fnmatch import fnmatchcase

import numpy as np
import pyarrow as pa

from txnrisk.llm.common import utf8
from txnrisk.llm.urls import RULES, GlobAutomaton, judge_urls

URLS = [
    None, "", "no scheme", "://", "http://", "http://ORG/", "http://org", "http://a.org/x?y=/es/",
    "https://www.Example.org/es/1", "https://example.org/en/12", "https://myexample.org/en/12",
    "http://b.com/fr/a", "http://b.com/de/a", "http://b.com/x.org/", "http://b.com?u=http://c.org/",
    "http://d.net/de/", "http://b.com/fr/" + "z" * 5000, "http://é.org/é#f", "http://x.org/a\nb",
    "http://e.example.org#/es/",
]


def plain(url):
    """The same judgement by string tests."""
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if c.isascii() else c for c in rest[:cut])
    path = rest[cut:].split("?")[0].split("#")[0]
    fits = [r for r in RULES if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.name), default=None)
    return host, path, best and best.name, best.verdict if best else "allow"


def test_verdicts_equal_string_tests(spark):
    df = spark.createDataFrame([(i, u, "old") for i, u in enumerate(URLS * 2)],
                               "page_id int, url string, verdict string")
    for r in judge_urls(df).collect():
        assert (r.host, r.path, r.rule, r.verdict) == plain(r.url), r.url
    assert judge_urls(df.limit(0)).count() == 0
    assert {r.verdict for r in judge_urls(df, rules=()).collect()} == {"allow"}


def test_automaton_equals_shell_patterns_over_many_words():
    rng = random.Random(3)
    globs = ["".join(rng.choice("ab*") for _ in range(rng.randint(1, 9))) for _ in range(60)] + ["*"]
    texts = ["".join(rng.choice("ab") for _ in range(rng.randint(0, 12))) for _ in range(300)]
    automaton = GlobAutomaton(globs)
    assert automaton.words > 3
    expected = np.array([[fnmatchcase(t, g) for g in globs] for t in texts])
    assert (automaton.match(*utf8(pa.array(texts))) == expected).all()
