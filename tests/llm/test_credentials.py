"""Credentials against Python's own regular expressions. All keys and passwords are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from txnrisk.llm.credentials import credential_report, find_credentials

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def named(text):
    """``(start, kind, end, value)`` of every credential that a pattern names."""
    found = [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end(), m[0]) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end(), m[0]) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(found)


def example():
    rng = random.Random(5)
    hexes = ["".join(rng.choices("0123456789abcdef", k=40)) for _ in range(6)]
    parts = ["word", "é日本𝄞", "\n", "password=", "PassWord : ", "api_key='", "secret: token=abcdefgh1", "token=short",
             "AKIAABCDEFGHIJ1", "AKIAABCDEFGHIJ12", "password", "'", " ", "=", "x" * 40, *hexes]
    texts = [None, "", "password", "token: " + "a" * 50_000]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(200)]
    return texts


def test_named_credentials_equal_plain_search(spark):
    rows = [(i, text, f"r{i % 7}", f"o{i % 5}", "x") for i, text in enumerate(example())]
    table = spark.createDataFrame(rows * 2, "doc_id long, text string, repository string, owner string, hash string")
    found = credential_report(find_credentials(table)).collect()
    assert len(found) == 2 * len(rows)
    owners, repositories = defaultdict(set), defaultdict(set)
    for _, text, repository, owner, _ in rows:
        for *_, value in named(text or ""):
            owners[value].add(owner)
            repositories[value].add((repository, owner))
    for row in found:
        base = named(rows[row.doc_id][1] or "")
        spans = ",".join(f"{('assign', 'access', 'hex')[kind]}:{start}:{end}" for start, kind, end, _ in base)
        assert row.base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(k == n for _, k, _, _ in base) for n in range(3)]
        assert [s for s in row.spans.split(",") if s and not s.startswith("opaque")] == [s for s in spans.split(",") if s]
        assert row.n_copied == sum(len(owners[v]) >= 3 or len(repositories[v]) >= 10 for *_, v in base)
    assert find_credentials(table.limit(0)).collect() == []


def test_random_strings_count_where_few_have_them(spark):
    key, sample = "Zx81kQ0pLm73Rt55Yw2c", "Ab12Cd34Ef56Gh78Ij90"
    rows = [(0, f"see {key} there", None, None), (1, f"password={sample}", "a", "a"), (2, "no digits-in-this-long-name", "a", "a")]
    rows += [(i, f"the sample {sample}", "r", f"o{i}") for i in range(3, 6)]
    table = spark.createDataFrame(rows, "doc_id long, text string, repository string, owner string")
    found = {r.doc_id: r.secrets for r in find_credentials(table).collect()}
    assert [(s.kind, s.start, s.end, s.owners, s.status) for s in found[0]] == [("opaque", 4, 24, 1, "live")]
    assert [(s.kind, s.owners, s.status) for s in found[1]] == [("assign", 4, "copied")]
    assert not any(found[i] for i in range(2, 6))
