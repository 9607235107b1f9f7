"""Secret places against a plain scan, and the linking of weak parts. All credentials are made up."""

import re
import string

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clvforge.llm import secrets as sc

KEY = "AKIA" + "ABCD1234" * 2
RANDOM = "aB3dE6gH9jK2mN5pQ8sT1v"


def plain_base(text):
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [("assign", *m.span()) for m in re.finditer(assign, text, re.ASCII | re.IGNORECASE) if len(m[2]) >= 6]
    spans += [("access", *m.span()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [("hex", *m.span()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(spans, key=lambda s: (s[1], sc.BASE_KINDS.index(s[0])))


@given(st.lists(st.sampled_from(["token", "Secret", "paſsword", "api_key", "=", ": ", '"', "'", " ", KEY, "AKIA", "0123456789abcdef" * 2, "user=", "bob", RANDOM, "http://a.b/", "é", "\n", "."]), max_size=25).map("".join))
@settings(max_examples=500, deadline=None)
def test_clear_kinds_equal_a_plain_scan(text):
    found = sc.find_secrets(text)
    assert [s for s in found if s[0] in sc.BASE_KINDS] == plain_base(text)
    assert found == sorted(found, key=lambda s: (s[1], sc.KINDS.index(s[0])))


def kinds(text):
    return [k for k, _, _ in sc.find_secrets(text)]


def test_weak_parts_need_each_other():
    far = " " * (sc.SCOPE + 1)
    assert kinds("login: bob.smith") == kinds(RANDOM) == kinds("see https://db.example.com/x") == []
    assert kinds(f"login: bob.smith {RANDOM}") == ["account", "random"]
    assert kinds(f"login: bob.smith{far}{RANDOM}") == []
    assert kinds(f"https://db.example.com/x login: bob.smith {RANDOM}") == ["endpoint", "account", "random"]
    assert kinds(f"https://db.example.com/x {RANDOM}") == []
    assert kinds(f"{KEY} and {RANDOM}") == ["access", "random"]


def test_parts_of_one_block_belong_together():
    small = "k3v9x2mq7t4zr8w1pn6yj5hb0gc2sd4f"
    assert kinds(f"{KEY} {small}") == ["access", "random"]
    settings_between = "".join(f"option_{i} = on\n" for i in range(40))
    assert kinds(f"login = bob.smith\n{settings_between}value = {RANDOM}\n") == ["account", "random"]
    assert kinds(f"login = bob.smith\n\n{settings_between}\nvalue = {RANDOM}\n") == []
    assert kinds(f"{KEY} internationalization-of-software-1") == ["access"]


def test_redaction_covers_overlapping_spans():
    assert sc.redact("a token=abcdef b", sc.find_secrets("a token=abcdef b")) == "a [redacted] b"
    value = "0123456789abcdef" * 2
    assert sc.redact(f"token = {value}.", sc.find_secrets(f"token = {value}.")) == "[redacted]"


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, string.ascii_lowercase * 50_000 + " " + KEY), (3, "token=abcdef"), (None, "token=abcdef " + "0a" * 12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("spans", F.lit(1)).withColumn("found", F.lit(None))
    found = [(r.doc_id, r.n_assign, r.n_access, r.n_hex, r.spans) for r in sc.report_secrets(docs).collect()]
    assert sorted(found, key=str) == sorted(
        [(1, 0, 0, 0, ""), (2, 0, 0, 0, ""), (3, 0, 1, 0, "access:1300001:1300021"), (3, 1, 0, 0, "assign:0:12"), (None, 1, 0, 1, "assign:0:12,hex:13:37")], key=str
    )
    assert sc.report_secrets(docs.where("doc_id = -1")).count() == 0
