"""Recurring templates are dropped, all else is kept."""

from pyspark.sql import functions as F

from fitloom.llm.lines import documents_without_boilerplate, drop_recurring_lines
from tests.conftest import data_dir


def test_templates(spark):
    # Made-up documents.
    own = [f"{a} words that only this one has {a}{b}" for a, b in zip("pqrstu", "uvwxyz")]
    notice = ["Posted on 2024-01-0%d by the site team" % k for k in range(6)]
    named = [f"This page was last written and kept by {n} for all our readers" for n in ("Ann", "Bob", "Cyd", "Dan", "Eve", "Fay")]
    rows = [(k, "\n".join([notice[k], own[k], named[k], "", "Yes."]), "x") for k in range(6)]
    rows += [(10, None, "x"), (11, "", "x"), (12, own[0] + "\n" + own[0], "x"), (13, "a b c d e " * 50_000, "x"), (13, "z", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lines string")
    got = {(r.doc_id, r.text): r.dropped_lines for r in drop_recurring_lines(docs).collect()}
    want = {(0, rows[0][1]): 0} | {(k, "\n".join([own[k], ""])): 3 for k in range(1, 6)}
    assert got == want | {(i, t): 0 for i, t, _ in rows[6:]}
    assert drop_recurring_lines(docs.limit(0)).columns == ["doc_id", "text", "lines", "dropped_lines"]
    assert drop_recurring_lines(docs.limit(0)).count() == 0


def test_short_lines(spark):
    # Made-up documents.
    texts = ["All rights reserved.\nPage 1\nHome", "Page 2\nAll rights  reserved.\nHome", "Page 3\n \nAll rights reserved."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in drop_recurring_lines(docs).collect()}
    assert got == {0: texts[0], 1: "Page 2\nHome", 2: "Page 3\n "}


def test_lines_of_numbers(spark):
    # Made-up documents: the rows of a table differ, its first row and a page mark recur.
    row = lambda k: f"2024-01-0{k} {k}7 {k * k}.5 x{k}\ntotal {k}1 {k}2 {k}3"
    texts = [f"0 10 20 30\n{row(k)}\nPage {k} of 12 pages" for k in range(1, 6)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in drop_recurring_lines(docs).collect()}
    assert got == {0: texts[0]} | {k: row(k + 1) for k in range(1, 5)}


def test_delivered_documents(spark):
    base = data_dir("sf0.01")
    before = {r.doc_id: r.text.split("\n") for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    held = {}
    for doc_id, lines in sorted(before.items()):
        for line in set(lines):
            held.setdefault(line, []).append(doc_id)
    after = {r.doc_id: r for r in documents_without_boilerplate(spark, base).collect()}
    assert after.keys() == before.keys()
    for doc_id, lines in before.items():
        kept = after[doc_id].text.split("\n")
        assert len(lines) - after[doc_id].dropped_lines == (len(kept) if after[doc_id].text or "" in lines else 0)
        for line in set(lines):
            if line.split() and len(held[line]) >= 3 and held[line][0] != doc_id:
                assert line not in kept
            if not line.split():
                assert line in kept
