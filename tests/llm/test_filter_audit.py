"""The filter audit against a plain count of every order. All rows are made up for the test."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ridewise.llm import filter_audit
from ridewise.llm.spans import by_size, first_equals, span_hashes, text_bytes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
WORDS = " ".join(f"w{i}" for i in range(250))
ROWS = [
    (1, WORDS, "a"), (2, WORDS, "b"), (2, WORDS, "b"), (None, WORDS, "a"), (3, None, None), (4, "", "a"),
    (5, "one two two two", "a"), (6, WORDS + " #1", "a"), (7, WORDS.upper(), "b"), (8, "é ü ß 日本 ✨🚕 É", "b"),
    (9, "same " * 5000, "a"), (10, "x" * 40_000 + " " + "x" * 39_999 + "y " + "x" * 40_000, "a"),
    (11, " \t\n lead and trail \x0b\x0c\r", "a"), (12, "A|B", None), (13, "a\u0085b c", "a"),
]
LABELS = [(1, 1, 0), (2, 0, 1), (2, 1, None), (5, 1, 1), (99, 1, 1), (7, None, 1)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string, source string").withColumn("words", F.lit("clash"))


def plain_measures(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    return (len(words), len(set(words)), len(re.findall("[A-Z]", text)), len(text), len(re.findall(r"[#$%&*|]", text)))


def test_measures_equal_a_plain_count(docs):
    got = Counter((r.doc_id, r.part, *[r[m] for m in filter_audit.MEASURES])
                  for r in filter_audit.document_measures(docs).collect())
    assert got == Counter((i, part or "", *plain_measures(text)) for i, text, part in ROWS)


def test_texts_of_a_sliced_column():
    texts = pa.array(["skipped", "one", None, "", "two three"])[1:]
    data, offsets = text_bytes(texts)
    assert bytes(data[:offsets[-1]]) == b"onetwo three" and offsets.tolist() == [0, 3, 3, 3, 12]
    batch = pa.RecordBatch.from_arrays([texts], ["text"])
    slices = list(by_size([batch, batch.slice(0, 0)], 0, 4))
    assert [x for s in slices for x in s.column(0).to_pylist()] == texts.to_pylist() and len(slices) == 2


def test_equal_hashes_do_not_merge_spans():
    data = np.frombuffer(b"aa ab aa ac aa ab" + bytes(8), "u1")
    starts = np.arange(0, 18, 3)
    for hashes in [None, np.zeros(6, "u8")]:
        group = np.array([0, 0, 0, 0, 1, 0])
        first = first_equals(data, starts, starts + 2, group, hashes)
        assert first[0] == first[2] and first[1] == first[5] and len({*first[[0, 1, 3, 4]]}) == 4
    assert len({*span_hashes(data, starts, starts + 2)}) == 3


def test_orders_equal_a_plain_simulation(spark, docs):
    first: dict = {}
    for i, text, _ in ROWS:
        first[text or ""] = min(first.get(text or "", 1e9), 1e9 if i is None else i)
    good, toxic = {i for i, q, _ in LABELS if q == 1}, {i for i, _, t in LABELS if t == 1}
    judged = []
    for i, text, part in ROWS:
        words, distinct, capitals, points, symbols = plain_measures(text)
        copy = first[text or ""] < (1e9 if i is None else i)
        fails = {"A": words < 200, "B": 100 * distinct < 50 * words, "C": 100 * capitals > 2 * points,
                 "D": symbols > 0, "E": copy}
        judged.append((part or "", {f for f in fails if fails[f]}, i in good, i in toxic))
    want, total = {}, Counter()
    for order in map("".join, permutations("ABCDE")):
        for step, name in enumerate(order):
            for part in {j[0] for j in judged}:
                rows = [j for j in judged if j[0] == part]
                left = [j for j in rows if not j[1] & set(order[:step])]
                out = [j for j in left if name in j[1]]
                total[part, name] += len(out)
                want[part, order, step + 1] = [
                    len(left) - len(out), len(out), sum(name in j[1] for j in rows) - len(out),
                    sum(j[1] == {name} for j in rows), sum(j[2] for j in out), sum(j[3] for j in out)]
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    found = filter_audit.failed_filters(filter_audit.document_measures(docs))
    got = {tuple(r)[:3]: list(r)[3:] for r in
           filter_audit.audit_orders(filter_audit.with_labels(found, labels)).collect()}
    assert got == {k: v + [total[k[0], k[1][k[2] - 1]]] for k, v in want.items()}


def test_no_documents(spark, docs):
    found = filter_audit.failed_filters(filter_audit.document_measures(docs.limit(0)))
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    assert filter_audit.audit_orders(filter_audit.with_labels(found, labels)).count() == 0
