"""Phrase mining against a plain count of all phrases. All texts are made up for the test."""

from __future__ import annotations

import random
import re
import string
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ridewise.llm import collocations
from ridewise.sources.tables import table

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def plain_counts(rows: list[tuple], longest: int) -> dict[str, Counter]:
    counts: dict = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, longest + 1):
                for i in range(len(words) - size + 1):
                    counts["und" if lang is None else lang][tuple(words[i:i + size])] += 1
    return counts


def plain_collocations(rows: list[tuple], k: int, support: int, longest: int = 3) -> list[tuple]:
    out = []
    for lang, f in plain_counts(rows, longest).items():
        held = {p: a for p, a in f.items() if len(p) > 1 and a >= support}
        covered = {p[i:j] for p, a in held.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                   if j - i < len(p) and 100 * a >= 50 * f[p[i:j]]}
        ranked = []
        for p, a in held.items():
            score, cut = min((10 ** 6 * a * a // (f[p[:i]] * f[p[i:]]), i) for i in range(1, len(p)))
            if p not in covered:
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        n = sum(a for p, a in f.items() if len(p) == 1)
        out += [(lang, i + 1, p.decode(), -a, left, right, n, -score)
                for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:k])]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Texts from few words, with fixed phrases, odd blanks and signs, and one word that is everywhere."""
    rng = random.Random(5)
    words = ["the", "The", "a", "straße", "日本", "ÉTÉ", "new", "york", "city", "#1", "x" * 700, "x" * 699 + "y", " "]
    out = [(None, None, None), (None, "en", ""), (7, None, "new york  city \t" * 12), (7, None, "new york  city \t" * 12),
           (8, "en", "the " * 20_000), (9, "", "a a a a a a a a a a a a")]
    for i in range(300):
        text = "".join(rng.choice([*words, "new york city", "A  b\tc"]) + rng.choice([" ", "  ", "\t", ". ", "\n", ", "])
                       for _ in range(40))
        out.append((i, rng.choice(["en", "de", None, "und"]), text))
    return out


@pytest.mark.parametrize("options", [{}, {"support": 7, "longest": 4, "shards": 3}, {"support": 2, "shards": 1}])
def test_collocations_equal_a_plain_count(spark, rows, options):
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("block", F.lit("clash"))
    got = sorted(map(tuple, collocations.top_collocations(docs, 50, **options).collect()))
    assert got == plain_collocations([r[1:] for r in rows], 50, options.get("support", 10), options.get("longest", 3))


def test_collocations_of_the_odd_documents(spark, odd):
    docs = table(spark, odd, "documents")
    got = sorted(map(tuple, collocations.top_collocations(docs).collect()))
    assert got == plain_collocations([(r.lang, r.text) for r in docs.select("lang", "text").collect()], 2000, 10)


def test_large_counts_are_scored_exactly(spark):
    a, left, right = 3_037_000_500, 3_037_000_501, 9_000_000_000  # the products pass 64 bits
    rows = [("en", 0, "", 10 ** 12), ("en", 1, "x", left), ("en", 1, "y", right), ("en", 2, "x y", a)]
    phrases = spark.createDataFrame(rows, "lang string, words int, phrase string, count long")
    assert collocations.score_phrases(phrases).first().score == 10 ** 6 * a * a // (left * right)


def test_no_documents(spark):
    assert collocations.top_collocations(spark.createDataFrame([], "doc_id long, lang string, text string")).count() == 0
