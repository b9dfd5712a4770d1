"""The secret scan on planted findings of kinds that its training doesn't use.

All credentials here are made up for the test.
"""

from __future__ import annotations

import hashlib
import os
import random
import string

import pytest
from pyspark.sql import functions as F

from ridewise.llm import secrets
from ridewise.sources.tables import table

SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def documents(spark):
    return table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "documents").cache()


@pytest.fixture(scope="module")
def trained(documents):
    language = secrets.usual_language(documents)
    planted = secrets.plant_findings(secrets.training_sample(documents, training_docs=500))
    return language, secrets.train_forest(secrets.describe(planted, language))


def scan(docs, trained) -> list:
    language, forest = trained
    return secrets.judge(secrets.describe(secrets.find_candidates(docs), language), forest).collect()


def test_values_of_any_form_are_found(spark, trained):
    rows = [(1, 'set password = "Hunter2024x" in the file'), (2, "pwd: tr0ub4dor&3!Long$Pass#word"),
            (3, 'then passphrase = "correct horse battery 9 staple", and go on'), (4, "PASSWORD:\n hunter2"),
            (5, '{"api-key":"ab12CD34ef"}'), (6, "token=" + "Zk3" * 30_000), (7, "secret := 'x9$'"), (7, "secret := 'x9$'")]
    got = scan(spark.createDataFrame([(*r, "a/b") for r in rows], SCHEMA).withColumn("words", F.lit("clash")), trained)
    assert sorted((r.doc_id, r.finding) for r in got if r.is_secret) == [
        (1, "Hunter2024x"), (2, "tr0ub4dor&3!Long$Pass#word"), (3, "correct horse battery 9 staple"), (4, "hunter2"),
        (5, "ab12CD34ef"), (6, "Zk3" * 30_000), (7, "x9$"), (7, "x9$")]
    assert {r.doc_id: r.word_no for r in got} == {1: 3, 2: 1, 3: 3, 4: 1, 5: 0, 6: 0, 7: 2}


def test_a_mere_mention_is_no_finding(spark, trained):
    rows = [(1, "the token bucket and the secret garden"), (2, None), (3, ""), (4, "password="), (5, "   "), (None, "key")]
    assert scan(spark.createDataFrame([(*r, None) for r in rows], SCHEMA), trained) == []


def test_precision_and_recall_on_kinds_not_trained_on(spark, documents, trained):
    rng = random.Random(11)
    letters, sign = string.ascii_letters + string.digits, "!$&%+~^"

    def some(characters: str, size: int) -> str:
        return "".join(rng.choice(characters) for _ in range(size))

    words = [w for r in documents.limit(200).collect() for w in (r.text or "").split() if w.isalpha() and w.isascii()]
    keys = [lambda: f"ghp_{some(letters, 36)}", lambda: f"db_passwd = '{some(letters, 6)}{some(sign, 2)}{some(letters, 3)}'",
            lambda: f"client_secret: {some(letters, 24)}", lambda: f"my pwd is {some(string.ascii_lowercase, 5)}{some(string.digits, 3)}",
            lambda: f"eyJ{some(letters, 30)}.{some(letters, 40)}.{some(letters, 20)}"]
    harmless = [lambda: f"md5 {hashlib.md5(some(letters, 9).encode()).hexdigest()}", lambda: "_".join(rng.sample(words, 5)),
                lambda: f"phone +{some(string.digits, 16)}", lambda: f"password: {rng.choice(words)}.",
                lambda: f"https://{rng.choice(words)}.com/{rng.choice(words)}/{rng.choice(words)}.html",
                lambda: f"2013-01-0{rng.randrange(1, 10)}T10:00:00.000"]
    rows = []
    for n in range(1200):
        secret = n % 2
        at = rng.randrange(len(words) - 20)
        text = " ".join([*words[at:at + 8], rng.choice(keys if secret else harmless)(), *words[at + 8:at + 16]])
        rows.append((2 * n + secret, text, "a"))
    found = {r.doc_id for r in scan(spark.createDataFrame(rows, SCHEMA), trained) if r.is_secret}
    caught = sum(i % 2 for i in found)
    print("precision", caught / len(found), "recall", caught / 600)
    assert caught / len(found) >= 0.9 and caught / 600 >= 0.9


def test_without_documents_there_is_no_forest(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert secrets.scan_secrets(none).isEmpty()
    one = spark.createDataFrame([(1, "password = x1", None)], SCHEMA)
    assert [(r.secret_probability, r.is_secret) for r in secrets.scan_secrets(one).collect()] == [(None, True)]
