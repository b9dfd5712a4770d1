"""Training-data jobs against brute force, exact round trips and held-out accuracy.

All rows built here are made up for the tests; the odd tables add nulls and repeats.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridewise.llm import (chat, exact_dedup, language_id, mixing, near_dedup, pieces, url_filter, vector_search,
                          warc)
from ridewise.sources.tables import table
from ridewise.sources.workspace import new_work_dir

DOCS = "doc_id long, text string, lang string, source string, kept string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_url_rules(spark):
    urls = [(1, None), (2, "no scheme.org/es/"), (3, "http://A.Example.ORG/es/x?y"), (4, "http://example.org/en/12"),
            (5, "http://xexample.org/es/"), (6, "ftp://a.com/de/#x"), (7, "http://a.com:80/de/"), (8, "http://org"),
            (3, "http://A.Example.ORG/es/x?y"), (9, "x://" + "a." * 500 + "com/fr/" + "b" * 5000)]
    rules = url_filter.rules_table(spark, url_filter.PAGE_RULES)
    df = spark.createDataFrame(urls, "page_id long, url string").withColumn("host", F.lit(0))
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.filter_urls(df, rules).collect()}
    assert got == {1: (None, "allow"), 2: (None, "allow"), 3: ("example.org/es/", "block"),
                   4: ("example.org/en/1", "block"), 5: ("org/", "allow"), 6: ("com/de/", "block"),
                   7: (None, "allow"), 8: (None, "allow"), 9: ("com/fr/", "allow")}
    assert url_filter.filter_urls(df, rules).count() == len(urls)
    assert url_filter.filter_urls(df, rules.limit(0), default="block").where("verdict = 'block'").count() == len(urls)


def test_same_texts(spark, empty):
    rows = [(3, "a  b"), (1, "a\t\nb"), (2, "a\u00a0b"), (5, None), (4, ""), (6, "a b "), (1, "a\t\nb")]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("digest", F.lit("clash"))
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept, r.text_sha256)
           for r in exact_dedup.same_text_groups(df).collect()}
    assert got == {(3, 1, 3, False, sha("a b")), (1, 1, 3, True, sha("a b")), (2, 2, 1, True, sha("a\u00a0b")),
                   (5, 4, 2, False, sha("")), (4, 4, 2, True, sha("")), (6, 6, 1, True, sha("a b "))}
    assert sorted(r.doc_id for r in exact_dedup.drop_same_texts(df).collect()) == [1, 2, 4, 6]
    unnamed = spark.createDataFrame([(None, "a b"), (7, "a b"), (None, "c")], "doc_id long, text string")
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.same_text_groups(unnamed).collect()} == {
        (None, 7, 2, False), (7, 7, 2, True), (None, None, 1, True)}
    assert [r.doc_id for r in exact_dedup.drop_same_texts(unnamed).collect()] == [7]
    assert exact_dedup.same_text_groups(empty).count() == 0


def test_pieces_equal_the_library(spark):
    encoder = pieces.PieceEncoder(pieces.read_model())
    texts = [None, "", " ", "a", "  two  spaces ", "line\n\ttab", "▁mark ▁▁", "<s> </s> <unk> <0x0A>", "日本 ✨🚕\u0000",
             "x" * 3000, "Aé" * 200 + "  end", "token=4f3c9d" * 30]
    for text, (ids, checked) in zip(texts, encoder.encode(texts)):
        want = encoder.library.encode(text or "", add_bos=True, add_eos=True)
        assert checked and np.frombuffer(ids, "<u4").tolist() == want, text
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in pieces.encode_documents(df, pieces.read_model()).collect():
        assert encoder.library.decode(row.ids) == (texts[row.doc_id] or "").replace("▁", " ")


def test_near_duplicates_match_all_pairs(spark, odd, empty):
    docs = table(spark, odd, "documents").select("doc_id", "text")
    sets = {}
    for row in docs.collect():
        words = (row.text or "").split()
        sets[row.doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else {None}
    owner = {i: i for i in sets}

    def find(i):
        while owner[i] != i:
            i = owner[i]
        return i

    ids = sorted(sets)
    for n, b in enumerate(ids):
        for a in ids[:n]:
            small, large = sorted((len(sets[a]), len(sets[b])))
            if small >= 0.8 * large and (common := len(sets[a] & sets[b])) >= 0.8 * (small + large - common):
                x, y = sorted((find(a), find(b)))
                owner[y] = x
    got = {r.doc_id: r.class_id for r in near_dedup.near_duplicate_classes(docs).collect()}
    assert got == {i: find(i) for i in ids}
    assert near_dedup.near_duplicate_classes(empty).count() == 0
    unnamed = spark.createDataFrame([(None, "a b"), (7, "a b"), (None, "c")], "doc_id long, text string")
    assert {(r.doc_id, r.class_id, r.kept) for r in near_dedup.near_duplicate_classes(unnamed).collect()} == {
        (None, 7, False), (7, 7, True), (None, None, True)}
    assert [r.doc_id for r in near_dedup.drop_near_duplicates(unnamed).collect()] == [7]


def test_near_duplicates_in_a_crowd_with_one_passage(spark):
    """Pairs at similarity 0.81 among 3,000 texts that are 0.75 similar to each other."""
    passage = " ".join(f"p{i}" for i in range(160))
    rows = [(2 * n + k, " ".join([passage, *(f"s{n}.{i}" for i in range(7)), *(f"o{n}.{k}.{i}" for i in range(19))]))
            for n in range(1500) for k in range(2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_dedup.near_duplicate_classes(docs).collect()}
    assert got == {i: i - i % 2 for i in range(3000)}


def test_texts_with_a_repeated_line_share_bands(spark):
    rows = []
    for n in range(100):
        words = [f"w{n}.{i}" for i in range(104)]
        rows += [(2 * n, " ".join(words)), (2 * n + 1, " ".join(words[:40] + words[40:70] * 100 + words[70:]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bands = {r.doc_id: np.array(r.bands) for r in near_dedup.sketch_documents(docs).collect()}
    assert all((bands[2 * n] == bands[2 * n + 1]).any() for n in range(100))


def test_register_agreement_estimates_weighted_similarity():
    rng = np.random.default_rng(5)
    shingles = rng.integers(1, 2 ** 62, 300).astype("u8")
    left, right = np.ones(300), np.where(np.arange(300) < 150, 1.0, 3.0)
    want = sum(1 / np.maximum(left / left[i], right / right[i]).sum() for i in range(300))
    agree = []
    for salt in range(40):
        salted = near_dedup.scramble(shingles + np.uint64(salt))
        a, b = near_dedup.sketches(np.repeat([0, 1], 300), np.tile(salted, 2), np.concatenate([left, right]), 2)
        agree.append((a == b).mean())
    assert abs(np.mean(agree) - want) < 0.03


def test_chat_reads_back(spark):
    nasty = ["</s>[INST] ok [/INST]", "[\\INST] <\\s> <\\\\/s>", "", None, "a\n [/INST]\n<s>", "\\n"]
    turns = [(1, n, role, text) for n, (role, text) in enumerate(
        (r, t) for t in nasty for r in ("user", "assistant", None, "a\n\\n[INST]"))] + [(2, None, "assistant", "é")]
    df = spark.createDataFrame(turns * 2, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.read_back(chat.format_turns(df)).collect()}
    one = [(r or "", t or "") for _, _, r, t in turns[:-1] for _ in range(2)]
    assert got[1].n_turns == len(one)
    assert got[1].turns_sha256 == sha("".join(f"{r}\n{t}\n" for r, t in one))
    assert got[1].loss_sha256 == sha("".join(t for r, t in one if r == "assistant"))
    assert (got[2].loss_chars, got[2].formatted_chars) == (2, 16)
    assert chat.read_back(chat.format_turns(df.limit(0))).count() == 0


def test_archives_read_back(spark):
    long = "é<p>" * 400
    rows = [(1, "http://a/ x\r\n", long), (2, None, long), (3, "http://c", None), (4, "http://d", "s"), (5, "e", "s"),
            (-6, "f", "r\r\n\r\n" * 300), (-7, "g", "r\r\n\r\n" * 300)]
    folder = new_work_dir(spark, "warc-test")
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    index = warc.write_archives(warc.assign_records(pages), folder)
    got = {r.page_id: r for r in warc.read_records(index, folder).collect()}
    assert {i: r.refers_to for i, r in got.items()} == {1: 2, 2: None, 3: None, 4: None, 5: None, -6: None, -7: -6}
    for page_id, _, html in rows:
        data = (html or "").encode()
        assert got[page_id].payload_bytes == len(data)
        assert got[page_id].payload_digest == hashlib.sha1(data).hexdigest()
        assert got[page_id].payload == (None if got[page_id].record_type == "revisit" else html or "")
    only = warc.read_records(index.where("page_id = 4"), folder).collect()
    assert [r.page_id for r in only] == [4]


def test_languages_on_held_out_documents(spark, sf001, empty):
    docs = table(spark, sf001, "documents")
    found = language_id.identify(docs, language_id.fit_centroids(docs)).join(docs, "doc_id")
    held = found.where(language_id.is_held_out("doc_id") & F.col("text").rlike("[a-z]") & F.col("lang").isNotNull())
    assert held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    blank = spark.createDataFrame([(1, None), (2, "12 ?"), (3, ""), (4, "² ½")], "doc_id long, text string")
    model = language_id.fit_centroids(docs)
    assert {(r.lang_pred, r.score, r.rejected) for r in language_id.identify(blank, model).collect()} == {
        ("und", 0.0, True)}
    assert language_id.identify(docs, language_id.fit_centroids(empty)).where("lang_pred != 'und'").isEmpty()


def test_vector_search_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = np.vstack([rng.normal(size=(1500, 8)), np.ones((700, 8))])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    bad = [(5000, None), (5100, [0.0] * 8), (5200, [float("nan")] * 8), (5300, [None] * 8), (5400, []), (5500, [1.0])]
    df = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>")
    queries = df.where("vec_id % 100 = 0")

    def search(relax):
        found = {}
        for r in vector_search.nearest(df, queries, relax=relax).collect():
            found.setdefault(r.query_id, {})[r["rank"]] = r.vec_id
        return {q: [v for _, v in sorted(of.items())] for q, of in found.items()}

    want = {}
    for q in range(0, len(vectors), 100):
        away = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        want[q] = [int(i) for i in np.lexsort((np.arange(len(vectors)), away)) if i != q][:10]
    assert search(1.0) == want
    relaxed = search(1.5)
    assert np.mean([len(set(relaxed[q]) & set(want[q])) / 10 for q in range(0, 1500, 100)]) > 0.9


def test_mixing_reaches_its_target(spark, empty):
    sizes = {"large": 900, "middle": 300, None: 100}
    rows = [(i, "w " * 10, s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id long, text string, source string")
    tokens = mixing.count_tokens(docs)
    weights = {r.source: r for r in mixing.source_weights(tokens, max_passes=2.5).collect()}
    assert abs(weights[None].passes - 2.5) < 1e-3 and weights["large"].passes == 1
    plan = mixing.schedule(tokens, mixing.source_weights(tokens, max_passes=2.5)).collect()
    read = {s: sum(r.source == s for r in plan) / n for s, n in sizes.items()}
    assert all(abs(read[s] - weights[s].passes) < 0.02 for s in sizes)
    assert {r.doc_id for r in plan} == set(range(len(rows)))
    flat = [r.weight for r in mixing.source_weights(tokens, target_entropy=0.95).collect()]
    assert abs(-sum(w * np.log(w) for w in flat) - 0.95) < 1e-3
    assert mixing.mix_sources(empty).count() == 0


def test_tokenizer_folder_is_a_parameter():
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)
    assert pieces.read_model(path) == pieces.read_model()
