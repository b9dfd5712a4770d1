"""Secret scan: findings in text, with a random forest that removes false alarms.

There are two kinds of findings. One is any value assigned to a name that speaks of a
secret, such as `pwd: x`, whatever its length and characters; a quoted value
may hold blanks. The other is a run of at least `SHORTEST` characters that keys and
tokens are made of. Most findings are harmless: long words, checksums, ids, placeholders.

The forest judges each by its length and kinds of characters, how usual its
letter pairs are, how much of it common words cover, the path it was found under,
and the words around it. Common words and letter pairs are counted over all documents.

Nobody has to label findings. `plant_findings` puts generated secrets and
harmless look-alikes between the words of real documents, so their labels are
known by construction. About `training_docs` documents lend their words; scoring covers all.

Null and empty texts have no findings. A repeated row repeats its findings. A
null path counts as empty. Without training rows there is no forest:
the probability is null and the finding counts as a secret, to be looked at.
At probability 0.5 exactly, it also counts. Empty tables give no rows. Other
columns are not read.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewise.llm.sampling import hashed_place
from ridewise.sources.tables import table
from ridewise.sources.workspace import checkpoint_root

SHORTEST = 16
CANDIDATE = r"[A-Za-z0-9+/_=.\-]{16,}"

# Words on either side that describe a finding, and words in which the closing quote of a value is looked for.
NEIGHBOURS, QUOTED_WORDS = 3, 40

TRAINING_DOCS = 2000

NAMES_A_SECRET = r"(?i)(secret|token|passw|passphrase|pwd|api.?key|access.?key|credential|bearer|private)"
TRIAL_PATH = r"(?i)(test|example|sample|demo|mock|fixture|doc)"

# A name, a sign or word that assigns, and a value in quotes or up to the next blank.
ASSIGNED = (r"(?i)^\S*?(?:secret|token|passw|passphrase|pwd|key|credential|bearer|private)[\w.\-]*[\"'`\])]*\s*"
            r"(?:=>|:=|[:=]+|\s(?:is|was)\s)\s*(?:\"([^\"]+)\"|'([^']+)'|`([^`]+)`|([^\s\"'`]\S*))")

FEATURES = ["length", "digits", "capitals", "signs", "kinds", "changes", "usual", "covered", "depth", "trial_path",
            "named", "assigned", "quoted", "plain_after"]

# Words of this many letters and more make up the dictionary.
WORD_LETTERS = 4


@dataclass
class Language:
    """What is usual in a corpus: its most common words, and the logarithm of each letter pair's share."""

    words: list[str]
    pairs: dict[str, float]


def usual_language(docs: DataFrame, text_column: str = "text", most_words: int = 1000) -> Language:
    """Count words by the documents that use them, and the letter pairs in those words.

    The dictionary takes the `most_words` most common ones, and there are 26 x 26 pairs of
    letters, so both stay small whatever the corpus.
    """
    words = F.array_distinct(F.split(F.lower(text_column), "[^a-z]+"))
    counts = (docs.select(F.explode(words).alias("word")).where(F.length("word").between(WORD_LETTERS, 24))
              .groupBy("word").agg(F.count(F.lit(1)).alias("docs")).where("docs > 1"))
    checkpoint_root(docs.sparkSession)
    counts = counts.checkpoint()
    common = [r[0] for r in counts.orderBy(F.desc("docs"), "word").limit(most_words).collect()]
    pair = F.explode(F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, 2)))
    pairs = counts.select(pair.alias("pair"), "docs").groupBy("pair").agg(F.sum("docs").alias("uses")).collect()
    total = sum(r["uses"] for r in pairs)
    return Language(sorted(common), {r["pair"]: math.log(r["uses"] / total) for r in sorted(pairs)})


def find_candidates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    path_column: str = "source", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per finding: doc_id, path, word_no, finding, whether it is assigned to a name that speaks of a
    secret, the word that holds it, and the words before and after it."""
    words = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(path_column), F.lit("")).alias("path"),
                        F.split(text_column, r"\s+").alias("words"), *keep)

    def around(start, size) -> Column:
        return F.array_join(F.slice("words", start, size), " ")

    numbered = F.transform("words", lambda word, i: F.struct(word.alias("word"), i.alias("at")))
    marked = F.filter(numbered, lambda w: (F.octet_length(w["word"]) >= SHORTEST) & w["word"].rlike(CANDIDATE)
                      | w["word"].rlike(NAMES_A_SECRET + "|(?i)key"))

    def assigned(w) -> Column:
        """The value that follows a name, with the numbers of its first and last word."""
        told = around(w["at"] + 1, F.lit(QUOTED_WORDS))
        value = F.coalesce(*[F.nullif(F.regexp_extract(told, ASSIGNED, n), F.lit("")) for n in (1, 2, 3, 4)])
        whole = F.regexp_extract(told, ASSIGNED, 0)
        last = w["at"] + F.regexp_count(whole, F.lit(r"\s+"))
        return F.struct(F.regexp_replace(value, r"[\"'`,;)\]}]+$", "").alias("finding"),
                        (last - F.regexp_count(value, F.lit(r"\s+"))).alias("first"), last.alias("last"), whole.alias("word"))

    named = F.filter(F.transform(F.filter("marked", lambda w: w["word"].rlike(NAMES_A_SECRET + "|(?i)key")), assigned),
                     lambda a: F.length(a["finding"]) > 0)
    runs = F.flatten(F.transform(
        F.filter("marked", lambda w: w["word"].rlike(CANDIDATE)
                 & ~F.exists("named", lambda a: w["at"].between(a["first"], a["last"]))),
        lambda w: F.transform(F.regexp_extract_all(w["word"], F.lit(CANDIDATE), F.lit(0)), lambda run: F.struct(
            run.alias("finding"), w["at"].alias("first"), w["at"].alias("last"), w["word"].alias("word")))))
    hits = F.concat(F.transform("named", lambda a: F.struct(F.lit(True).alias("assigned"), a.alias("at"))),
                    F.transform("runs", lambda a: F.struct(F.lit(False).alias("assigned"), a.alias("at"))))
    first, last = F.col("hit.at.first"), F.col("hit.at.last")
    return (words.withColumn("marked", marked).where(F.size("marked") > 0)
            .withColumn("named", named).withColumn("runs", runs).withColumn("hit", F.explode(hits))
            .select("doc_id", "path", first.alias("word_no"), F.col("hit.at.finding").alias("finding"),
                    F.col("hit.assigned").alias("is_assigned"), F.col("hit.at.word").alias("word"),
                    around(F.greatest(F.lit(1), first + 1 - NEIGHBOURS), F.least(F.lit(NEIGHBOURS), first)).alias("before"),
                    around(last + 2, F.lit(NEIGHBOURS)).alias("after"), *keep))


def _changes(text: str) -> Column:
    """How often the kind of character (small, capital, digit, other) changes."""
    kinds = ["a-z", "A-Z", "0-9", r"+/_=.\-"]
    return sum((F.regexp_count(text, F.lit(f"[{k}](?=[^{k}])")) for k in kinds), F.lit(0))


def describe(findings: DataFrame, language: Language) -> DataFrame:
    """Add the forest's features to the output of `find_candidates`."""
    size = F.length("finding")
    left = (F.length(F.regexp_replace(F.lower("finding"), "|".join(sorted(language.words, key=len, reverse=True)), ""))
            if language.words else size)
    # Overlapping pairs of letters; any other pair counts as the rarest.
    pairs = F.regexp_extract_all(F.lower("finding"), F.lit("(?=([a-z][a-z]))"), F.lit(1))
    rarest = min(language.pairs.values(), default=0.0) - 1
    known = F.create_map(*[F.lit(x) for pair in (language.pairs or {"": rarest}).items() for x in pair])
    usual = F.aggregate(pairs, rarest * (size - 1 - F.size(pairs)),
                        lambda total, pair: total + F.coalesce(F.try_element_at(known, pair), F.lit(rarest)))
    kinds = ["[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"]
    context = F.concat_ws(" ", "before", "word")
    values = {
        "length": F.log1p(size),
        "digits": F.regexp_count("finding", F.lit("[0-9]")) / size,
        "capitals": F.regexp_count("finding", F.lit("[A-Z]")) / size,
        "signs": F.regexp_count("finding", F.lit("[^A-Za-z0-9]")) / size,
        "kinds": sum((F.col("finding").rlike(k).cast("int") for k in kinds), F.lit(0)),
        "changes": _changes("finding") / size,
        "usual": usual / F.greatest(size - 1, F.lit(1)),
        "covered": 1 - left / size,
        "depth": F.regexp_count("path", F.lit("/")),
        "trial_path": F.col("path").rlike(TRIAL_PATH),
        "named": context.rlike(NAMES_A_SECRET),
        "assigned": F.col("is_assigned"),
        "quoted": F.col("word").rlike("[\"'`]"),
        "plain_after": F.col("after").rlike(r"^[a-z]+( |$)"),
    }
    return findings.withColumns({name: values[name].cast("double") for name in FEATURES})


def _generated() -> dict[str, tuple[int, Column]]:
    """Texts to plant, with their label: 1 for secrets, 0 for look-alikes. `{}` marks the value.

    Values follow from `seed`, 64 hexadecimal digits, and from two `words` of the document.
    """
    def cut(start: int, size: int) -> Column:
        return F.substring("seed", start, size)

    digits = F.translate(F.col("seed"), "abcdef", "314159")
    coded = F.regexp_replace(F.base64(F.unhex("seed")), "[+/=]", "x")
    one, two = F.get("words", 0), F.get("words", 1)
    sign = F.element_at(F.split(F.lit("! $ # & % @ * ?"), " "), (F.conv(cut(9, 1), 16, 10).cast("int") % 8 + 1))
    mixed = F.concat(F.substring(coded, 1, 5), sign, F.substring(coded, 6, 5))
    return {
        'token = "{}"': (1, cut(1, 40)),
        "api_key: {}": (1, F.substring(coded, 1, 32)),
        "export ACCESS_KEY={}": (1, F.upper(F.substring(coded, 1, 20))),
        "Authorization: Bearer {}": (1, coded),
        'password = "{}"': (1, F.concat(F.initcap(one), F.substring(digits, 1, 4))),
        "pwd: {}": (1, mixed),
        "passwd={}": (1, F.concat(F.lower(one), sign, F.substring(digits, 1, 3))),
        "the password is {}": (1, F.substring(coded, 1, 9)),
        "secret='{}'": (1, F.concat_ws("-", cut(1, 6), cut(7, 6), cut(13, 6))),
        'passphrase: "{}"': (1, F.concat_ws(" ", F.lower(one), F.lower(two), F.lower(one), F.substring(digits, 1, 1))),
        "credential='{}'": (1, F.concat(F.substring(coded, 1, 2), sign, F.substring(digits, 1, 1))),
        "login with {} now": (1, F.substring(coded, 1, 30)),
        "commit {}": (0, cut(1, 40)),
        "sha256 {} verified": (0, F.col("seed")),
        "id={}": (0, F.concat_ws("-", cut(1, 8), cut(9, 4), cut(13, 4), cut(17, 4), cut(21, 12))),
        "order number {}": (0, F.substring(digits, 1, 18)),
        "see {}": (0, F.concat(F.lit("www."), F.lower(one), F.lit(".org/"), F.lower(two), F.lit("/index.html"))),
        "{}": (0, F.concat_ws("-", one, two, one, two, one)),
        "so {} it": (0, F.concat(F.lower(one), F.lower(two), F.lower(one), F.lower(two), F.lower(one))),
        "password: {}": (0, F.lower(one)),
        'token = "{}"  ': (0, F.concat_ws(" ", one, two)),
        "the secret is {}": (0, F.lower(two)),
        "api_key={}": (0, F.concat(F.lit("YOUR_"), F.upper(one), F.lit("_KEY"))),
        "password={}": (0, F.repeat(F.substring(F.lit("*x.-"), F.conv(cut(3, 1), 16, 10).cast("int") % 4 + 1, F.lit(1)), 8)),
        "private: {}": (0, F.element_at(F.split(F.lit("true false none null yes no"), " "),
                                        F.conv(cut(5, 1), 16, 10).cast("int") % 6 + 1)),
        "mail {} today": (0, F.concat(F.lower(one), F.lit("."), F.lower(two), F.lit("@example.org"))),
        "write to {}": (0, F.concat(F.lower(one), F.substring(digits, 1, 2), F.lit("@mail"), F.substring(digits, 3, 1),
                                    F.lit("."), F.lower(two), F.lit(".com"))),
        "host {} answers": (0, F.concat(F.lower(one), F.substring(digits, 5, 2), F.lit("."), F.lower(two), F.lit(".net"))),
    }


def plant_findings(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   path_column: str = "source") -> DataFrame:
    """Findings with a known `label`: every generated text between words of every document that has some."""
    words = F.filter(F.split(text_column, r"\s+"), lambda w: w.rlike("^[A-Za-z]{4,12}$"))
    ids = F.coalesce(F.col(id_column).cast("string"), F.lit(""))
    texts = [F.struct(F.lit(text).alias("text"), F.lit(label).alias("label"), value.alias("value"))
             for text, (label, value) in _generated().items()]
    start = F.pmod(F.xxhash64("number", "seed"), F.greatest(F.size("every") - 8, F.lit(1))).cast("int") + 1
    planted = (docs.select(F.col(path_column).alias("source"), ids.alias("id"), words.alias("every"))
               .where(F.size("every") >= 10).withColumn("number", F.explode(F.sequence(F.lit(1), F.lit(len(texts)))))
               .withColumn("seed", F.sha2(F.concat_ws(" ", "id", "number"), 256))
               .withColumn("near", F.slice("every", start, 8)).withColumn("words", F.slice("near", 4, 2))
               .withColumn("planted", F.get(F.array(*texts), F.col("number") - 1))
               .select(F.lit(0).alias("doc_id"), "source", F.col("planted.label").cast("double").alias("label"),
                       F.col("planted.value").alias("value"),
                       F.concat_ws(" ", F.array_join(F.slice("near", 1, 4), " "),
                                   F.replace("planted.text", F.lit("{}"), "planted.value"),
                                   F.array_join(F.slice("near", 5, 4), " ")).alias("text")))
    return find_candidates(planted, keep=("label", "value")).where(F.contains("value", "finding"))


def training_sample(docs: DataFrame, id_column: str = "doc_id", training_docs: int = TRAINING_DOCS) -> DataFrame:
    """About `training_docs` documents, chosen by a hash of their id; all if there are no more."""
    return docs.where(hashed_place(id_column) < training_docs / max(1, docs.count()))


def train_forest(labelled: DataFrame, trees: int = 30, seed: int = 7) -> PipelineModel | None:
    """Fit the forest on described findings with a `label`; None unless both labels occur."""
    checkpoint_root(labelled.sparkSession)
    sample = labelled.select("label", *FEATURES).checkpoint()
    if sample.select("label").distinct().count() < 2:
        return None
    forest = RandomForestClassifier(numTrees=trees, maxDepth=8, seed=seed)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(sample)


def judge(findings: DataFrame, forest: PipelineModel | None) -> DataFrame:
    """Per finding: doc_id, word_no, finding, the forest's probability, and whether it is a secret."""
    if forest is None:
        scored = findings.withColumn("secret_probability", F.lit(None).cast("double"))
    else:
        scored = forest.transform(findings).withColumn("secret_probability", vector_to_array("probability")[1])
    return scored.select("doc_id", "word_no", "finding", "secret_probability",
                         F.coalesce(F.col("secret_probability") >= 0.5, F.lit(True)).alias("is_secret"))


def scan_secrets(docs: DataFrame, training_docs: int = TRAINING_DOCS) -> DataFrame:
    """Every finding in the documents, judged by a forest that has learnt from findings planted in some of them."""
    language = usual_language(docs)
    forest = train_forest(describe(plant_findings(training_sample(docs, training_docs=training_docs)), language))
    return judge(describe(find_candidates(docs), language), forest)


def secret_findings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_secrets(table(spark, tables_dir, "documents"))
