import hashlib
import re

import pytest
import regex
from pyspark.sql import functions as F

from tests.llm.rows import ODD_TEXTS, documents
from tidemark.llm import secrets

# All credentials here are made up for the tests.
KEYS = [hashlib.sha256(str(i).encode()).hexdigest()[:40] for i in range(240)]


def judged(spark, only=None):
    """Findings made up for the tests: hexadecimal strings are secrets beside ``token``, not beside ``commit``."""
    rows = [(f'set {lead} "{k}" here', "app.py", k, lead == "token =") for i, k in enumerate(KEYS) for lead in [("token =", "commit")[i % 2]]]
    rows.append(("token unjudged", None, None, None))
    return spark.createDataFrame([r for r in rows if only is None or r[3] == only], "text string, path string, finding string, secret boolean")


def test_candidates_equal_those_of_a_plain_search(spark):
    texts = [*ODD_TEXTS, f"a {KEYS[0]} b {KEYS[0]}", f"{KEYS[1]}", f"x={KEYS[2]}== end", "getTokenFromHeaderField", "averyveryverylongword", "a" + "-" * 50_000]
    found = secrets.candidates(documents(spark, texts), "doc_id").collect()
    expected = []
    for i, text in enumerate(texts):
        for number, m in enumerate(regex.finditer(secrets.CANDIDATE, text or "")):
            if re.search(secrets.MIXED, m.group()):
                after = regex.search(secrets.CANDIDATE, text, pos=m.end())
                expected.append((i, number, m.group(), text[: m.start()][-48:], text[m.end() : after and after.start()][:24]))
    assert sorted(map(tuple, found)) == expected and len(expected) == 5


def test_names_and_short_values(spark):
    # Credentials made up for the test.
    cases = {
        f"GITHUB_ACCESS_TOKEN={KEYS[0]}": (KEYS[0], "GITHUB_ACCESS_TOKEN="),
        'password = "hu!nt@er$2"': ("hu!nt@er$2", 'password = "'),
        "DB_PASSWORD=Tr0ub4dor&3!Tr0ub4dor&3 x": ("Tr0ub4dor&3!Tr0ub4dor&3", "DB_PASSWORD="),
        '{"pwd": "swordfish"}': ("swordfish", '{"pwd": "'),
        f"Authorization: Bearer {KEYS[1]}": (KEYS[1], "Authorization: Bearer "),
    }
    found = secrets.candidates(documents(spark, list(cases)), "doc_id").orderBy("doc_id").collect()
    assert [(r.finding, r.before) for r in found] == list(cases.values())


def test_forest_tells_secrets_from_other_strings(spark):
    model = secrets.learn_secrets(judged(spark), ["header"])
    fresh = [hashlib.sha256(f"new {i}".encode()).hexdigest()[:40] for i in range(20)]
    docs = documents(spark, [f'go {lead} "{k}" on' for k in fresh for lead in ("token =", "commit")])
    # Repeated rows, and columns with the names of the operator's own.
    docs = docs.unionAll(docs).selectExpr("doc_id", "text", "source as path", "1 as number", "2 as label", "3 as finding")
    rows = secrets.score_secrets(docs, model, "doc_id").collect()
    assert len(rows) == 80 and all((r.score >= 0.5) == (r.doc_id % 2 == 0) for r in rows)
    named = secrets.score_secrets(docs.selectExpr("label", "text", "path"), model, "label").columns
    assert named == ["label", "number", "finding", "score"]


@pytest.mark.parametrize("only, prior", [(True, 121 / 122), (False, 1 / 122)])
def test_one_label_gives_its_share(spark, only, prior):
    model = secrets.learn_secrets(judged(spark, only), [])
    rows = secrets.score_secrets(documents(spark, [KEYS[0], None]).withColumnRenamed("source", "path"), model, "doc_id").collect()
    assert [r.score for r in rows] == [pytest.approx(prior)]


def test_empty_tables(spark):
    none = documents(spark, []).withColumnRenamed("source", "path")
    assert secrets.common_words(none) == []
    model = secrets.learn_secrets(judged(spark).limit(0), [])
    assert model.prior == 0.5 and secrets.score_secrets(none, model, "doc_id").count() == 0


def test_common_words_come_in_order_of_use(spark):
    docs = documents(spark, ["Tree tree house", "tree house boat oak", None])
    assert secrets.common_words(docs, secrets.Training(dictionary_words=2)) == ["tree", "house"]


def test_held_out_findings(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.1/secret_findings.parquet")
    words = secrets.common_words(spark.read.parquet(f"{data_root}/sf0.1/documents.parquet"))
    held_out = F.crc32("finding") % 3 == 0
    model = secrets.learn_secrets(rows.where(~held_out), words)
    judged = secrets.judge(secrets.judged_findings(rows.where(held_out)), model)
    right = judged.select(F.avg(((F.col("score") >= 0.5) == (F.col("label") == 1)).cast("int")).alias("right"), F.count("*").alias("n")).first()
    assert right.n > 800 and right.right > 0.95  # about 1.5 % of the judgements are wrong


def test_quoted_tokens_in_documents_are_secrets(spark, data_root):
    rows = secrets.document_secrets(spark, f"{data_root}/sf0.1").where("secret").collect()
    texts = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    tokens = texts.select(F.explode(F.regexp_extract_all("text", F.lit('(?i)token = "([0-9a-f]{40})"'))).alias("t")).collect()
    found, known = {r.finding for r in rows}, {r.t for r in tokens}
    assert len(known) > 100 and len(known - found) <= 2 and len(found - known) <= 2
