"""Secrets in texts: candidates by their form, and a random forest, trained on labelled findings, that removes false ones.

All steps are DataFrame operations. Any table of texts will do: other columns
are left out unless asked for, repeated rows give repeated findings, and null
or empty texts have none.
"""

from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.samples import labelled_sample
from tidemark.session import checkpointed
from tidemark.sources.tables import read_table

# Words that stand beside true secrets, beside other random-looking strings, and beside placeholders.
CREDENTIAL_WORDS = r"token|secret|passw|pwd|api.?key|access.?key|private.?key|auth|bearer|credential"
IDENTIFIER_WORDS = r"commit|sha\d*|md5|hash|digest|checksum|integrity|uuid|revision|etag|\bid\b|\bref\b"
PLACEHOLDER_WORDS = r"example|sample|dummy|placeholder|changeme|your|xxx|fake|todo"

# Values that stand for none, and code or a variable in place of a value.
NO_VALUE = r"none|null|nil|true|false|string|str|password|secret|token|undefined"
CODE = r"^[\w.]+\(|^[a-z_]+(\.[a-z_]+)+$|^[$<%{]|\$\{"

# A name with a credential word, and the sign that gives it a value.
ASSIGNS = r"[:=][=>]?\s{0,3}"
ASSIGNMENT = rf"(?i:{CREDENTIAL_WORDS})[A-Za-z0-9_-]{{0,16}}[\"'`]?\s{{0,3}}{ASSIGNS}"

# What is assigned to such a name: all between quotes, or four or more characters up to a space, bracket or comma.
VALUE = (
    rf"(?<=[:=>\s\"'`])(?<={ASSIGNS}[\"'`]?)(?![\s\"'`:=>]|(?i:bearer|basic)\s)(?:(?<={ASSIGNMENT}[\"'`])[^\"'`\r\n]{{4,}}"
    rf"|(?<={ASSIGNMENT})[^\s\"'`,;()\[\]{{}}<>]{{3,}}[^\s\"'`,;()\[\]{{}}<>.:])"
)

# Elsewhere, at least 16 letters, digits and signs of keys, encoded bytes and generated passwords; base 64 may end in
# "=", but a "=" before a value is an assignment.
CANDIDATE = rf"{VALUE}|[A-Za-z0-9][A-Za-z0-9_+/.~-]{{14,}}[A-Za-z0-9](?:={{1,2}}(?![A-Za-z0-9=]))?"
MIXED = "[0-9].*[A-Za-z]|[A-Za-z].*[0-9]|[a-z][A-Z]"
BEFORE, AFTER = 48, 24  # characters before and after a candidate that are looked at

# Kinds of files, by their paths, whose findings tend to be false.
TEST_PATHS = r"test|fixture|example|mock|spec|docs?/"
LOCK_PATHS = r"lock|\.sum$|manifest|checksums"


@dataclass(frozen=True)
class Training:
    """How the forest is fitted: a bounded sample per label, and the words of the dictionary."""

    per_label: int = 3000
    trees: int = 60
    depth: int = 14
    dictionary_words: int = 4000
    seed: int = 5


@dataclass(frozen=True)
class SecretModel:
    """A fitted forest with the dictionary its features need; ``forest`` is None if the findings had one label only."""

    dictionary: list[str]
    forest: RandomForestClassificationModel | None
    prior: float


def common_words(docs: DataFrame, how: Training = Training()) -> list[str]:
    """The words of four or more letters that occur most often in all texts, at most ``how.dictionary_words``."""
    words = docs.select(F.explode(F.split(F.lower("text"), "[^a-z]+")).alias("word")).where("length(word) between 4 and 30")
    top = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(how.dictionary_words)
    return [r.word for r in top.collect()]


def candidates(rows: DataFrame, *keep: str) -> DataFrame:
    """Each string in ``text`` that has the form of a secret.

    Columns: those named in ``keep``, number (the candidate's place among the
    text's strings of that form, from 0), finding, and the text just before
    it, earlier candidates included, and after it, up to the next one. Plain words
    and numbers, without both letters and digits or a capital after a small letter,
    only count as the value of a credential.
    """
    parts = rows.select(
        *keep,
        F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("_found"),
        F.split("text", CANDIDATE, -1).alias("_between"),
    )
    rest = F.slice("_between", F.lit(2), F.greatest(F.size("_between") - 1, F.lit(0)))
    # Each candidate with the text since the one before it; as none is shorter than 4, few of them reach into BEFORE characters.
    ends = F.zip_with("_found", "_between", lambda found, left: F.right(F.concat(left, F.coalesce(found, F.lit(""))), F.lit(BEFORE)))
    few = BEFORE // 4
    earlier = lambda ends, i: F.array_join(F.slice(ends, F.greatest(F.lit(1), i - few + 1), F.least(i, F.lit(few))), "")
    # The outer array has one element, so that ends are computed once a text.
    left = F.transform(F.array(ends), lambda ends: F.transform("_between", lambda left, i: F.right(F.concat(earlier(ends, i), left), F.lit(BEFORE))))[0]
    each = parts.select(*keep, F.posexplode(F.arrays_zip("_found", left.alias("_left"), rest.alias("_right"))).alias("number", "_at"))
    return each.select(
        *keep, "number", F.col("_at._found").alias("finding"),
        F.col("_at._left").alias("before"), F.left(F.col("_at._right"), F.lit(AFTER)).alias("after"),
    ).where(F.col("finding").rlike(MIXED) | F.col("before").rlike(f"{ASSIGNMENT}[\"'`]?$"))


def features(path: Column, dictionary: list[str]) -> dict[str, Column]:
    """What the forest sees of a candidate: length, character transitions, dictionary coverage, path, neighbouring words."""
    found, size = F.col("finding"), F.length("finding")
    share = lambda pattern: F.regexp_count(found, F.lit(pattern)) / size
    has = lambda text, pattern: F.coalesce(text.rlike(f"(?i){pattern}"), F.lit(False)).cast("double")
    # Words within the candidate end where letters end or a capital follows a small letter.
    pieces = F.split(F.lower(F.regexp_replace(found, "([a-z])(?=[A-Z])", "$1 ")), "[^a-z]+")
    known = F.filter(pieces, lambda w: w.isin(dictionary)) if dictionary else F.array().cast("array<string>")
    return {
        "length": F.log(size.cast("double")),
        "digits": share("[0-9]"),
        "signs": share("[^A-Za-z0-9]"),
        "letter_digit": share("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        "small_capital": share("[a-z](?=[A-Z])"),
        "vowel_consonant": share("(?i)[aeiou](?=[b-df-hj-np-tv-z])"),
        "hexadecimal": has(found, "^[0-9a-f]+$"),
        "grouped": has(found, "^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$"),
        "dictionary": F.length(F.array_join(known, "")) / size,
        "same_again": share(r"(.)\1"),
        "spaces": share(r"\s"),
        "placeholder": has(found, PLACEHOLDER_WORDS),
        "no_value": has(found, f"^({NO_VALUE})$"),
        "code": has(found, CODE),
        "private": has(found, "private key"),
        "public": has(found, "public key|certificate"),
        "named": has(F.col("before"), f"{ASSIGNMENT}[\"'`]?$"),
        "in_address": has(F.col("before"), r"://[^\s/@]*:$"),
        "in_data": has(F.col("before"), "base64,$"),
        "assigned": has(F.col("before"), r"[:=]\s*[\"'`]?$"),
        "quoted": has(F.col("after"), r"^[\"'`]"),
        "called": has(F.col("after"), r"^[(\[@]"),
        "credential_near": has(F.col("before"), CREDENTIAL_WORDS),
        "identifier_near": has(F.col("before"), IDENTIFIER_WORDS),
        "placeholder_near": has(F.concat("before", "after"), PLACEHOLDER_WORDS),
        "test_path": has(path, TEST_PATHS),
        "lock_path": has(path, LOCK_PATHS),
    }


def _described(found: DataFrame, dictionary: list[str]) -> DataFrame:
    """``found`` with its features as one vector column."""
    columns = features(F.col("path"), dictionary)
    wide = found.select("*", *(c.alias(f"_{n}") for n, c in columns.items()))
    return VectorAssembler(inputCols=[f"_{n}" for n in columns], outputCol="_features").transform(wide).drop(*(f"_{n}" for n in columns))


def judged_findings(labelled: DataFrame) -> DataFrame:
    """Findings that somebody has judged, where they first occur in their text: finding, path, label, before and after."""
    judged = labelled.where("secret is not null and length(finding) > 0").select("text", "path", "finding", F.col("secret").cast("double").alias("label"))
    at, size = F.position("finding", "text"), F.length("finding")
    found = judged.withColumn("at", at).where("at > 0")
    before = F.substr("text", F.greatest(F.lit(1), F.col("at") - BEFORE), F.least(F.lit(BEFORE), F.col("at") - 1))
    return found.select("finding", "path", "label", before.alias("before"), F.substr("text", F.col("at") + size, F.lit(AFTER)).alias("after"))


def learn_secrets(labelled: DataFrame, dictionary: list[str], how: Training = Training()) -> SecretModel:
    """Fit the forest on findings that somebody has judged.

    ``labelled`` has columns text, path, finding (the judged string within the
    text) and secret (boolean; null rows are left out). About 1.1 *
    how.per_label rows of each label are used. If only one label occurs, or
    none, each candidate gets the share of true secrets as its score, each
    label counted once more.
    """
    rows = judged_findings(labelled).withColumn("key", F.sha2(F.concat_ws("\n", "finding", "before", "after", "path"), 256))
    sample = labelled_sample(rows, "label", "key", how.per_label)
    # The sample is bounded; one sorted partition makes reruns agree.
    sample = checkpointed(_described(sample, dictionary).select("key", "label", "_features").repartition(1).sortWithinPartitions("key", "label"))
    counts = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    prior = (counts.get(1.0, 0) + 1) / (sum(counts.values()) + 2)
    if len(counts) < 2:
        return SecretModel(dictionary, None, prior)
    forest = RandomForestClassifier(featuresCol="_features", numTrees=how.trees, maxDepth=how.depth, seed=how.seed)
    return SecretModel(dictionary, forest.fit(sample), prior)


def judge(found: DataFrame, model: SecretModel) -> DataFrame:
    """``found`` (finding, before, after, path and any others) with ``score``, the probability of a true secret."""
    if model.forest is None:
        return found.withColumn("score", F.lit(model.prior))
    judged = model.forest.transform(_described(found, model.dictionary))
    return judged.withColumn("score", vector_to_array("probability")[1]).select(*found.columns, "score")


def score_secrets(rows: DataFrame, model: SecretModel, *keep: str) -> DataFrame:
    """Every candidate in ``text``, with the probability that it is a true secret.

    ``rows`` has columns text, path (may be null) and those named in ``keep``.
    Columns: those of ``keep``, number, finding, score.
    """
    found = candidates(rows.select(*(F.col(k).alias(f"_key_{k}") for k in keep), "text", "path"), *(f"_key_{k}" for k in keep), "path")
    return judge(found, model).select(*(F.col(f"_key_{k}").alias(k) for k in keep), "number", "finding", "score")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every string in the documents that has the form of a secret: doc_id, number, finding, score, secret.

    The forest learns from all judged findings; a document's source stands for its path.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text", F.col("source").alias("path"))
    model = learn_secrets(read_table(spark, folder, "secret_findings"), common_words(docs))
    return score_secrets(docs, model, "doc_id").withColumn("secret", F.col("score") >= 0.5)
