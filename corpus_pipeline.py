"""Turn a documents table into encoded training text: language, exact and near copies, mixing, tokens.

Each stage takes (spark, docs, folder), with docs the documents that the stage
before it kept, and returns a DataFrame. All but the last return documents in
the same columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import bpe, exact_dedup, language, mixing, simhash
from tidemark.session import checkpointed, work_area
from tidemark.sources.tables import read_table

# Below this pooled probability no learned language fits a text.
LEAST_LANGUAGE_SCORE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a learned language; those without a letter, or that fit no language, go.

    Where no document has a ``lang`` to learn from, only those without a letter go.
    """
    network = language.learn_languages(docs)
    if network is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.language_of(F.col("text"), network)
    return docs.where((found["lang"] != language.UNKNOWN) & (found["score"] >= LEAST_LANGUAGE_SCORE))


def drop_repeated_rows(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One row, with the longest text, of those with the same doc_id and equal texts without white space."""
    digest = exact_dedup.sha256(exact_dedup.without_white_space(F.col("text")))
    keyed, key = docs.withColumn("_digest", digest), ["doc_id", "_digest"]
    repeated = checkpointed(keyed.groupBy(*key).count().where("count > 1").select(*key))
    if repeated.isEmpty():
        return docs
    longest = F.max(F.struct(F.char_length("text").alias("_size"), *docs.columns)).alias("_row")
    single = keyed.join(repeated, key, "left_semi").groupBy(*key).agg(longest).select("_row.*").select(*docs.columns)
    area = work_area(spark, "single-rows")
    keyed.join(repeated, key, "left_anti").select(*docs.columns).unionByName(single).write.parquet(area)
    return spark.read.parquet(area)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group with equal texts, also where rows are repeated."""
    docs = drop_repeated_rows(spark, docs)
    copies = exact_dedup.exact_duplicates(docs).where("not kept").select("doc_id", F.unhex("text_sha256").alias("_digest"))
    digest = exact_dedup.sha256(exact_dedup.without_white_space(F.col("text")))
    return docs.withColumn("_digest", digest).join(copies, ["doc_id", "_digest"], "left_anti").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with SimHash fingerprints within three bits."""
    groups = simhash.near_duplicates(docs, shingle_words=3, radius=3)
    copies = groups.where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them, whole."""
    return mixing.mixed_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's token ids: doc_id, source, n_tokens, ids."""
    tokens = bpe.tokens_of(F.col("text"), bpe.read_definition(), decode=False)
    return docs.select("doc_id", "source", tokens["ids"].alias("ids")).select(
        "doc_id", "source", F.size("ids").cast("long").alias("n_tokens"), "ids"
    )


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mix", mix_sources),
    ("encode", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each stage's result is written and read again."""
    docs = read_table(spark, folder, "documents")
    area = work_area(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{area}/{number}")
        docs = spark.read.parquet(f"{area}/{number}")
    return docs
