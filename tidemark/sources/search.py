"""Search in the audit log: a small filter per file tells which files may hold all words of a search.

The filters are Bloom filters cut into blocks of 32,768 bits. A word's hash picks
a block of the file's filter and HASHES bits in it. A file whose filter lacks one
of a search's bits cannot hold that word and is not opened; files that are opened
are searched line by line, so a filter's false alarms cost time only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK_BITS = 32_768
WORDS_PER_BLOCK = 2_500  # about 13 bits a word
HASHES = 5

WORD_PATTERN = r"[^ \t\r\n,:\[\]]+"


def line_words(line: Column) -> Column:
    """The words of a log line: what lies between white space, commas, colons and square brackets."""
    return F.regexp_extract_all(line, F.lit(WORD_PATTERN), F.lit(0))


def _bits(word: Column) -> Column:
    return F.array(*[F.pmod(F.xxhash64(word, F.lit(i)), F.lit(BLOCK_BITS)) for i in range(HASHES)])


def _block(word: Column, blocks: Column) -> Column:
    return F.pmod(F.xxhash64(word, F.lit("block")), blocks)


def _is_set(bit: Column) -> Column:
    """Whether ``bits`` has this bit; bit 0 is the lowest of the first byte."""
    byte = F.conv(F.hex(F.substr(F.col("bits"), 1 + F.floor(bit / 8).cast("int"), F.lit(1))), 16, 10).cast("long")
    return F.floor(byte / F.pow(F.lit(2), bit % 8)) % 2 == 1


def index_log(spark: SparkSession, log: str, index: str) -> None:
    """Write the filters of all files of the log (Parquet with column ``line``) to ``index``: file, blocks, block, bits."""
    lines = spark.read.parquet(log).select(F.col("_metadata.file_path").alias("file"), F.explode(line_words(F.col("line"))).alias("word"))
    words = lines.distinct()
    sizes = words.groupBy("file").agg(F.ceil(F.count(F.lit(1)) / WORDS_PER_BLOCK).alias("blocks"))
    placed = words.join(sizes, "file").select("file", "blocks", _block(F.col("word"), F.col("blocks")).alias("block"), F.explode(_bits(F.col("word"))).alias("bit"))
    placed.groupBy("file", "blocks", "block").agg(F.bitmap_construct_agg("bit").alias("bits")).write.parquet(index)


def files_with(spark: SparkSession, index: str, words: list[str]) -> list[str]:
    """The log's files that may hold all ``words``."""
    filters, holding = spark.read.parquet(index), None
    for word in words:
        here = F.col("block") == _block(F.lit(word), F.col("blocks"))
        found = filters.where(here & F.forall(_bits(F.lit(word)), _is_set)).select("file")
        holding = found if holding is None else holding.join(found, "file", "left_semi")
    return [r.file for r in holding.distinct().collect()] if holding is not None else []


def search_log(spark: SparkSession, log: str, index: str, searches: list[str]) -> DataFrame:
    """Lines that hold all words of a search, for each of ``searches``: search, line."""
    found = []
    for search in searches:
        words = search.split()
        files = files_with(spark, index, words)
        if files:
            has = line_words(F.col("line"))
            lines = spark.read.parquet(*files).select(F.lit(search).alias("search"), "line")
            found.append(lines.where(F.size(F.array_except(F.array(*map(F.lit, words)), has)) == 0))
    return reduce(DataFrame.unionAll, found) if found else spark.createDataFrame([], "search string, line string")
