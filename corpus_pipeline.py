"""Cleans a corpus of documents and mixes it into training blocks.

Each stage reads what the one before kept. Every stage but the last returns the columns of
``documents``; the last returns the mixed blocks.

    import corpus_pipeline
    blocks = corpus_pipeline.run(spark, "/data/corpus")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.llm import decontaminate, language_id, line_dedup, mixing, simhash_dedup
from portolan.llm.tables import read, stored


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents in a language that the labelled ones teach; rejects texts without
    letters and those in none of these languages."""
    return language_id.keep_known_languages(docs, language_id.train(docs))


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts the lines that over 6% of a source's pages share; all documents stay, and
    ``n_chars`` follows the text."""
    cut = line_dedup.drop_boilerplate(docs, host="source")
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate group: fingerprints of
    three-word shingles, linked at two or fewer differing bits."""
    return simhash_dedup.drop_near_duplicates(docs, words=3, max_bits=2)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item, edited copies included."""
    return decontaminate.drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mixed_blocks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mixes the sources into blocks: ``shard``, ``slot``, ``source``, ``text`` and the parts of
    documents in it."""
    texts = docs.select("doc_id", "source", "text")
    sizes = mixing.word_sizes(texts)
    sources = mixing.source_targets(sizes)
    mix = mixing.mix_sources(texts, sizes, sources)
    return mix.join(F.broadcast(mixing.source_numbers(spark, sources)), "number").select(
        "shard", "slot", F.col("name").alias("source"), "text",
        F.transform("parts", lambda p: F.struct(p["doc_id"], p["first_word"], p["words"]))
        .alias("parts"))


STAGES = [
    ("language ID", known_languages),
    ("line dedup", without_boilerplate),
    ("SimHash near-dedup", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("mixing sources", mixed_blocks),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``, each stored before the next one reads it."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), "corpus")
    return stored(STAGES[-1][1](spark, docs, sf_dir), "corpus")
