"""A training corpus from raw documents, in stages.

Each stage reads the documents that the stage before it kept and writes its own.  The
stages up to the last keep the columns of the documents table:

1. documents that break a quality rule go;
2. passages of three or more lines that occur earlier in the corpus are removed, and
   documents with nothing left go;
3. one document of each group of near-duplicates stays;
4. sources are mixed, so that large ones weigh less;
5. texts become token ids, and the text read back from them is kept beside.

``run`` applies them one after the other.  Every stage's output is written as a table
under the session's checkpoint folder, so a lost executor costs one stage's tasks at most.

``report`` applies them as well and tells what each stage kept of every source.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstash.llm import bpe, lines, mixing, quality, simhash, token_counts
from adstash.llm.columns import unused_name
from adstash.sources.workspace import Scratch

VOCABULARY = "byte_bpe_50k.json"
COUNTING_VOCABULARY = "word_bpe_49k.json"


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that meet every quality rule."""
    return quality.apply_rules(docs).where("kept").select(docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages seen earlier; those that consisted of nothing else go."""
    rest = lines.drop_repeated_lines(docs).where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    return rest.withColumn(
        "n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    ).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents whose fingerprints are linked, one row with the smallest id; null ids come last."""
    row = unused_name(docs, "row")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.monotonically_increasing_id().alias("number"))
    # Written once, so that the grouping and the join see the same numbers.
    numbered = Scratch(spark).table(docs.withColumn(row, place), "numbered-documents")
    groups = simhash.simhash_groups(numbered, id_col=row, shingle=3, max_bits=3)
    first = groups.where(F.col(row) == F.col("component_id")).select(F.col(row)["number"].alias("first_number"))
    return numbered.join(first, numbered[row]["number"] == F.col("first_number"), "left_semi").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in random order, repeated or left out by the weights of their sources."""
    return mixing.mix_sources(docs).select(docs.columns)


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packed token ids of each document, with their number and the text that they stand for."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    encoded = bpe.encode_and_decode(docs, vocabulary, decoded="text")
    return encoded.withColumn("n_tokens", (F.octet_length("tokens") / 4).cast("long"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", remove_repeated_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("source mixing", mix),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of the folder ``sf_dir``."""
    scratch = Scratch(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = scratch.table(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs


def report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents and tokens of each source in the documents table and after every stage.

    One row per source and stage, zeros where nothing is left; documents without a source have
    rows of their own.  Tokens are counted by one vocabulary throughout.  The counts travel with the
    documents, so only texts that a stage changed are counted again.
    """
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], COUNTING_VOCABULARY)
    scratch = Scratch(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    counted, size, shorter = (unused_name(docs, name) for name in ("counted", "size", "shorter"))

    def kept(place: int) -> DataFrame:
        return docs.groupBy("source").agg(F.count(F.lit(1)).alias("n_documents"), F.sum(counted).alias("n_tokens")) \
            .select(F.lit(place).alias("place"), "source", "n_documents", "n_tokens")

    def recount(docs: DataFrame) -> DataFrame:
        """Count the texts that got shorter; the stage only takes lines away, so others are as they were."""
        same = F.octet_length("text").eqNullSafe(F.col(size))
        changed = docs.withColumn(shorter, F.when(~same, F.col("text")))
        again = token_counts.count_tokens(changed, vocabulary, text=shorter, n_tokens=shorter)
        return again.withColumn(counted, F.when(same, F.col(counted)).otherwise(F.col(shorter))).drop(size, shorter)

    docs = scratch.table(token_counts.count_tokens(docs, vocabulary, n_tokens=counted), "documents")
    counts = [kept(0)]
    for place, (name, stage) in enumerate(STAGES, start=1):
        if stage is remove_repeated_lines:
            docs = recount(stage(spark, docs.withColumn(size, F.octet_length("text")), sf_dir))
        else:
            docs = stage(spark, docs, sf_dir)
        docs = scratch.table(docs, name.replace(" ", "-"))
        counts.append(kept(place))
    stages = F.array(*map(F.lit, ["documents", *(name for name, _ in STAGES)]))
    every = counts[0].select("source", F.posexplode(stages).alias("at", "stage"))
    found = reduce(DataFrame.unionByName, counts).withColumnRenamed("source", "of")
    same = every["source"].eqNullSafe(found["of"]) & (every["at"] == found["place"])
    zero = F.lit(0).cast("long")
    return every.join(found, same, "left").select(
        "source", F.col("at").alias("step"), "stage",
        F.coalesce("n_documents", zero).alias("n_documents"), F.coalesce("n_tokens", zero).alias("n_tokens"))
