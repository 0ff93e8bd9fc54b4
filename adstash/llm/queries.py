"""The corpus operators over a folder of tables, with production parameters.

Each function takes ``(spark, tables_root)`` and works on its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adstash.llm import (
    bpe, lines, mixing, personal_data, quality, ranking, secrets, simhash, token_counts, toxicity, vectors, warc, whitening,
)
from adstash.sources.workspace import scratch_dir

LONG_DOCUMENT = 2048
TOXIC = 0.7


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of every document's tokens and of the text decoded from them."""
    vocabulary = _vocabulary("byte_bpe_50k.json")
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return bpe.encode_and_decode(docs, vocabulary).select(
        "doc_id",
        (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds emails, IP addresses, card and phone numbers, as written and disguised."""
    docs = personal_data.mark_personal_data(_table(spark, root, "documents").select("doc_id", "text"))
    found = F.col("personal_data")
    written = F.filter(found, lambda s: ~s["disguised"])
    return docs.select(
        "doc_id",
        *(_count(written, kind).alias(f"n_{kind}") for kind in personal_data.KINDS),
        F.sha2(_listed(written), 256).alias("base_sha256"),
        _listed(found).alias("spans"),
        F.size(F.filter(found, lambda s: s["disguised"])).cast("long").alias("n_disguised"),
    )


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The quality measures of every document and whether it is kept."""
    docs = quality.apply_rules(_table(spark, root, "documents").select("doc_id", "text"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return docs.select(
        "doc_id",
        *(f"quality.{name}" for name in names),
        (~quality.passes(F.col("quality"), quality.BASE_RULES)).alias("base_failed"),
        "kept",
        *(f"quality.{name}" for name in ("symbol_ratio", "stop_word_ratio", "dup_line_ratio")),
    )


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """The documents in random order, repeated so that large sources weigh less."""
    return mixing.mix_sources(_table(spark, root, "documents"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a training sequence."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, _vocabulary("word_bpe_49k.json")).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > LONG_DOCUMENT).alias("over_limit"),
    )


def secrets_found(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds passwords, keys and other random strings."""
    docs = secrets.mark_secrets(_table(spark, root, "documents").select("doc_id", "text"))
    found = F.col("secrets")
    formed = F.filter(found, lambda s: s["kind"] != "random")
    return docs.select(
        "doc_id",
        *(_count(found, kind).alias(f"n_{kind}") for kind in secrets.KINDS[:3]),
        F.sha2(_listed(formed), 256).alias("base_sha256"),
        _listed(found).alias("spans"),
        _count(found, "random").alias("n_random"),
    )


def linked_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings with the same label and a cosine of at least 0.93."""
    return vectors.link_vectors(_table(spark, root, "embeddings"), least_cosine=0.93)


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """The documents without passages that occur earlier in the corpus."""
    return lines.drop_repeated_lines(_table(spark, root, "documents"))


def simhash_components(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.simhash_groups(_table(spark, root, "documents"), shingle=3, max_bits=3)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page as stored in and read back from web archives."""
    archives = scratch_dir(spark, "archives")
    warc.write_archives(_table(spark, root, "pages"), archives)
    captures = warc.assemble_captures(warc.read_records(spark, archives))
    field = lambda name: F.col("metadata.fields")[name].cast("long")
    return captures.select(
        field("id").alias("page_id"),
        F.coalesce("response.payload_bytes", field("payloadlength")).alias("payload_bytes"),
        F.coalesce("response.payload_sha1", F.regexp_replace("response.payload_digest", "^sha1:", "")).alias("payload_digest"),
        F.col("response.type").alias("record_type"),
        field("storedid").alias("refers_to"),
    )


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The first four whitened components of every embedding."""
    return whitening.whiten(_table(spark, root, "embeddings"), components=4).withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that best match each benchmark item, to find where the corpus repeats the benchmark."""
    return ranking.rank_documents(_table(spark, root, "documents"), _table(spark, root, "benchmark"), most=10)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the labels of a third of them."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    scored = toxicity.score_toxicity(docs, _table(spark, root, "labels").where(~held_out))
    return scored.select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= TOXIC).cast("int").alias("predicted")
    )
