"""Ready-made jobs over the tables documents, pages, labels, embeddings and conversations of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm import cotraining, embedding_dedup, main_text, metric_tree, packing, quality_rules, secret_scan, segment_sampling, simhash, toxicity, warc, whitening
from wayfarer.llm.common import materialize, read
from wayfarer.llm.vectors import fixed_point
from wayfarer.session import scratch_path

HELD_OUT = "pmod(crc32(coalesce(cast(doc_id as string), '')), 4) = 2"


def tokenizer(name: str) -> str:
    """A tokenizer file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_model(docs: DataFrame, folder: str) -> toxicity.ToxicityModel:
    """A model of the folder's labels, a quarter of which stays unseen for measuring it."""
    return toxicity.fit(docs, read(docs.sparkSession, folder, "labels").where(f"not {HELD_OUT}"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, and whether its label was held out from learning."""
    docs = read(spark, folder, "documents")
    scored = docs.select("doc_id", F.expr(HELD_OUT).alias("held_out"), toxicity.toxicity(docs, toxicity_model(docs, folder)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of every document, its distances to the closest language, and whether it is kept."""
    docs = read(spark, folder, "documents")
    judged = docs.select("doc_id", quality_rules.quality(docs, quality_rules.language_references(docs)).alias("quality"))
    return judged.select("doc_id", "quality.*")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and the smallest id of its near-duplicate group."""
    found = simhash.near_duplicates(read(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Numbers of secrets of each kind in every document, and where they stand."""
    found = secret_scan.find_secrets(read(spark, folder, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda one: one["kind"] == kind)).cast("long").alias(f"n_{kind}")
    places = lambda spans: F.array_join(F.transform(spans, lambda one: F.concat_ws(":", one["kind"], one["start"], one["end"])), ",")
    known = F.filter("secrets", lambda one: one["kind"] != "random")
    return found.select("doc_id", *[count(kind) for kind in secret_scan.KINDS], F.sha2(places(known), 256).alias("base_sha256"),
                        places(F.col("secrets")).alias("spans"))


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in training sequences, with a checksum of its token ids."""
    packed = packing.pack_documents(read(spark, folder, "documents"), tokenizer("word_bpe_49k.json"))
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_text.main_text(read(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every page to web archives and returns what the archives hold of it."""
    archives = scratch_path(spark, "archives")
    warc.write_archives(read(spark, folder, "pages"), archives)
    return warc.read_archives(spark, archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def vector_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every vector."""
    return embedding_dedup.near_duplicate_vectors(read(spark, folder, "embeddings"))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is of good quality, from its text and its metadata."""
    docs = read(spark, folder, "documents")
    model = cotraining.fit(docs, read(spark, folder, "labels").where(f"not {HELD_OUT}"))
    return docs.select("doc_id", F.expr(HELD_OUT).alias("held_out"), cotraining.quality_score(docs, model).alias("score"))


def conversation_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Four different tokenizations of every turn of every conversation, for training that is robust to how words are cut."""
    turns = read(spark, folder, "conversations")
    samples = segment_sampling.sampled_segmentations(turns["text"], tokenizer("piece_bpe_32k.model"), [turns["conv_id"], turns["turn"]])
    return turns.select("conv_id", "turn", samples.alias("samples"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector along the 32 directions of most variance, in standard deviations, with figures of the fit.

    `deviation` is null where a long can't hold it."""
    vectors = materialize(fixed_point(read(spark, folder, "embeddings"), 64, 1_000_000), "whole-vectors")
    model = whitening.fit(vectors)
    rows = materialize(whitening.whiten(vectors, model), "whitened")
    shares = F.array(*[F.lit(share) for share in (model.variances.clip(0) / (model.total_variance or 1.0)).tolist()])
    placed = rows.select("vec_id", F.col("deviation").try_cast("long").alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
    return placed.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                         F.get(shares, F.col("at")).alias("explained"), F.lit(whitening.identity_error(rows, model)).alias("identity_error"))


def vector_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth vector, the five others of highest inner product, all in steps of 1/256."""
    vectors = materialize(fixed_point(read(spark, folder, "embeddings"), 256, limit=metric_tree.LIMIT), "whole-vectors")
    return metric_tree.top_products(metric_tree.build(vectors, 6), vectors.where("vec_id % 50 = 0"), 5)
