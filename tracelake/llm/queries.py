"""The operators applied to a folder of tables: one function (spark, folder) each.

They return small per-row digests of the operators' results, which makes runs
comparable; the operators themselves return spans, texts and lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.llm import decontaminate, embeddings, language, licenses, mixing, pii, quality, repeats, runs, secrets, simhash
from tracelake.llm.shared import span_count, span_text
from tracelake.operators.links import saved


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _span_digest(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    spans = F.col("spans")
    return found.select(
        "doc_id", *(span_count(spans, k).alias(f"n_{k}") for k in kinds),
        F.sha2(span_text(spans, kinds), 256).alias("base_sha256"), span_text(spans).alias("spans"))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by form, a digest of the exact ones, and all spans."""
    return _span_digest(secrets.scan_secrets(table(spark, folder, "documents")), secrets.KINDS)


def pii_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by form, a digest of the exact ones, and all spans."""
    return _span_digest(pii.scan_pii(table(spark, folder, "documents")), pii.KINDS)


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document names."""
    found = licenses.scan_licences(table(spark, folder, "documents"))
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, which training leaves out."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = table(spark, folder, "documents")
    trees = language.train(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language.language(F.col("text"), trees).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.bits_per_byte")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How good every document is, learned from four fifths of the labelled ones. From 0.3 it counts as good."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = quality.train(docs, labels.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), quality.score("text", model).alias("score"))
    return found.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a training mix takes, and where in the training order it first stands.

    ``first_word`` is the number of words that the run reads before it; null for documents that it never reads.
    """
    plan = saved(mixing.mixed(table(spark, folder, "documents")).select("doc_id", "mix"), "mix")
    first = mixing.training_starts(plan).where("repeat = 0").select("doc_id", "mix", "first_word")
    every = first.unionByName(plan.where("mix.taken = 0"), allowMissingColumns=True)
    return every.select("doc_id", "mix.size", "mix.source_size", "mix.target", "mix.taken", mixing.position(F.col("mix"), F.lit(0)).alias("first_position"), "first_word")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    found = simhash.near_duplicates(table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and its place."""
    return decontaminate.find_benchmark_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every embedding, within its label."""
    return embeddings.near_vectors(table(spark, folder, "embeddings"))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Periodic runs of every text: their number, the longest one, and digests of all of them and of the text without repeats."""
    return runs.run_digests(runs.find_runs(docs))


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeated passages take, and a digest of the rest."""
    found = repeats.without_repeats(table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
