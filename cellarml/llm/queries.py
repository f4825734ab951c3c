"""The operators applied to the stored tables, one function of ``(spark, folder)`` for each report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarml.llm.centroid_clusters import cluster_vectors
from cellarml.llm.decontamination import mark_benchmark_passages
from cellarml.llm.domain_mixing import fit_domains, mix_to_targets
from cellarml.llm.html_extraction import extract_main_text
from cellarml.llm.jaccard_join import link_near_duplicates
from cellarml.llm.language_id import fit_pieces, identify_language
from cellarml.llm.license_scan import scan_licenses
from cellarml.llm.line_dedup import remove_repeated_lines
from cellarml.llm.quality_model import fit_compression_model, score_quality
from cellarml.llm.quality_rules import judge
from cellarml.llm.samples import sampled
from cellarml.llm.sharding import shard_documents
from cellarml.sources.tables import read_table

#: Documents of each language that the piece model is fitted on.
LANGUAGE_ROWS = 300
#: Labelled documents that the quality model is fitted on, and the score from which a document counts as good.
QUALITY_ROWS, GOOD_SCORE = 8000, 0.3
#: Labelled documents that the domain classifier is fitted on, and the wanted share of each domain.
MIXING_ROWS = 8000
MIXTURE = {"en": 0.5, "de": 0.17, "fr": 0.17, "es": 0.14, "toxic": 0.02}

#: Number of shards that the documents are dealt into.
SHARDS = 40


def _part(key: str, parts: int) -> Column:
    """Repeatable part of a row, 0 to ``parts - 1``, from the CRC-32 of its key as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts


def quality_rule_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the adaptive quality rules for every document."""
    return judge(read_table(spark, folder, "documents")).select(
        "doc_id", *(f"rules.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed"))
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document repeat benchmark passages, and which passages."""
    hits = F.col("benchmark_hits")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    n_hit = F.aggregate(hits.spans, F.lit(0).cast("long"), lambda total, span: total + span.last - span.first)
    return mark_benchmark_passages(docs, read_table(spark, folder, "benchmark")).select(
        "doc_id", hits.n_words.alias("n_words"), n_hit.alias("n_hit"), F.size(hits["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(hits["items"], ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document by its text; a quarter of the documents is held out from learning."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = _part("doc_id", 4) == 2
    model = fit_pieces(sampled(docs, docs.where(~held_out), "doc_id", "lang", LANGUAGE_ROWS, each=True))
    found = F.col("language")
    return identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), found.lang.alias("lang_pred"), found.score.alias("score")
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(read_table(spark, folder, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by its text; a fifth of the documents is held out from learning."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = _part("doc_id", 5) == 0
    model = fit_compression_model(sampled(docs, read_table(spark, folder, "labels").where(~held_out), "doc_id", "quality", QUALITY_ROWS))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"), (F.col("quality_score") >= GOOD_SCORE).cast("int").alias("predicted")
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every license notice found in the documents, with its place and how much of it is there."""
    found = scan_licenses(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.explode("license_matches").alias("match")).select("doc_id", "match.*")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the lines that earlier documents have."""
    return remove_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near duplicates and number of linked documents for every document."""
    return link_near_duplicates(read_table(spark, folder, "documents"))


def domain_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled documents with their domain: ``toxic``, or else the language."""
    known = docs.select("doc_id", "lang").join(labels.select("doc_id", "toxic"), "doc_id")
    domain = F.when(F.col("toxic") == 1, F.lit("toxic")).otherwise(F.col("lang"))
    return sampled(docs.select("doc_id", "text"), known.withColumn("domain", domain), "doc_id", "domain", MIXING_ROWS)


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often to use every document so that languages and toxic text get their shares."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = fit_domains(domain_sample(docs, read_table(spark, folder, "labels")))
    return mix_to_targets(docs, model, MIXTURE, columns=["doc_id"]).select("doc_id", "mixing.*")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in ``SHARDS`` shards of even size that keep equal texts together."""
    docs = read_table(spark, folder, "documents")
    named = docs.select("doc_id", "text", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    place = F.col("placement")
    return shard_documents(named, SHARDS, columns=["doc_id", "text_crc32"]).select(
        "doc_id", place["size"].alias("size"), "text_crc32", F.lit("bytes").alias("law"), place.shard.alias("shard"), place.slot.cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every vector of 64 components around one of 40 centroids."""
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return cluster_vectors(read_table(spark, folder, "embeddings")).withColumn("centroid_sha256", digest).drop("centroid")
