"""Turns raw documents into a training mixture, one stage after the other.

Low quality documents, repeated lines, near duplicates and benchmark passages go; the rest gets the
rates at which to sample it.  Every stage but the last returns the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarml.llm.decontamination import mark_benchmark_passages
from cellarml.llm.domain_mixing import fit_domains, mix_to_targets
from cellarml.llm.jaccard_join import link_near_duplicates
from cellarml.llm.line_dedup import remove_repeated_lines
from cellarml.llm.quality_rules import judge
from cellarml.llm.queries import MIXTURE, domain_sample
from cellarml.llm.tables import stored
from cellarml.operators.joins import checked_broadcast
from cellarml.sources.tables import read_table, saved


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    return judge(docs).where("rules.kept").drop("rules")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that earlier ones have; documents of which nothing is left go."""
    left = remove_repeated_lines(docs).where("removed_lines = 0 or trim(translate(text, '\n\r\t', '   ')) != ''")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each class of near duplicates.

    Ids may be missing or repeated, so rows are told apart by a number of their own, which is stored with
    them.  The first row is the one with the lowest id; rows without an id come last.
    """
    rows = stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered-documents")
    key = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), F.col("doc.doc_id").alias("doc_id"), "row")
    linked = link_near_duplicates(rows.select(key.alias("key"), "doc.text"), key="key")
    copies = saved(linked.where("key.row != class_id.row").select("key.row"))
    return rows.join(checked_broadcast(copies), "row", "left_anti").select("doc.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark passages."""
    marked = mark_benchmark_passages(docs, read_table(spark, folder, "benchmark"))
    return marked.where(F.size("benchmark_hits.spans") == 0).drop("benchmark_hits")


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with the rates that give languages and toxic text their shares; those with rate 0 go."""
    model = fit_domains(domain_sample(docs, read_table(spark, folder, "labels")))
    return mix_to_targets(docs, model, MIXTURE).where("mixing.rate > 0").select(*docs.columns, F.col("mixing.rate").alias("rate"))


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("mixing", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the stored documents; each result is written as Parquet before the next stage reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
