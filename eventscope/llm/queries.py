"""The operators applied to whole tables, one function of (spark, tables folder) each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventscope.llm import licences, main_text, packing, personal_data, repeated_passages
from eventscope.llm.decontamination import find_leaks
from eventscope.llm.near_duplicates import near_duplicate_classes
from eventscope.llm.nearest_vectors import nearest_vectors
from eventscope.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from eventscope.llm.whitening import fixed_point, whiten


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, whose labels are for evaluation only."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def toxicity_model(spark: SparkSession, tables: str) -> ToxicityModel:
    """Trained on the labelled documents that are not held out."""
    labels = _table(spark, tables, "labels").where(~held_out(F.col("doc_id")))
    return fit_toxicity(_table(spark, tables, "documents"), labels)


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    return personal_data.span_digests(_table(spark, tables, "documents"))


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    return near_duplicate_classes(_table(spark, tables, "documents"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    return packing.pack_documents(_table(spark, tables, "documents"))


def page_main_text(spark: SparkSession, tables: str) -> DataFrame:
    return main_text.extract_main_text(_table(spark, tables, "pages"))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    documents = _table(spark, tables, "documents").select("doc_id", "text")
    scored = score_toxicity(documents, toxicity_model(spark, tables))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def document_licences(spark: SparkSession, tables: str) -> DataFrame:
    return licences.scan_licences(_table(spark, tables, "documents"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    return find_leaks(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))


def without_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    return repeated_passages.remove_repeats(_table(spark, tables, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    vector = fixed_point(F.col("embedding"), scale=64, offset=1_000_000)
    return whiten(_table(spark, tables, "embeddings").select("vec_id", vector.alias("vector")))


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    embeddings = _table(spark, tables, "embeddings")
    query = F.col("vec_id") % 20 == 0
    return nearest_vectors(embeddings.select("vec_id", F.col("embedding").alias("vector"), query.alias("query")), k=20)
