"""Each operator applied with production settings to a whole table of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopix.llm.collocations import collocations
from geopix.llm.decontamination import leaked_items
from geopix.llm.documents import fold, read_llm_table
from geopix.llm.language import language_of, train_language_model
from geopix.llm.licenses import scan_licenses
from geopix.llm.mixing import mix_sources
from geopix.llm.ngram_scores import score_documents
from geopix.llm.personal_data import personal_data_in, train_tagger
from geopix.llm.shingle_join import near_copies
from geopix.llm.toxicity import toxicity_of, train_toxicity_model
from geopix.llm.vector_search import quantised, top_products


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled documents outside fold 0 of 5."""
    documents = read_llm_table(spark, tables_dir, "documents")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = train_language_model(documents.where(~held_out))
    return documents.select(
        "doc_id", held_out.alias("held_out"), language_of(spark, model, F.col("text")).alias("p")
    ).select("doc_id", "held_out", F.col("p.language").alias("lang_pred"), "p.score")


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix with source weights 5, 2, 1 takes from every document."""
    mix = mix_sources(read_llm_table(spark, tables_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source")


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents connected by nearly equal sets of three-word shingles (Jaccard 0.9 or more)."""
    return near_copies(read_llm_table(spark, tables_dir, "documents"), width=3, percent=90)


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that repeat items of the benchmark, with the items."""
    return leaked_items(read_llm_table(spark, tables_dir, "documents"), read_llm_table(spark, tables_dir, "benchmark"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document; the counts are those of the pattern matches."""
    documents = read_llm_table(spark, tables_dir, "documents")
    found = personal_data_in(spark, train_tagger(documents), F.col("text"))
    return documents.select("doc_id", found.alias("p")).select(
        "doc_id", "p.n_email", "p.n_ip", "p.n_card", "p.n_phone", F.sha2(F.col("p.base").cast("binary"), 256).alias("base_sha256"), "p.spans"
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents outside fold 1 of 3."""
    documents = read_llm_table(spark, tables_dir, "documents")
    labels = read_llm_table(spark, tables_dir, "labels").where(fold(F.col("doc_id"), 3) != 1).where("toxic is not null")
    labelled = documents.select("doc_id", "text").join(labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "doc_id")
    score = toxicity_of(spark, train_toxicity_model(labelled), F.col("text"))
    return documents.select("doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.7).cast("int")
    )


def license_notices_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in every document."""
    return scan_licenses(read_llm_table(spark, tables_dir, "documents"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stupid-backoff score and perplexity of every document, given the others."""
    return score_documents(read_llm_table(spark, tables_dir, "documents"))


def strongest_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language."""
    return collocations(read_llm_table(spark, tables_dir, "documents"))


def most_similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 vectors with the greatest inner product with each vector whose id 50 divides, in steps of 1/256."""
    vectors = quantised(read_llm_table(spark, tables_dir, "embeddings"), "vec_id", "embedding", 256)
    found = top_products(vectors.where("id % 50 = 0"), vectors)
    return found.select("query_id", "rank", "vec_id", "score")
