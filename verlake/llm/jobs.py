"""Jobs over stored tables: each applies one operator to a whole table.

Every job takes (spark, tables_dir), the folder that holds the tables as
``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verlake.llm import interpolation, language, lines, mixing, ngrams, personal, pieces, secrets, topk, toxicity, vectors


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def held_out(key: str = "doc_id", parts: int = 3, part: int = 1) -> Column:
    """One of ``parts`` fixed parts of the documents, kept from training; never a document without a key."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % parts == part, F.lit(False))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document, learned from two thirds of the labelled ones."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = _table(spark, tables_dir, "labels").where(~held_out()).select("doc_id", "toxic")
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(toxicity.labelled_sample(docs, labels)))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "passages")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words the mix takes from each document, with its source's size and target."""
    mix = mixing.mix_sources(_table(spark, tables_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies", "source")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of each document, learned from two thirds of the labelled ones."""
    docs = _table(spark, tables_dir, "documents")
    model = language.fit_languages(docs.where(~held_out()), pieces.Pieces(pieces.model_path()))
    return language.identify_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of each document, with digests of its ids and of the text decoded from them."""
    return pieces.digest_documents(_table(spark, tables_dir, "documents"), pieces.Pieces(pieces.model_path()))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document: counts by kind, and all spans."""
    return secrets.scan_secrets(_table(spark, tables_dir, "documents"), pieces.Pieces(pieces.model_path()))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document: counts by kind, and all spans."""
    return personal.scan_personal_data(_table(spark, tables_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class and number of links of each document under five-word shingles and a similarity of 0.8."""
    return ngrams.near_duplicates(_table(spark, tables_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component, number of links and representative of each vector, within its label."""
    return vectors.near_duplicates(_table(spark, tables_dir, "embeddings"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    table = _table(spark, tables_dir, "embeddings")
    return topk.search(table, table.where(F.col("vec_id") % 100 == 0), k=10)


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines that repeat an earlier one."""
    return lines.remove_repeated_lines(_table(spark, tables_dir, "documents"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model score of each document, learned from six sevenths of them."""
    held = held_out(parts=7, part=2)
    scored = interpolation.score_texts(_table(spark, tables_dir, "documents"), ~held)
    return scored.select("doc_id", held.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
