"""The corpus operations applied to the tables of a folder.

Every function takes ``(spark, folder)``, reads ``documents.parquet`` or
``pages.parquet`` there whole, and returns one row per document, page or piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogflow.llm import benchmark, content, exact, lines, lm, packing, pages, passages
from smogflow.llm import phrases, ranking, shards, simhash, toxicity
from smogflow.llm.common import read_documents


def _fold(folds: int) -> Column:
    """The fold of a document, from its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic; one fold in four is held out from training."""
    documents, labels = read_documents(spark, folder), read_documents(spark, folder, "labels")
    model = toxicity.fit_toxicity(documents, labels.filter(_fold(4) != 2))
    scored = toxicity.toxicity_scores(documents.select("doc_id", "text"), model)
    predicted = (F.col("score") >= toxicity.REJECTED_FROM).cast("int").alias("predicted")
    return scored.select("doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"), "score", predicted)


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-likelihood of each document by a model that has not seen one fold in seven."""
    documents = read_documents(spark, folder)
    held_out = F.coalesce(_fold(7) == 2, F.lit(False))
    scored = lm.fit_and_score(documents, documents.filter(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat an earlier one word for word, and which row of each group stays."""
    return exact.exact_duplicates(read_documents(spark, folder))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, for writers or trainers that each take one."""
    found = shards.balanced_shards(read_documents(spark, folder))
    return found.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints of 3-word shingles are linked at 3 or fewer bits."""
    return simhash.near_duplicates(read_documents(spark, folder), shingle=3, distance=3)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in as few training sequences of 4096 tokens as the plan can reach."""
    return packing.packed_sequences(read_documents(spark, folder), capacity=4096)


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line that nearly repeats an earlier one, with the place of the line that stays."""
    return lines.line_duplicates(read_documents(spark, folder))


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that repeats a benchmark passage, and where."""
    return benchmark.benchmark_overlaps(read_documents(spark, folder), read_documents(spark, folder, "benchmark"))


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with an earlier one."""
    return passages.shared_passages(read_documents(spark, folder), least=50)


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page without what stands around it."""
    return pages.main_texts(read_documents(spark, folder, "pages"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to see where its wording comes from."""
    return ranking.ranked_documents(read_documents(spark, folder), read_documents(spark, folder, "benchmark"), first=10)


def content_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are worth training on, by the share of their lines that is content."""
    documents = read_documents(spark, folder)
    return content.judged_texts(documents, content.fit_lines(documents, read_documents(spark, folder, "labels")))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.collocations(read_documents(spark, folder), least=10, first=2000)
