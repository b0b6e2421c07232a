"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept. Between stages the
documents are written as Parquet and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.llm import mixing, packing, quality, simhash, toxicity
from eventide.llm.storage import stored
from eventide.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed limits or are outliers in their source."""
    return quality.quality_verdicts(docs, docs.columns).where("kept").select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or more; the stored labels train the model."""
    model = toxicity.fit(toxicity.labelled_documents(docs, read_table(spark, sf_dir, "labels")))
    return docs.where(toxicity.toxicity_score(model, F.col("text")) < 0.5)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates, keep the document with the least doc_id.

    ``docs`` is read from files, as every stage's input. Documents are told apart
    by their place there, so texts are neither stored again nor joined with themselves.
    """
    place = F.struct("_metadata.file_path", "_metadata.row_index")
    found = stored(simhash.near_duplicates(docs.select("doc_id", "text", place.alias("place")), ["doc_id", "place"]), "grouped-documents")
    first = F.min(F.struct(F.col("row.doc_id").isNull(), F.col("row.doc_id"), F.col("row_id")))
    kept = found.groupBy("group").agg(first["row_id"].alias("row_id"))
    others = found.join(kept, "row_id", "left_anti").select(F.col("row.place").alias("_place"))
    return docs.join(others, place == F.col("_place"), "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that the sources meet their target weights."""
    found = mixing.mixed(docs, docs.columns)
    return found.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document, or its pieces, in sequences of 2048 token ids."""
    return packing.pack_documents(docs, packing.read_tokenizer())


STAGES = [
    ("quality rules", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near-duplicates", keep_one_of_each_group),
    ("mix sources", mix_sources),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
