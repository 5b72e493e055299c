"""Turn raw documents into packed training sequences, stage by stage.

Every stage is a function of (spark, docs, folder) on the documents that the stage before it
kept, and its result is written as Parquet and read again, so a restart or a lost executor
never goes back further than one stage.  All stages but the last return the columns
of ``docs``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import exact_duplicates, mixing, packing, quality, simhash
from reelhouse.session import new_run_dir, work_root

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def row_by_row(stage: Stage) -> Stage:
    """Let a stage that tells documents apart by ``doc_id`` decide on every row by itself.

    If ids repeat, the stage sees rows numbered in the order of their ids, and the given ids
    come back afterwards.
    """

    @wraps(stage)
    def decide(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        named = docs.where(F.col("doc_id").isNotNull())
        if named.groupBy("doc_id").count().where("count > 1").isEmpty():
            return stage(spark, docs, folder)
        work_root(spark)
        number = F.when(F.col("doc_id").isNotNull(), F.monotonically_increasing_id())
        # Stored, because rows computed again could get other numbers.
        numbered = (docs.orderBy("doc_id", F.xxhash64("text"))
                    .withColumns({"__given_id": F.col("doc_id"), "doc_id": number}).checkpoint())
        return stage(spark, numbered, folder).withColumn("doc_id", F.col("__given_id")).select(*docs.columns)

    return decide


def keep_usable(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the quality model finds unusable."""
    return quality.usable_documents(docs, quality.ratings(spark.read.parquet(f"{folder}/labels.parquet")))


@row_by_row
def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first of all documents with the same text."""
    copies = exact_duplicates.duplicate_groups(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


@row_by_row
def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of every group with close fingerprints."""
    copies = simhash.near_duplicates(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


@row_by_row
def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them, in training order.

    A document taken twice comes twice, and the last one of a source is cut to fit.  A column ``n_chars``
    follows the text.
    """
    mixed = mixing.mixed_documents(docs, mixing.mix_plan(docs))
    if "n_chars" not in docs.columns:
        return mixed
    return mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of 4,096 ids, as pieces of documents."""
    return packing.pack(docs)


STAGES = [
    ("quality", keep_usable),
    ("exact_duplicates", drop_exact_copies),
    ("near_duplicates", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed pieces."""
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
