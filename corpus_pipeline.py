"""From crawled documents to token ids: filter, deduplicate, mix and encode, stage by stage.

Every stage takes the documents that the one before kept. Its result is written as Parquet under the
checkpoint folder and read again, so a lost executor or a rerun of one stage costs that stage alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permitlake.llm.byte_bpe import encode_texts, read_ranks
from permitlake.llm.exact_dedup import drop_exact_duplicates
from permitlake.llm.jobs import TOXIC
from permitlake.llm.mixing import mix
from permitlake.llm.shingle_join import drop_near_duplicates
from permitlake.llm.toxicity import train_toxicity, with_toxicity
from permitlake.session import materialize, small_batches


def reject_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that a model fitted on the labelled ones finds toxic."""
    small_batches(spark)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = with_toxicity(docs, train_toxicity(docs, labels), "toxicity of the text")
    return scored.where(F.col("toxicity of the text") < TOXIC).drop("toxicity of the text")


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one of all documents whose texts are equal apart from white space."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    small_batches(spark)
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes documents of each source, some of them repeatedly, up to the source's target."""
    return mix(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document of the mix (little-endian 32-bit integers), with their number."""
    small_batches(spark)
    return encode_texts(docs, read_ranks()).withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("toxicity", reject_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("mixing", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs
