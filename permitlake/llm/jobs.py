"""One job per operator: read the table it is meant for and return its whole result."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permitlake.llm.byte_bpe import decode_ids, encode_texts, read_ranks
from permitlake.llm.exact_dedup import mark_exact_duplicates
from permitlake.llm.language_id import train_languages, with_language
from permitlake.llm.mixing import taken_words
from permitlake.llm.neighbours import nearest
from permitlake.llm.personal_data import KINDS, find_identifiers
from permitlake.llm.ranked_search import rank_documents
from permitlake.llm.repeats import without_repeats
from permitlake.llm.shingle_join import near_duplicates
from permitlake.llm.suffix_tree import score_texts
from permitlake.llm.toxicity import train_toxicity, with_toxicity
from permitlake.llm.url_filter import judge_pages
from permitlake.llm.vector_codes import compress_vectors
from permitlake.session import materialize, small_batches

#: Documents of this score or more are rejected as toxic.
TOXIC = 0.7


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the copy that stands for it, white space aside."""
    return mark_exact_duplicates(spark.read.parquet(f"{folder}/documents.parquet")).drop("row_no")


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of each document with digests of its ids and of the text they decode to."""
    ranks = read_ranks()
    encoded = encode_texts(spark.read.parquet(f"{folder}/documents.parquet"), ranks)
    return decode_ids(encoded, ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity, from a model that never sees the held-out third of the labels."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = train_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet").where(~held_out))
    return with_toxicity(docs.select("doc_id", "text"), model, "score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    return nearest(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 20 == 0)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each crawled page may be used, by its URL and its aliases."""
    return judge_pages(spark.read.parquet(f"{folder}/pages.parquet"))


def mixed_words(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document enter a mix of all sources."""
    return taken_words(spark.read.parquet(f"{folder}/documents.parquet"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is for a language model that has not seen a held-out seventh."""
    small_batches(spark)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return score_texts(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the group of near copies it belongs to."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "n_shingles", "component_id")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal identifiers in each document: counts of the known forms, and where all of them are."""
    found = find_identifiers(spark.read.parquet(f"{folder}/documents.parquet"))
    counts = [F.expr(f"cast(size(filter(base, s -> s.kind = '{kind}')) as long) n_{kind}") for kind in KINDS]
    listed = [F.array_join(F.transform(c, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",") for c in ("base", "spans")]
    return found.select("doc_id", *counts, F.sha2(listed[0], 256).alias("base_sha256"), listed[1].alias("spans"))


def unrepeated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's word count, words in passages that occur elsewhere, and a digest of the rest."""
    return without_repeats(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's code with its error, alone and over its label, and a digest of the codebooks."""
    coded, books = compress_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), keep=["label"])
    coded = materialize(coded)
    labels = coded.groupBy(F.col("label").alias("same")).agg(F.try_sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    return coded.join(labels, F.col("label").eqNullSafe(F.col("same"))).select(
        F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(digest).alias("codebooks_sha256"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    found = rank_documents(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.withColumnRenamed("query_id", "item_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, from a model that never sees the held-out fifth."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return with_language(docs.select("doc_id", "text"), train_languages(docs.where(~held_out)), language="lang_pred", score="score").select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")
