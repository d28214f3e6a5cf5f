"""Exact duplicates found by comparing recipes of content-defined chunks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from permitlake.llm.rows import row_no, without_rows
from permitlake.session import materialize

WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: A chunk ends after four letters of these classes (about one place in a hundred), or at its longest.
CHUNK = r"(?s).{128,1500}?[a-h][i-p][a-h][q-z]|.{1,1504}"


def chunks_of(text: Column) -> Column:
    """Cuts a text into chunks whose ends depend on nearby characters alone, so that texts with a
    passage in common have most of its chunks in common. Joined, the chunks are the text."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def mark_exact_duplicates(docs: DataFrame, identify=F.xxhash64) -> DataFrame:
    """Finds documents whose texts are equal once white space is removed.

    Each text is read once and becomes a recipe: the ordered list of its chunks' identifiers. An
    identifier is a 64-bit hash (``identify``); a SHA-256 of the chunk verifies it, and chunks that
    clash on one identifier are told apart by a number. Texts are equal when their verified lists
    are. Only identifiers are shuffled, never the texts.

    Returns one row for each row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256, and
    row_no, which numbers the rows. Of equal texts the one with the most characters stays, then the
    smallest doc_id (NULL last); of rows that repeat a document exactly one stays. A NULL text
    counts as empty, and empty texts equal each other. Other columns of ``docs`` are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", F.char_length("text").alias("length"),
        F.regexp_replace("text", WHITE_SPACE, "").alias("squeezed"))
    recipes = materialize(texts.select(
        row_no(docs), "doc_id", "length",
        F.sha2("squeezed", 256).alias("text_sha256"),
        F.transform(chunks_of(F.col("squeezed")), lambda c: F.struct(
            identify(c).alias("id"), F.unhex(F.sha2(c, 256)).alias("check"))).alias("recipe")))
    chunks = recipes.select("row_no", F.posexplode("recipe").alias("place", "chunk")).select(
        "row_no", "place", "chunk.*")
    clashes = (chunks.select("id", "check").distinct()
               .withColumn("number", F.row_number().over(Window.partitionBy("id").orderBy("check")))
               .where("number > 1"))
    lists = chunks.join(clashes, ["id", "check"], "left").groupBy("row_no").agg(F.sort_array(
        F.collect_list(F.struct("place", "id", "number"))).alias("verified"))
    rows = recipes.drop("recipe").join(lists, "row_no", "left").withColumn(
        "verified", F.coalesce("verified", F.array()))
    best = F.min(F.struct(-F.col("length"), F.col("doc_id").isNull(), "doc_id", "row_no"))
    groups = rows.groupBy("verified").agg(F.count("*").alias("group_size"), best.alias("best"))
    return rows.join(groups, "verified").select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        (F.col("best.row_no") == F.col("row_no")).alias("kept"), "text_sha256", "row_no")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`mark_exact_duplicates` keeps, with all their columns."""
    return without_rows(docs, mark_exact_duplicates(docs).where("not kept"))
