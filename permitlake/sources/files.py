"""Landed reference-document files: inventory and distributed page extraction."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PAGE_BREAK = "\f"

PAGE_ROWS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("error", T.StringType()),
])


def read_document_files(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Landed files as rows of (path, modification_time, length, content) via the binaryFile
    source; only metadata is listed on the driver, bytes are read by the executors."""
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path).withColumnRenamed("modificationTime", "modification_time")


def file_status(content: str = "content"):
    """'empty', 'not_utf8' or 'ok' for a file's bytes."""
    c = F.col(content)
    return (F.when(F.octet_length(c) == 0, F.lit("empty"))
            .when(~F.is_valid_utf8(c.cast("string")), F.lit("not_utf8"))
            .otherwise(F.lit("ok")))


def document_inventory(files: DataFrame) -> DataFrame:
    """One row per file: path, length, modification_time, status, and the page count of
    readable files (form feeds plus one)."""
    staged = files.withColumn("status", file_status())
    text = F.col("content").cast("string")
    pages = F.when(F.col("status") == "ok",
                   F.length(text) - F.length(F.replace(text, F.lit(PAGE_BREAK), F.lit(""))) + 1)
    return staged.select("path", "length", "modification_time", "status",
                         pages.cast("int").alias("pages"))


def document_texts(files: DataFrame) -> DataFrame:
    """path, modification_time and text of each readable file: its pages joined by line breaks, in
    file order."""
    text = F.translate(F.col("content").cast("string"), PAGE_BREAK, "\n")
    return files.where(file_status() == "ok").select("path", "modification_time", text.alias("text"))


def unreadable_files(files: DataFrame) -> DataFrame:
    """path and error ('empty' or 'not_utf8') of each file without readable text."""
    return files.select("path", file_status().alias("error")).where("error <> 'ok'")


def extract_pages(files: DataFrame,
                  decoder: Callable[[bytes], list[str]] | None = None) -> DataFrame:
    """Every page of every file: (path, page_no, text, error).

    Readable files give one row per page, pages 1-based in file order, text exact. A file that
    cannot be read gives one row with page_no and text NULL and error set; it never stops the job.
    Without a ``decoder`` the files are UTF-8 text split at form feeds, decoded in the JVM. A
    ``decoder(bytes) -> list[str]`` (for another document format) runs in Arrow batches on the
    executors; an exception it raises becomes that file's error row.
    """
    if decoder is not None:
        return _extract_with_decoder(files, decoder)
    status = file_status()
    pages = F.transform(F.split(F.col("content").cast("string"), PAGE_BREAK, -1),
                        lambda text, i: F.struct((i + 1).alias("page_no"), text.alias("text"),
                                                 F.lit(None).cast("string").alias("error")))
    failed = F.array(F.struct(F.lit(None).cast("int").alias("page_no"),
                              F.lit(None).cast("string").alias("text"), status.alias("error")))
    # One array per file (its pages, or one error row), so each file's bytes are read once.
    rows = F.when(status == "ok", pages).otherwise(failed)
    return (files.select("path", F.inline(rows))
            .select("path", F.col("page_no").cast("int"), "text", "error"))


def _extract_with_decoder(files: DataFrame, decoder: Callable[[bytes], list[str]]) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for path, content in zip(batch["path"], batch["content"]):
                try:
                    if content is None or len(content) == 0:
                        raise ValueError("empty")
                    pages = decoder(bytes(content))
                    out.extend((path, i + 1, text, None) for i, text in enumerate(pages))
                except Exception as exc:  # a bad file becomes an error row
                    out.append((path, None, None, str(exc) or type(exc).__name__))
            frame = pd.DataFrame(out, columns=["path", "page_no", "text", "error"])
            frame["page_no"] = frame["page_no"].astype("Int32")
            yield frame

    return files.select("path", "content").mapInPandas(run, PAGE_ROWS)


def utf8_pages(content: bytes) -> list[str]:
    """Reference decoder for form-feed separated UTF-8 text; raises on other bytes."""
    if not content:
        raise ValueError("empty")
    try:
        text = content.decode("utf-8")
    except UnicodeDecodeError as exc:
        raise ValueError("not_utf8") from exc
    return text.split(PAGE_BREAK)


def readable_pages(pages: DataFrame) -> DataFrame:
    """Page rows of readable files only (error rows dropped)."""
    return pages.filter(F.col("error").isNull()).select("path", "page_no", "text")
