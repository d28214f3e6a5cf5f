"""Jobs over the reference documents (``doc_pages`` and ``doc_files``): text assembly, parsing,
the car dimension, its checks and page extraction.

Each job takes the Spark session and the folder holding the input tables.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permitlake.operators import documents as docs
from permitlake.operators import quality
from permitlake.operators.paged_documents import located_models
from permitlake.operators.star import category_dim
from permitlake.plans import reports
from permitlake.plans.common import files, job_warehouse, pages
from permitlake.schemas import CAR_TABLE
from permitlake.session import warehouse_root
from permitlake.sources import files as file_src
from permitlake.sources.tables import read_table, stream_table, table_path
from permitlake.streaming import feed as streams

_MODEL_COLUMNS = ["car_id", "doc_id", "band", "car_model", "category"]


def assemble_document_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's pages in order, joined by line feeds."""
    return docs.assemble_documents(pages(spark, folder))


def assemble_document_text_notebook(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's pages joined by spaces with white space collapsed."""
    return docs.assemble_for_profile(pages(spark, folder), "notebook")


def document_sections(spark: SparkSession, folder: str) -> DataFrame:
    """Band sections of each document."""
    return docs.document_sections(docs.assemble_documents(pages(spark, folder)))


def section_items(spark: SparkSession, folder: str) -> DataFrame:
    """Comma-separated entries of each band section."""
    return docs.section_items(docs.assemble_documents(pages(spark, folder)))


def parse_car_models(spark: SparkSession, folder: str) -> DataFrame:
    """Car model records in text order, numbered across documents."""
    return docs.extract_models(docs.assemble_documents(pages(spark, folder))).select(*_MODEL_COLUMNS)


def parse_car_models_notebook(spark: SparkSession, folder: str) -> DataFrame:
    """Car model records from the space-joined, collapsed text."""
    text = docs.assemble_for_profile(pages(spark, folder), "notebook")
    return docs.extract_models(text).select(*_MODEL_COLUMNS)


def parse_car_models_strip_band(spark: SparkSession, folder: str) -> DataFrame:
    """Car model records with the band code removed from each section's first name."""
    text = docs.assemble_documents(pages(spark, folder))
    return docs.extract_models(text, strip_band=True).select(*_MODEL_COLUMNS)


def relabel_band_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Bands relabelled by runs of their first letter, per document."""
    text = docs.assemble_for_profile(pages(spark, folder), "notebook")
    return docs.relabel_band_runs(docs.extract_models(text)).select("car_id", "original_band", "band")


def _cars(spark, folder, profile="pipeline", numbered=True):
    return docs.car_reference(docs.car_entries(pages(spark, folder), profile, numbered=numbered))


def build_car_reference(spark: SparkSession, folder: str) -> DataFrame:
    """The car dimension under the pipeline rules; replaces the job's car_reference table."""
    wh = job_warehouse(spark, "build_car_reference", folder)
    wh.replace(CAR_TABLE, _cars(spark, folder))
    return wh.read(CAR_TABLE)


def build_car_reference_notebook(spark: SparkSession, folder: str) -> DataFrame:
    """The car dimension under the notebook rules; replaces the job's car_reference table."""
    wh = job_warehouse(spark, "build_car_reference_notebook", folder)
    wh.replace(CAR_TABLE, _cars(spark, folder, "notebook"))
    return wh.read(CAR_TABLE)


def recommend_models(spark: SparkSession, folder: str) -> DataFrame:
    """Category A cars in bands A1 and A2."""
    return reports.recommend_models(_cars(spark, folder, numbered=False), category_dim(spark))


def recommend_models_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Notebook-rules cars with category id 1 in bands A1 and A2."""
    return reports.recommend_models_by_id(_cars(spark, folder, "notebook", numbered=False), category_dim(spark))


def _entries_notebook(spark, folder):
    return docs.car_entries(pages(spark, folder), "notebook", numbered=False)


def car_extraction_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Models extracted and models left once unmapped categories are removed (notebook rules)."""
    return _entries_notebook(spark, folder).agg(
        F.count(F.lit(1)).cast("long").alias("extracted"),
        F.count_if(F.col("category_id").isNotNull()).cast("long").alias("remaining"))


def car_duplicate_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Entries that repeat an earlier (car_model, band, category_id), before cleaning."""
    return quality.duplicate_count(_entries_notebook(spark, folder),
                                   ["car_model", "band", "category_id"],
                                   duplicate_name="duplicate_entries").select("rows",
                                                                              "duplicate_entries")


def car_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """NULL model names, bands and category ids among the parsed entries."""
    return quality.null_counts(_entries_notebook(spark, folder), ["car_model", "band", "category_id"])


def car_category_domain_check(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed entries whose category id is not 1 or 2 (missing included)."""
    return quality.domain_check(_entries_notebook(spark, folder), "category_id", [1, 2])


def car_reference_tail(spark: SparkSession, folder: str) -> DataFrame:
    """The ten cars with the largest ids (a top-k report)."""
    return _cars(spark, folder, "notebook").orderBy(F.desc("car_id")).limit(10)


def locate_car_models(spark: SparkSession, folder: str) -> DataFrame:
    """The pages that each car of the reference stands on; pages of one document are parsed in many tasks."""
    models = located_models(read_table(spark, folder, "doc_pages")).where(docs.category_id_of(F.col("category")).isNotNull())
    return models.select("car_id", "car_model", "doc_id", "first_page", "last_page")


def models_per_band(spark: SparkSession, folder: str) -> DataFrame:
    """Cars and distinct model names per band and category."""
    return (_cars(spark, folder, numbered=False).groupBy("band", "category_id")
            .agg(F.count(F.lit(1)).cast("long").alias("cars"),
                 F.count_distinct("car_model").cast("long").alias("distinct_models")))


def distinct_models_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Cars and a HyperLogLog sketch estimate (about 0.4% relative error, exact for small
    counts) of distinct model names per band."""
    return (_cars(spark, folder, numbered=False).groupBy("band")
            .agg(F.count(F.lit(1)).cast("long").alias("cars"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("car_model", 16)).cast("long")
                 .alias("distinct_models")))


def page_sequence_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: page gaps, repeats, NULL and blank pages (the scan is not spread: the flags
    are cheap and computed before any shuffle)."""
    return docs.page_sequence_check(read_table(spark, folder, "doc_pages"))


def documents_without_models(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that yield no model, and why."""
    return docs.documents_without_models(docs.assemble_documents(pages(spark, folder)))


def car_reference_history(spark: SparkSession, folder: str) -> DataFrame:
    """When each listed model's band or category changed, over all landed files; replaces the history
    table and the table of files that could not be read."""
    landed = read_table(spark, folder, "doc_files", spread_scan=True)
    wh = job_warehouse(spark, "car_reference_history", folder)
    wh.replace("car_reference_history", docs.car_history(file_src.document_texts(landed)))
    wh.replace("unreadable_files", file_src.unreadable_files(landed))
    return wh.read("car_reference_history")


def document_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Size, time, decode status and page count of each landed file."""
    return file_src.document_inventory(files(spark, folder))


def extract_document_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages of every landed file with error rows for unreadable ones; written as a pages table."""
    wh = job_warehouse(spark, "extract_document_pages", folder)
    wh.replace("pages", file_src.extract_pages(files(spark, folder)))
    return wh.read("pages")


def stream_extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages extracted by a stream over the landed files, run until all files are consumed."""
    source = table_path(folder, "doc_files")
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    root = f"{warehouse_root(spark)}/stream_extract_pages/{tag}"
    streams.extract_pages(stream_table(spark, folder, "doc_files"), f"{root}/pages", f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/pages")
