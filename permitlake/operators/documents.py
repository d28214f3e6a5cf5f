"""Reference documents: page assembly, band sections, entries and car model records.

A document is assembled into one row because sections, entries and parentheticals run across
page boundaries; all cutting then happens inside that row with array functions, so no further
shuffle is needed until the rows are numbered across documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from permitlake.functions import (BANDS, band_label, category_of, collapse_space, drop_leading_band,
                                  first_letter, model_name, split_entries, split_sections,
                                  strip_space)
from permitlake.functions.text import BAND_CODE, SPACE_RUN
from permitlake.operators.bids import NOTEBOOK, PIPELINE, check_profile
from permitlake.operators.sequence import exclusive_running_sum, number_runs
from permitlake.schemas import CAR_CATEGORY_IDS
from permitlake.session import materialize


def assemble_documents(pages: DataFrame, doc_col: str = "doc_id", separator: str = "\n",
                       collapse: bool = False) -> DataFrame:
    """One row per document: its pages in page order joined by ``separator``.

    Copies of a page are identical, so a set of (page_no, text) keeps one per page; partial
    aggregation drops copies before the shuffle. Should two copies still differ, the sorted set
    keeps the first per page number. NULL text counts as ''. With ``collapse`` every run of white
    space becomes one space and the ends are stripped.
    Columns: ``doc_col``, text, pages.
    """
    collected = (pages.filter(F.col("page_no").isNotNull())
                 .groupBy(doc_col)
                 .agg(F.array_sort(F.collect_set(F.struct(
                     F.col("page_no"), F.coalesce(F.col("text"), F.lit("")).alias("text"))))
                     .alias("_sorted")))
    one_per_page = F.filter(
        "_sorted", lambda p, i: (i == 0) | (p["page_no"] != F.col("_sorted")[i - 1]["page_no"]))
    grouped = collected.select(doc_col, one_per_page.alias("_pages"))
    text = F.array_join(F.transform("_pages", lambda p: p["text"]), separator)
    if collapse:
        text = collapse_space(text)
    return grouped.select(doc_col, text.alias("text"), F.size("_pages").cast("int").alias("pages"))


def assemble_for_profile(pages: DataFrame, profile: str = PIPELINE,
                         doc_col: str = "doc_id") -> DataFrame:
    """Document text as each profile builds it: line-joined (pipeline) or space-joined and
    collapsed (notebook)."""
    check_profile(profile)
    if profile == PIPELINE:
        return assemble_documents(pages, doc_col)
    return assemble_documents(pages, doc_col, separator=" ", collapse=True)


def sections_of(text: Column) -> Column:
    """array<struct<section_no, band, content>> of a document's band sections (preamble dropped)."""
    indexed = F.transform(split_sections(text),
                          lambda p, i: F.struct(i.alias("section_no"),
                                                strip_space(p).alias("content")))
    kept = F.filter(indexed, lambda s: s["section_no"] > 0)
    return F.transform(kept, lambda s: F.struct(
        s["section_no"].alias("section_no"),
        F.regexp_extract(s["content"], BAND_CODE, 1).alias("band"),
        s["content"].alias("content")))


def entries_of(sections: Column) -> Column:
    """array<struct<section_no, item_no, band, item>>: non-empty stripped entries, in text order."""
    per_section = F.transform(sections, lambda s: F.transform(
        F.filter(F.transform(split_entries(s["content"]), strip_space), lambda x: x != ""),
        lambda e, j: F.struct(s["section_no"].alias("section_no"), (j + 1).alias("item_no"),
                              s["band"].alias("band"), e.alias("item"))))
    return F.flatten(per_section)


def models_of(entries: Column, strip_band: bool = False) -> Column:
    """array<struct<section_no, item_no, band, category, car_model>> for entries with a name.

    With ``strip_band`` the section's band code is first removed from the start of its first entry.
    """
    def record(e):
        item = e["item"]
        if strip_band:
            item = F.when(e["item_no"] == 1, drop_leading_band(item, e["band"])).otherwise(item)
        return F.struct(e["section_no"].alias("section_no"), e["item_no"].alias("item_no"),
                        e["band"].alias("band"), category_of(item).alias("category"),
                        model_name(item).alias("car_model"))

    return F.filter(F.transform(entries, record), lambda m: m["car_model"] != "")


def document_sections(docs: DataFrame, doc_col: str = "doc_id") -> DataFrame:
    """One row per band section: doc, section_no, band, content."""
    return (docs.select(doc_col, F.explode(sections_of(F.col("text"))).alias("s"))
            .select(doc_col, F.col("s.section_no").cast("int").alias("section_no"),
                    "s.band", "s.content"))


def section_items(docs: DataFrame, doc_col: str = "doc_id") -> DataFrame:
    """One row per entry of a section: doc, section_no, item_no, item."""
    return (docs.select(doc_col, F.explode(entries_of(sections_of(F.col("text")))).alias("e"))
            .select(doc_col, F.col("e.section_no").cast("int").alias("section_no"),
                    F.col("e.item_no").cast("int").alias("item_no"), "e.item"))


def listed_models(docs: DataFrame, *columns: str, strip_band: bool = False) -> DataFrame:
    """Car model records of each document: ``columns`` of the document, band, car_model, category and
    the entry's position (section_no, item_no)."""
    models = models_of(entries_of(sections_of(F.col("text"))), strip_band)
    return (docs.select(*columns, F.explode(models).alias("m"))
            .select(*columns, "m.band", "m.car_model", "m.category",
                    F.col("m.section_no").cast("int").alias("section_no"),
                    F.col("m.item_no").cast("int").alias("item_no")))


def extract_models(docs: DataFrame, doc_col: str = "doc_id", strip_band: bool = False) -> DataFrame:
    """Car model records numbered 1..N across documents in (doc, section, entry) order.

    Columns: car_id, ``doc_col``, band, car_model, category, plus the entry position.
    The parsed arrays are saved once; a running sum over their sizes gives each document its first
    number. Where no number is needed, use ``listed_models``, which saves nothing.
    """
    parsed = materialize(docs.select(
        doc_col, models_of(entries_of(sections_of(F.col("text"))), strip_band).alias("models")))
    offsets = exclusive_running_sum(parsed.select(doc_col, F.size("models").alias("n")),
                                    [doc_col], "n", "offset").select(doc_col, "offset")
    return (parsed.join(offsets, doc_col)
            .select(doc_col, "offset", F.posexplode("models").alias("pos", "m"))
            .select((F.col("offset") + F.col("pos") + F.lit(1)).cast("long").alias("car_id"),
                    doc_col, "m.band", "m.car_model", "m.category",
                    F.col("m.section_no").cast("int").alias("section_no"),
                    F.col("m.item_no").cast("int").alias("item_no")))


def relabel_band_runs(models: DataFrame, doc_col: str = "doc_id",
                      labels: list[str] | None = None) -> DataFrame:
    """Adds original_band and relabels band by runs of the band's first letter within a document.

    Run k (1-based, restarting per document, in text order) gets the k-th label, clamped to the
    last. Windows are partitioned by document, so each task orders only its documents' rows.
    """
    w = Window.partitionBy(doc_col).orderBy("section_no", "item_no")
    letter = first_letter(F.col("band"))
    prev = F.lag(letter).over(w)
    flagged = models.withColumn("_new_run", (prev.isNull() | (letter != prev)).cast("int"))
    run = F.sum("_new_run").over(w.rowsBetween(Window.unboundedPreceding, 0))
    return (flagged.withColumn("original_band", F.col("band"))
            .withColumn("band", band_label(run, labels))
            .drop("_new_run"))


def category_id_of(category: Column) -> Column:
    """Category key of a document category letter; NULL for anything else."""
    expr = None
    for letter, cid in CAR_CATEGORY_IDS.items():
        expr = (F.when(category == letter, F.lit(cid)) if expr is None
                else expr.when(category == letter, F.lit(cid)))
    return expr.cast("int")


def valid_band(band: Column) -> Column:
    """The band when it is one of the nine emission bands, else NULL."""
    return F.when(band.isin(BANDS), band)


def car_entries(pages: DataFrame, profile: str = PIPELINE, doc_col: str = "doc_id",
                numbered: bool = True) -> DataFrame:
    """Parsed car entries before cleaning: car_id, doc, band (valid-or-NULL under pipeline,
    relabelled under notebook), car_model, category_id (NULL when unmapped). Without ``numbered``
    there is no car_id, and nothing is saved on the way."""
    check_profile(profile)
    text = assemble_for_profile(pages, profile, doc_col)
    models = extract_models(text, doc_col) if numbered else listed_models(text, doc_col)
    if profile == PIPELINE:
        models = models.withColumn("band", valid_band(F.col("band")))
    else:
        models = relabel_band_runs(models, doc_col)
    return models.select(*(["car_id"] if numbered else []), doc_col, "band", "car_model",
                         category_id_of(F.col("category")).alias("category_id"))


def car_reference(entries: DataFrame) -> DataFrame:
    """The car dimension: entries with a category key; ids, where there are any, keep their gaps."""
    ids = ["car_id"] if "car_id" in entries.columns else []
    return entries.filter(F.col("category_id").isNotNull()).select(*ids, "band", "car_model", "category_id")


def listed_cars(docs: DataFrame, *columns: str) -> DataFrame:
    """Cars that the documents list, for comparing names: ``columns`` of the document, band (NULL
    when not valid), car_model, category_id and the entry's position.

    A section's band is no part of its first name, and white space in names is single spaces, since
    names wrap over lines. Entries without a category are left out.
    """
    return listed_models(docs, *columns, strip_band=True).select(
        *columns, valid_band(F.col("band")).alias("band"), F.regexp_replace("car_model", SPACE_RUN, " ").alias("car_model"),
        category_id_of(F.col("category")).alias("category_id"), "section_no", "item_no").where("category_id is not null")


def car_history(docs: DataFrame) -> DataFrame:
    """Versions of each listed model over all documents (path, modification_time and text).

    Of a document that lists a model repeatedly the first entry counts. The documents of a model, by
    modification_time, then path, form a version as long as band and category_id stay the same;
    documents that do not list it do not matter. Returns car_model, version (from 1), band,
    category_id, valid_from, valid_to (start of the next version, NULL for the last) and documents.
    """
    listed = (listed_cars(docs, "path", "modification_time").groupBy("path", "modification_time", "car_model")
              .agg(F.min_by(F.struct("band", "category_id"), F.struct("section_no", "item_no")).alias("is"))
              .select("path", "modification_time", "car_model", "is.band", "is.category_id"))
    runs = number_runs(listed, ["car_model"], ["modification_time", "path"], ["band", "category_id"], "version")
    versions = materialize(runs.groupBy("car_model", "version").agg(
        F.min("band").alias("band"), F.min("category_id").alias("category_id"),
        F.min("modification_time").alias("valid_from"), F.count(F.lit(1)).alias("documents")))
    # A join, not a window over a model: one model may have very many versions.
    later = versions.select("car_model", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    return versions.join(later, ["car_model", "version"], "left").select(
        "car_model", "version", "band", "category_id", "valid_from", "valid_to", "documents")


def page_sequence_check(pages: DataFrame, doc_col: str = "doc_id") -> DataFrame:
    """Per document: rows, distinct pages, largest page, gaps, repeats, NULL and blank pages.

    Flags are computed before any shuffle, so texts never cross it. Both levels aggregate
    partially before shuffling, so a document with a large share of all pages still spreads
    its rows over many tasks.
    """
    flags = pages.select(
        doc_col, "page_no", F.col("text").isNull().cast("int").alias("is_null"),
        (F.col("text").isNotNull() & (F.regexp_replace("text", SPACE_RUN, "") == ""))
        .cast("int").alias("is_blank"))
    per_page = (flags.groupBy(doc_col, "page_no")
                .agg(F.count(F.lit(1)).alias("n"), F.max("is_null").alias("is_null"),
                     F.max("is_blank").alias("is_blank")))
    agg = per_page.groupBy(doc_col).agg(
        F.sum("n").alias("page_rows"),
        F.count(F.lit(1)).alias("pages"),
        F.max("page_no").alias("max_page"),
        F.sum(F.when((F.col("page_no") >= 1), 1).otherwise(0)).alias("_in_range"),
        F.sum("is_null").cast("long").alias("null_pages"),
        F.sum("is_blank").cast("long").alias("blank_pages"))
    return agg.select(
        doc_col, F.col("page_rows").cast("long"), F.col("pages").cast("long"),
        F.col("max_page").cast("int"),
        F.greatest(F.col("max_page") - F.col("_in_range"), F.lit(0)).cast("long").alias("missing_pages"),
        (F.col("page_rows") - F.col("pages")).cast("long").alias("repeated_rows"),
        "null_pages", "blank_pages")


def documents_without_models(docs: DataFrame, doc_col: str = "doc_id") -> DataFrame:
    """Documents that yield no car model, with reason 'no_section' or 'no_model'."""
    sections = sections_of(F.col("text"))
    models = models_of(entries_of(sections))
    return (docs.select(doc_col, F.size(sections).alias("n_sections"), F.size(models).alias("n_models"))
            .filter(F.col("n_models") == 0)
            .select(doc_col, F.when(F.col("n_sections") == 0, F.lit("no_section"))
                    .otherwise(F.lit("no_model")).alias("reason")))


__all__ = ["NOTEBOOK", "PIPELINE", "assemble_documents", "assemble_for_profile", "car_entries",
           "car_history", "car_reference", "category_id_of", "document_sections", "documents_without_models",
           "entries_of", "extract_models", "listed_cars", "listed_models", "models_of", "page_sequence_check",
           "relabel_band_runs", "section_items", "sections_of"]
