"""Entries of documents that are larger than one task: each page is cut by itself.

Sections, entries and parentheticals run across pages, so a page needs to know a few characters of its
surroundings: whether a ')' stands before it, which parenthesis comes after it, and the band whose
section it continues. These are carried from page to page (``sequence.carry``); the texts stay in their
tasks. Only entries that a page break cuts are put together again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from permitlake.functions import category_of, drop_leading_band, model_name, split_entries, split_sections, strip_space
from permitlake.functions.text import BAND_CODE
from permitlake.operators.sequence import RANGE, carry, exclusive_running_sum, in_ranges
from permitlake.session import materialize


def cut_pages(pages: DataFrame, doc_col: str = "doc_id", partitions: int | None = None) -> DataFrame:
    """The pieces of every page, one row for each: ``doc_col``, page_no, section (0: before the first
    marker), band, entry (numbers the entries of a document from 0), opens (whether the entry is its
    section's first) and piece.

    An entry that runs over pages has a piece on each. Copies of a page count once, NULL text as ''.
    """
    whole = (pages.where("page_no is not null").groupBy(doc_col, "page_no")
             .agg(F.min(F.coalesce("text", F.lit(""))).alias("text")))
    order = ["page_no"]
    ends = in_ranges(whole, [doc_col, "page_no"], partitions).withColumns({
        "closed": F.nullif(F.right(F.regexp_replace("text", r"(?U)\s+\z", ""), F.lit(1)), F.lit("")),
        "paren": F.nullif(F.regexp_extract("text", "[()]", 0), F.lit(""))})
    near = carry(ends, [doc_col], order, last=("closed",), following=("paren",))
    before = F.when(F.col("closed_before") == ")", F.lit(")")).otherwise(F.lit(""))
    after = F.coalesce("paren_after", F.lit(""))
    # Between its neighbours' parentheses a page is cut as it would be inside the whole text.
    sections = F.transform(split_sections(F.concat(before, "text", after)), lambda s, k: F.struct(
        k.cast("long").alias("section"), F.when(k > 0, F.regexp_extract(strip_space(s), BAND_CODE, 1)).alias("band"),
        split_entries(s).alias("entries")))
    pieces = F.flatten(F.transform(sections, lambda s: F.transform(s["entries"], lambda e, n: F.struct(
        s["section"].alias("section"), ((s["section"] > 0) & (n == 0)).alias("opens"), s["band"].alias("band"),
        e.alias("piece")))))
    cut = materialize(near.select(RANGE, doc_col, "page_no", pieces.alias("pieces"),
                                  F.length(before).alias("lead"), F.length(after).alias("trail")))
    last = F.element_at("pieces", -1)
    cut = cut.select("*", (F.size("pieces") - 1).cast("long").alias("cuts"),
                     last["section"].alias("sections"), last["band"].alias("band"))
    placed = carry(cut, [doc_col], order, last=("band",), sums=("cuts", "sections"))
    at, piece = F.col("at"), F.col("p.piece")
    trimmed = F.when(at == 0, F.substring(piece, F.col("lead") + 1, F.length(piece))).otherwise(piece)
    trimmed = F.when(at == F.col("cuts"), F.left(trimmed, F.length(trimmed) - F.col("trail"))).otherwise(trimmed)
    return placed.select("*", F.posexplode("pieces").alias("at", "p")).select(
        doc_col, "page_no", (F.col("sections_before") + F.col("p.section")).alias("section"),
        F.coalesce("p.band", "band_before").alias("band"), (F.col("cuts_before") + at).alias("entry"),
        F.col("p.opens").alias("opens"), trimmed.alias("piece"))


def located_models(pages: DataFrame, doc_col: str = "doc_id", strip_band: bool = False,
                   partitions: int | None = None) -> DataFrame:
    """Car model records as ``documents.extract_models`` numbers them, with the pages they stand on.

    Columns: car_id, ``doc_col``, band, car_model, category, first_page and last_page, the pages of an
    entry's first and last character. Neither a document nor a section needs to fit into one task.
    """
    filled = F.when(F.col("piece").rlike(r"(?U)\S"), F.col("page_no"))
    entries = (cut_pages(pages, doc_col, partitions).where("section > 0").groupBy(doc_col, "entry")
               .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("page_no", "piece"))),
                                             lambda p: p["piece"]), "\n").alias("item"),
                    F.min(filled).alias("first_page"), F.max(filled).alias("last_page"),
                    F.max("opens").alias("opens"), F.min_by("band", "page_no").alias("band")))
    item = strip_space("item")
    if strip_band:
        item = F.when(F.col("opens"), drop_leading_band(item, F.col("band"))).otherwise(item)
    models = entries.withColumn("item", item).select(
        doc_col, "entry", "band", model_name("item").alias("car_model"), category_of("item").alias("category"),
        "first_page", "last_page", F.lit(1).alias("one")).where("car_model <> ''")
    return exclusive_running_sum(models, [doc_col, "entry"], "one", "earlier", partitions).select(
        (F.col("earlier") + 1).alias("car_id"), doc_col, "band", "car_model", "category", "first_page", "last_page")
