"""The whole run: landed feed responses and document files to a checked, loaded star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from permitlake.operators import documents as docs
from permitlake.operators.bids import PIPELINE, check_profile
from permitlake.operators.star import build_bid_star, fact_for_load
from permitlake.plans.warehouse import Warehouse, load_star
from permitlake.schemas import CAR_TABLE, CATEGORY_TABLE, DATE_TABLE, FACT_TABLE
from permitlake.session import concurrently, materialize
from permitlake.sources import files as file_src
from permitlake.sources import responses as feed


class EmptySourceError(RuntimeError):
    """A source yielded nothing, so the run stopped before writing."""


def build_star(bids: DataFrame, pages: DataFrame, profile: str = PIPELINE,
               doc_col: str = "doc_id") -> dict[str, DataFrame]:
    """The four warehouse tables from raw rounds and document pages, typed for loading.

    The fact and the car table are saved once; the dimensions derive from saved or literal rows,
    so checking and loading the star never re-reads the raw inputs.
    """
    check_profile(profile)
    bid_star, cars = concurrently(
        lambda: build_bid_star(bids, profile, stage=True),
        lambda: materialize(docs.car_reference(docs.car_entries(pages, profile, doc_col))))
    return {DATE_TABLE: bid_star["date_dim"], CATEGORY_TABLE: bid_star["category_dim"],
            CAR_TABLE: cars, FACT_TABLE: fact_for_load(bid_star["fact"], profile)}


def staged_sources(responses: DataFrame, files: DataFrame, profile: str = PIPELINE):
    """Parses both sources once and saves them as Parquet under the checkpoint folder.

    Returns (classified responses, raw bids, extracted pages). Raises ``EmptySourceError`` when no
    response gives a record or no file gives a page.
    """
    def stage_feed():
        classified = materialize(feed.classify(feed.parse_bodies(responses)).select(
            "response_id", "source_path", "fetched_at", "landed_at", "http_status", "status",
            "records"))
        return classified, materialize(feed.raw_bids(feed.explode_records(
            classified, require_ok=(profile == PIPELINE))))

    # The two sources are independent: they are parsed and saved side by side.
    (classified, bids), pages = concurrently(
        stage_feed, lambda: materialize(file_src.extract_pages(files)))
    if bids.isEmpty():
        raise EmptySourceError("no usable response with records; nothing written")
    if file_src.readable_pages(pages).isEmpty():
        raise EmptySourceError("no document file yielded a page; nothing written")
    return classified, bids, pages


def full_refresh(responses: DataFrame, files: DataFrame, warehouse: Warehouse,
                 rejects: Warehouse | None = None, profile: str = PIPELINE) -> DataFrame:
    """Extract, transform and load in one Spark application.

    Both sources are parsed and staged before anything is written; the star is checked and only
    then replaces the four warehouse tables. Documents are keyed and ordered by file path.
    Rejected responses and unreadable files go to ``rejects`` (when given) after the load.
    Returns (table_name, row_count) per warehouse table.
    """
    classified, bids, pages = staged_sources(responses, files, profile)
    star = build_star(feed.as_bid_records(bids), file_src.readable_pages(pages), profile,
                      doc_col="path")
    counts = load_star(star, warehouse, profile, stage=False)
    if rejects is not None:
        concurrently(
            lambda: rejects.replace("rejected_responses", feed.rejected_responses(classified)),
            lambda: rejects.replace("unreadable_files",
                                    pages.filter(F.col("error").isNotNull()).select("path", "error")))
    return counts
