"""Releases of the star: four tables that go live at one moment, with earlier releases kept."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permitlake.operators.documents import car_reference, category_id_of, extract_models, valid_band
from permitlake.operators.sequence import exclusive_running_sum
from permitlake.operators.star import category_dim, fact_for_load
from permitlake.plans.state import date_dim_from_state, fact_from_state, merge_state, partial_state
from permitlake.plans.warehouse import Warehouse, check_star
from permitlake.schemas import CAR_TABLE, CATEGORY_TABLE, DATE_TABLE, FACT_TABLE, STAR_TABLES
from permitlake.session import concurrently, materialize
from permitlake.sources.files import document_texts
from permitlake.sources.responses import as_bid_records, classify, explode_records, parse_bodies

_LOG = "year int, quarter int, folder string, published_at timestamp"


class Releases:
    """Star releases under one root. Each has a folder of its own that is never changed; what is live
    is decided by a log alone, which grows by one file for each release. A reader that asks for the
    live release once and takes all its tables from there never mixes two of them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def prepare(self) -> Warehouse:
        """A new folder for the tables of a release that is not live yet."""
        return Warehouse(self.spark, f"{self.root}/release-{uuid.uuid4().hex}")

    def publish(self, year: int, quarter: int, release: Warehouse) -> None:
        """Makes a finished release the one of its quarter: a single new file in the log."""
        row = self.spark.createDataFrame([(year, quarter, release.root.rsplit("/", 1)[1], None)], _LOG)
        row.withColumn("published_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{self.root}/log")

    def log(self) -> DataFrame:
        """All releases ever published: year, quarter, folder, published_at."""
        return self.spark.read.schema(_LOG).parquet(f"{self.root}/log")

    def live(self, year: int | None = None, quarter: int | None = None) -> Warehouse:
        """The tables of the newest quarter, or of the given one. Of a quarter published repeatedly the
        last counts, so publishing old quarters again never takes a newer one off."""
        log = self.log() if year is None else self.log().where((F.col("year") == year) & (F.col("quarter") == quarter))
        last = log.orderBy(F.desc("year"), F.desc("quarter"), F.desc("published_at")).first()
        if last is None:
            raise LookupError("no such release")
        return Warehouse(self.spark, f"{self.root}/{last['folder']}")


def _changes(now: Warehouse, before: Warehouse | None) -> list[tuple[str, int, int, int]]:
    """Table, rows, rows added and rows removed since ``before``, without surrogate keys."""
    def counted(name):
        def rows(warehouse, sign):
            table = warehouse.read(name).drop("fact_id", "car_id")
            if "average_premium_monthly" in table.columns:
                table = table.withColumn("average_premium_monthly", F.round("average_premium_monthly", 2))
            return table.withColumn("_sign", F.lit(sign))

        both = rows(now, 1) if before is None else rows(now, 1).unionByName(rows(before, -1))
        sums = both.groupBy(*[c for c in both.columns if c != "_sign"]).agg(
            F.sum("_sign").alias("change"), F.count_if(F.col("_sign") == 1).alias("n"))
        total = [F.coalesce(F.sum(c), F.lit(0)).cast("long") for c in (
            F.col("n"), F.greatest("change", F.lit(0)), F.greatest(-F.col("change"), F.lit(0)))]
        return sums.agg(*total).select(F.lit(name), "*")

    return [tuple(row) for row in reduce(DataFrame.union, map(counted, STAR_TABLES)).collect()]  # four rows


def _quarter_of(moment: str):
    """Year and quarter of a time as one number that orders them."""
    return F.year(moment) * 4 + F.quarter(moment) - 1


def publish_quarters(responses: DataFrame, files: DataFrame, releases: Releases) -> DataFrame:
    """One release for each calendar quarter in which a response landed, oldest first.

    A release holds what a full run over the responses landed and files modified by the end of its
    quarter gives. Feed and files are parsed once: rounds enter as monthly sums that are added to those
    of the quarter before, and listed cars are numbered anew by the sizes of their documents. The
    tables are written apart and checked there; only a release without violations is published. A
    quarter without any record or readable document so far, or with a violation, has none. When the
    job stops, the last published release stays live; running it again publishes all quarters anew.

    Returns year, quarter, table_name, row_count, and the rows added and removed since the release before.
    """
    spark = responses.sparkSession
    feed, cars, documents = concurrently(
        lambda: materialize(explode_records(classify(parse_bodies(responses))).join(
            responses.select("response_id", _quarter_of("landed_at").alias("landed")), "response_id")),
        lambda: materialize(extract_models(document_texts(files), "path")),
        lambda: materialize(document_texts(files).select("path", _quarter_of("modification_time").alias("changed"))))
    # Numbers of one document's cars follow each other: its first and their count are enough to renumber them.
    sizes = materialize(cars.groupBy("path").agg(F.min("car_id").alias("first"), F.count(F.lit(1)).alias("n")).join(documents, "path"))
    quarters = [q for (q,) in responses.select(_quarter_of("landed_at").alias("q")).distinct().orderBy("q").collect()]
    first_document = documents.agg(F.min("changed")).first()[0]
    state, before, report = None, None, []
    for q in quarters:
        new = partial_state(as_bid_records(feed.where(F.col("landed") == q)))
        state = materialize(new if state is None else merge_state(state, new))
        has_records = not feed.where(F.col("landed") <= q).isEmpty()
        if not has_records or first_document is None or first_document > q:
            continue
        offsets = exclusive_running_sum(sizes.where(F.col("changed") <= q), ["path"], "n", "offset").select("path", "first", "offset")
        listed = cars.join(offsets, "path").select(
            (F.col("car_id") - F.col("first") + F.col("offset") + 1).alias("car_id"), valid_band(F.col("band")).alias("band"),
            "car_model", category_id_of(F.col("category")).alias("category_id"))
        star = {DATE_TABLE: date_dim_from_state(state), CATEGORY_TABLE: category_dim(spark),
                CAR_TABLE: car_reference(listed), FACT_TABLE: fact_for_load(fact_from_state(state))}
        release = releases.prepare()
        concurrently(*[lambda name=name: release.replace(name, star[name]) for name in STAR_TABLES])
        if check_star({name: release.read(name) for name in STAR_TABLES}):
            continue
        releases.publish(q // 4, q % 4 + 1, release)
        report += [(q // 4, q % 4 + 1, *row) for row in _changes(release, before)]
        before = release
    return spark.createDataFrame(report, "year int, quarter int, table_name string, row_count long, added long, removed long")
