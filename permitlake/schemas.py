"""Declared schemas of the raw inputs and the warehouse tables, plus the category dimension."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw auction results, one row per round and vehicle class; every measure is raw text.
BID_RECORDS = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("month", T.StringType()),
    T.StructField("bidding_no", T.StringType()),
    T.StructField("vehicle_class", T.StringType()),
    T.StructField("quota", T.StringType()),
    T.StructField("bids_success", T.StringType()),
    T.StructField("bids_received", T.StringType()),
    T.StructField("premium", T.StringType()),
])

BID_FIELDS = ["month", "bidding_no", "vehicle_class", "quota", "bids_success", "bids_received",
              "premium"]
MEASURES = ["quota", "bids_success", "bids_received", "premium"]

# Landed response bodies of the results feed.
API_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("source_path", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# One feed record as declared by the feed: every field is read as text, so a JSON number keeps
# its literal digits and a nested object keeps its JSON text.
FEED_RECORD = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("month", T.StringType()),
    T.StructField("bidding_no", T.StringType()),
    T.StructField("vehicle_class", T.StringType()),
    T.StructField("quota", T.StringType()),
    T.StructField("bids_success", T.StringType()),
    T.StructField("bids_received", T.StringType()),
    T.StructField("premium", T.StringType()),
    T.StructField("remarks", T.StringType()),
    T.StructField("source", T.StructType([
        T.StructField("office", T.StringType()),
        T.StructField("batch", T.StringType()),
    ])),
])

# Pages of the reference documents.
DOC_PAGES = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("text", T.StringType()),
])

# Landed document files, as the binaryFile source gives them.
DOC_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

# Warehouse tables.
DATE_DIM = T.StructType([
    T.StructField("date_id", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("quarter", T.IntegerType()),
])

CATEGORY_DIM = T.StructType([
    T.StructField("category_id", T.IntegerType()),
    T.StructField("category_code", T.StringType()),
    T.StructField("description", T.StringType()),
])

CAR_REFERENCE = T.StructType([
    T.StructField("car_id", T.LongType()),
    T.StructField("band", T.StringType()),
    T.StructField("car_model", T.StringType()),
    T.StructField("category_id", T.IntegerType()),
])

# The permit categories that are reported, with their surrogate keys and descriptions.
CATEGORY_ROWS = [
    (1, "Category A", "Cars <= 1600cc & <= 130bhp"),
    (2, "Category B", "Cars > 1600cc or > 130bhp"),
    (3, "Category E", "Open Category (any car)"),
]
WANTED_CLASSES = [code for _, code, _ in CATEGORY_ROWS]

# Category letters found in documents and their category keys.
CAR_CATEGORY_IDS = {"A": 1, "B": 2}

# Table names of the warehouse star.
FACT_TABLE = "fact_monthly"
DATE_TABLE = "date_dim"
CATEGORY_TABLE = "category_dim"
CAR_TABLE = "car_reference"
STAR_TABLES = [DATE_TABLE, CATEGORY_TABLE, CAR_TABLE, FACT_TABLE]
