"""Landed results-feed responses: envelope validation, record flattening and schema profiling.

Each body is parsed once into a VARIANT; the envelope checks, the declared record schema and the
key profiles are all read from that value inside the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from permitlake.functions import get_path, json_type, parse_json_text, starts_as_object
from permitlake.schemas import BID_FIELDS, FEED_RECORD
from permitlake.session import materialize

OK = "ok"
STATUSES = ("ok", "empty", "no_records", "failed", "corrupt")

_RECORDS_PATH = "$.result.records"
_OBJECT = "map<string,variant>"
# Each bare number of a JSON text ($2) with the strings and marks before it ($1). What is no JSON
# number ends the matching, stays bare and so still fails to parse.
_BARE_NUMBER = (r'\G((?:[^"0-9\-]++|"(?:[^"\\]++|\\.)*+")*+)'
                r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+\-]?[0-9]++)?)(?=\s*[,}\]])")


def parse_bodies(responses: DataFrame, literal_numbers: bool = True) -> DataFrame:
    """Adds ``doc``: the body as a VARIANT when it is one complete JSON object, else NULL.

    With ``literal_numbers`` every number becomes a string of its text in the body, so that 10.50
    and 1E2 stay as they were sent; without it numbers keep their type.

    The parser stops after one value, so the body is parsed as the first of two array elements:
    whatever follows the object then breaks the array or adds to it. An object that repeats a key is
    not accepted.
    """
    body = F.regexp_replace("body", _BARE_NUMBER, '$1"$2"') if literal_numbers else F.col("body")
    framed = F.when(starts_as_object("body"),
                    parse_json_text(F.concat(F.lit("["), body, F.lit(',"end"]'))))
    whole = (get_path("_framed", "$[1]", "string") == "end") & get_path("_framed", "$[2]").isNull()
    return (responses.withColumn("_framed", framed)
            .withColumn("doc", F.when(whole, get_path("_framed", "$[0]"))).drop("_framed"))


def classify(parsed: DataFrame) -> DataFrame:
    """Adds ``status``, ``records`` (array<variant> or NULL) and ``record_count``.

    'corrupt': NULL body or not one complete JSON object; 'failed': top-level success is not the
    JSON value true; 'no_records': result absent or not an object, or records absent, null or not
    an array; 'empty': records is []; 'ok' otherwise. The HTTP status is not consulted.
    All columns come from one projection, so the body is parsed once per row.
    """
    doc = F.col("doc")
    success = get_path(doc, "$.success")
    success_true = F.coalesce((F.schema_of_variant(success) == "BOOLEAN")
                              & success.try_cast("boolean"), F.lit(False))
    records = get_path(doc, _RECORDS_PATH, "array<variant>")
    status = (F.when(doc.isNull(), F.lit("corrupt"))
              .when(~success_true, F.lit("failed"))
              .when(records.isNull(), F.lit("no_records"))
              .when(F.size(records) == 0, F.lit("empty"))
              .otherwise(F.lit(OK)))
    return parsed.select("*", records.alias("records"), status.alias("status"),
                         F.when(status == OK, F.size(records)).otherwise(F.lit(0)).cast("int")
                         .alias("record_count"))


def response_status(responses: DataFrame) -> DataFrame:
    """One row per response: response_id, status, record_count."""
    return classify(parse_bodies(responses, literal_numbers=False)).select(
        "response_id", "status", "record_count")


def explode_records(classified: DataFrame, require_ok: bool = True) -> DataFrame:
    """One row per element of result.records, typed by the declared record schema.

    With ``require_ok`` only 'ok' responses count; otherwise every complete object with a
    records array does, whatever its success value.
    Columns: response_id, record_pos (1-based), record_id, the seven bid fields, remarks,
    source_office, source_batch.
    """
    # A conditional array instead of a filter: a filter would be pushed below the parse and
    # repeat it.
    usable = (F.when(F.col("status") == OK, F.col("records")) if require_ok
              else F.col("records"))
    rec = F.try_variant_get(F.col("rec"), "$", FEED_RECORD.simpleString())
    return (classified.select("response_id", F.posexplode(usable).alias("pos", "rec"))
            .select("response_id", (F.col("pos") + F.lit(1)).cast("int").alias("record_pos"),
                    rec.alias("r"))
            .select("response_id", "record_pos",
                    F.col("r._id").try_cast("bigint").alias("record_id"),
                    *[F.col(f"r.{f}").alias(f) for f in BID_FIELDS],
                    F.col("r.remarks").alias("remarks"),
                    F.col("r.source.office").alias("source_office"),
                    F.col("r.source.batch").alias("source_batch")))


def flatten_records(responses: DataFrame, require_ok: bool = True) -> DataFrame:
    """Flattened records of the usable responses (see ``explode_records``)."""
    return explode_records(classify(parse_bodies(responses)), require_ok)


RAW_BID_COLUMNS = ["response_id", "record_pos", "record_id", *BID_FIELDS]


def raw_bids(records: DataFrame) -> DataFrame:
    """Flattened records in the raw bids layout, every occurrence kept."""
    return records.select(*RAW_BID_COLUMNS)


def as_bid_records(records: DataFrame) -> DataFrame:
    """Flattened records taken as raw bid rounds (record_id and the seven fields)."""
    return records.select("record_id", *BID_FIELDS)


def rejected_responses(classified: DataFrame) -> DataFrame:
    """Responses that are not 'ok', with their status, for the rejected table."""
    return (classified.filter(F.col("status") != OK)
            .select("response_id", "source_path", "fetched_at", "landed_at", "http_status",
                    "status"))


def key_inventory(responses: DataFrame) -> DataFrame:
    """(level, key, occurrences) over complete JSON object bodies.

    envelope: top-level keys, counted per response; result: keys of an object result, counted per
    response; record: keys of the objects in a result.records array, counted per record object.
    Each body is parsed once and all its keys leave in one array.
    """
    def tagged(level, keys):
        return F.transform(F.coalesce(keys, F.array().cast("array<string>")),
                           lambda k: F.struct(F.lit(level).alias("level"), k.alias("key")))

    doc = F.col("doc")
    records = F.coalesce(get_path(doc, _RECORDS_PATH, "array<variant>"),
                         F.array().cast("array<variant>"))
    record_keys = F.flatten(F.transform(
        records, lambda r: tagged("record", F.map_keys(F.try_variant_get(r, "$", _OBJECT)))))
    keys = F.concat(tagged("envelope", F.map_keys(get_path(doc, "$", _OBJECT))),
                    tagged("result", F.map_keys(get_path(doc, "$.result", _OBJECT))),
                    record_keys)
    return (parse_bodies(responses, literal_numbers=False).select(F.inline(keys))
            .groupBy("level", "key").agg(F.count(F.lit(1)).alias("occurrences")))


def record_field_types(responses: DataFrame) -> DataFrame:
    """(field, json_type, occurrences): how often each record field arrives with each JSON type."""
    parsed = parse_bodies(responses, literal_numbers=False)
    fields = (parsed.select(F.explode(get_path("doc", _RECORDS_PATH, "array<variant>")).alias("rec"))
              .select(F.explode(get_path("rec", "$", _OBJECT)).alias("field", "value")))
    return (fields.groupBy("field", json_type("value").alias("json_type"))
            .agg(F.count(F.lit(1)).alias("occurrences")))


def record_repeats(records: DataFrame) -> DataFrame:
    """Record ids served more than once: occurrences, distinct responses, and whether all copies
    agree on the seven bid fields (NULL equal only to NULL).

    The fields are compared by two 64-bit hashes, so that a task holds a few numbers for each record
    and not its texts. Hashing skips NULLs; where they are is hashed as well.
    """
    nulls = [F.col(c).isNull() for c in BID_FIELDS]
    hashes = {f"_{seed}": F.xxhash64(F.lit(seed), *nulls, *BID_FIELDS) for seed in (1, 2)}
    served = (records.select("record_id", "response_id", *(h.alias(c) for c, h in hashes.items()))
              .groupBy("record_id", "response_id")
              .agg(F.count(F.lit(1)).alias("n"), *(f(c).alias(f"{f.__name__}{c}") for c in hashes for f in (F.min, F.max))))
    same = [F.min(f"min{c}") == F.max(f"max{c}") for c in hashes]
    return (served.groupBy("record_id")
            .agg(F.sum("n").alias("occurrences"), F.count("response_id").alias("responses"),
                 (same[0] & same[1]).alias("identical"))
            .filter(F.col("occurrences") > 1))


def read_response_files(spark, path: str, glob: str | None = None) -> DataFrame:
    """Landed response files (one JSON body per file) as rows of the landed-responses layout.

    Each file is read whole; source_path and landed_at come from the file's metadata and
    response_id is a stable 64-bit hash of the path. fetched_at and http_status are not known from
    a file alone and are NULL.
    """
    reader = spark.read
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.text(path, wholetext=True)
    return files.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("response_id"),
        F.col("_metadata.file_path").alias("source_path"),
        F.lit(None).cast("timestamp").alias("fetched_at"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.lit(None).cast("int").alias("http_status"),
        F.col("value").alias("body"))


# The largest whole number of 18 digits, the longest that a paging number may have.
_LARGEST_PAGING_NUMBER = 10**18 - 1


def paging(responses: DataFrame) -> DataFrame:
    """What each usable page says of its place in the feed: resource_id, start, stop (not included)
    and total, for responses that are 'ok' or 'empty'.

    Responses whose offset or total is not a JSON number of 1 to 18 bare digits are left out. A
    resource_id that is not a JSON string is NULL.
    """
    def number(name):
        value = get_path("doc", f"$.result.{name}")
        plain = F.when(F.schema_of_variant(value) == "BIGINT", get_path(value, "$", "long"))
        return F.when(plain.between(0, _LARGEST_PAGING_NUMBER), plain).alias(name)

    resource = get_path("doc", "$.result.resource_id")
    # Saved before anything is filtered: a filter would be pushed below the parse and repeat it.
    pages = materialize(classify(parse_bodies(responses, literal_numbers=False)).select(
        "status", F.when(F.schema_of_variant(resource) == "STRING", get_path(resource, "$", "string")).alias("resource_id"),
        number("offset"), number("total"), "record_count",
        # '-0' has a sign, which the parsed number 0 no longer shows: such a body is read again as text.
        F.when(F.col("body").rlike(r"-0\s*[,}]"), F.col("body")).alias("body"))).where(F.col("status").isin(OK, "empty"))
    unsigned = [F.coalesce(get_path("doc", f"$.result.{name}", "string") != "-0", F.lit(True)) for name in ("offset", "total")]
    return (parse_bodies(pages).where("offset is not null and total is not null").where(unsigned[0] & unsigned[1])
            .select("resource_id", F.col("offset").alias("start"),
                    (F.col("offset") + F.col("record_count")).alias("stop"), "total"))


def schema_history(responses: DataFrame) -> DataFrame:
    """How the records' fields change between the months in which responses landed.

    Returns landing_month (YYYYMM), field (parent.child for nested ones), types (the JSON types of its
    values, joined by ','), occurrences and change against the month before: 'new', 'types', 'same' or
    'gone'. NULL values do not count; arrays are not entered; months without record objects are skipped.

    Objects are opened level by level, and only nested objects are carried to the next one.
    """
    month = F.date_format("landed_at", "yyyyMM").cast("int").alias("landing_month")
    records = classify(parse_bodies(responses, literal_numbers=False)).select(
        month, F.explode(F.when(F.col("status") == OK, F.col("records"))).alias("value"))
    objects = materialize(records.where(json_type("value") == "object").select("landing_month", F.lit("").alias("parent"), "value"))
    # One row for each month: the window over them is bounded by the calendar.
    months = objects.select("landing_month").distinct().withColumn(
        "place", F.row_number().over(Window.orderBy("landing_month")))
    levels = []
    while not objects.isEmpty():
        fields = objects.select("landing_month", "parent", F.explode(get_path("value", "$", _OBJECT)).alias("key", "value")).select(
            "landing_month", F.concat("parent", "key").alias("field"), "value", json_type("value").alias("type"))
        levels.append(fields.where("type <> 'null'").groupBy("landing_month", "field", "type").agg(F.count(F.lit(1)).alias("n")))
        objects = materialize(fields.where("type = 'object'").select(
            "landing_month", F.concat("field", F.lit(".")).alias("parent"), "value"))
    if not levels:
        return objects.selectExpr("landing_month", "parent field", "parent types", "0L occurrences", "parent change")
    counted = materialize(reduce(DataFrame.unionByName, levels).groupBy("landing_month", "field").agg(
        F.array_join(F.array_sort(F.collect_set("type")), ",").alias("types"), F.sum("n").alias("occurrences"))
        .join(F.broadcast(months), "landing_month"))
    before = counted.select("field", (F.col("place") + 1).alias("place"), F.col("types").alias("types_before"))
    change = (F.when(F.col("types_before").isNull(), "new").when(F.col("types").isNull(), "gone")
              .when(F.col("types") != F.col("types_before"), "types").otherwise("same"))
    return (counted.drop("landing_month").join(before, ["field", "place"], "full").join(F.broadcast(months), "place")
            .select("landing_month", "field", "types", F.coalesce("occurrences", F.lit(0)).alias("occurrences"), change.alias("change")))
