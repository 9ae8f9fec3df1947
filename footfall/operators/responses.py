"""Rainfall-service responses: validation, station lists and readings.

A response body is JSON text. It is *valid* when it parses and holds non-null
``data.stations`` and ``data.readings`` arrays; everything else is rejected
with a reason instead of being silently dropped. Parsing uses the declared
body schema (``from_json``) for the fields the jobs read; the variant type is
used only on rejected rows, to tell unparseable text apart and to read the
error code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from footfall.functions import time as tm
from footfall.sources.schemas import RESPONSE_BODY

_BODY_WITH_CORRUPT = T.StructType(
    RESPONSE_BODY.fields + [T.StructField("_corrupt", T.StringType())]
)

_INTEGRAL_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL\(\d+,\d+\)|DOUBLE|FLOAT)$"


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add the typed body ``_b`` and ``status`` (``valid``, ``unparseable`` or ``no_data``).

    The body is parsed once: ``from_json`` runs inside a one-element
    generator, which stops the optimizer from copying the parse into every
    filter that reads its fields. That parser forgives single quotes and text
    after the end, so a strict one tells whether the body is JSON at all.
    """
    parsed = responses.select(
        *responses.columns,
        F.inline(F.array(F.struct(
            F.from_json("body", _BODY_WITH_CORRUPT, {"columnNameOfCorruptRecord": "_corrupt"})
            .alias("_b")
        ))),
    )
    # A body followed by its own hash in one array: only a single complete value leaves the hash in second place.
    mark = F.xxhash64("body")
    wrapped = F.try_parse_json(F.concat(F.lit("["), "body", F.lit(","), mark.cast("string"), F.lit("]")))
    one = F.try_variant_get(wrapped, "$[1]", "bigint") == mark
    status = (
        F.when(F.col("body").isNotNull() & ~F.coalesce(one, F.lit(False)), F.lit("unparseable"))
        .when(
            F.col("_b.data").isNull()
            | F.col("_b.data.stations").isNull()
            | F.col("_b.data.readings").isNull(),
            F.lit("no_data"),
        )
        .otherwise(F.lit("valid"))
    )
    return parsed.withColumn("status", status)


def error_code(v: F.Column) -> F.Column:
    """The top-level ``code`` as a long when it is an integral number, else null."""
    code = F.try_variant_get(v, "$.code", "variant")
    numeric = F.schema_of_variant(code).rlike(_INTEGRAL_TYPES)
    as_double = F.try_variant_get(v, "$.code", "double")
    integral = numeric & (as_double == F.floor(as_double))
    return F.when(integral, F.try_variant_get(v, "$.code", "bigint"))


def rejects(responses: DataFrame) -> DataFrame:
    """One row per unusable response (repeats included), with the reason and error code."""
    p = parse_responses(responses)
    return p.filter(F.col("status") != "valid").select(
        "run_date", "requested_at",
        F.col("status").alias("reason"),
        error_code(F.try_parse_json("body")).alias("error_code"),
    )


def valid_responses(responses: DataFrame) -> DataFrame:
    """Valid responses with the typed body in ``_b``."""
    return parse_responses(responses).filter(F.col("status") == "valid").drop("status")


def listed_stations(valid: DataFrame) -> DataFrame:
    """Every station entry of every valid response with its 0-based list position."""
    return valid.select(
        "run_date", "requested_at",
        F.posexplode("_b.data.stations").alias("station_pos", "_s"),
    ).select(
        "run_date", "requested_at",
        F.col("station_pos").cast("long").alias("station_pos"),
        F.col("_s.id").alias("station_id"),
        F.col("_s.name").alias("station_name"),
        F.col("_s.location.latitude").alias("latitude"),
        F.col("_s.location.longitude").alias("longitude"),
    )


def last_station_lists(valid: DataFrame) -> DataFrame:
    """Per run date, the stations of the valid response(s) with the latest ``requested_at``.

    One row per distinct (station_id, station_name, latitude, longitude);
    ``station_pos`` is its smallest position in those lists.
    """
    latest = valid.groupBy("run_date").agg(F.max("requested_at").alias("requested_at"))
    last = valid.join(latest, ["run_date", "requested_at"], "left_semi")
    return (
        listed_stations(last)
        .groupBy("run_date", "station_id", "station_name", "latitude", "longitude")
        .agg(F.min("station_pos").alias("station_pos"))
        .select("run_date", "station_pos", "station_id", "station_name", "latitude", "longitude")
    )


def readings(valid: DataFrame) -> DataFrame:
    """Every ``data.readings[].data[]`` entry of valid responses as a long table.

    ``reading_ts`` is the parent reading's time as local wall time (null when
    absent or unparseable). Entries with null id or value are kept.
    """
    per_reading = valid.select(
        "run_date", "requested_at", F.explode("_b.data.readings").alias("_r")
    )
    return per_reading.select(
        "run_date", "requested_at",
        tm.parse_instant_text(F.col("_r.timestamp")).alias("reading_ts"),
        F.explode("_r.data").alias("_e"),
    ).select(
        "run_date", "requested_at",
        F.col("_e.stationId").alias("station_id"),
        "reading_ts",
        F.col("_e.value").alias("value"),
    )


def unlisted_station_entries(valid: DataFrame) -> DataFrame:
    """Reading entries whose station id is null or missing from the same body's station list."""
    ids = F.filter(F.transform("_b.data.stations", lambda s: s["id"]), lambda i: i.isNotNull())
    entries = valid.select(
        "run_date", ids.alias("_ids"), F.explode("_b.data.readings").alias("_r")
    ).select("run_date", "_ids", F.explode("_r.data").alias("_e"))
    sid = F.col("_e.stationId")
    listed = F.exists("_ids", lambda i: i == sid)
    return entries.filter(sid.isNull() | ~listed).select(
        "run_date", sid.alias("station_id")
    )
