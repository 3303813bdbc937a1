"""Landed HTTP responses: de-duplication, success test, failures, decoding and schema discovery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsflow.functions.parsing import is_json_object
from obsflow.schemas import BODY_FIELDS

# Failure reasons, in the order they are tested.
FAILURE_REASONS = ("no_city", "no_response", "http_status", "bad_body")


# Raw columns, in lower case, that ingestion sets itself.
SET_BY_INGESTION = {"city", "response_id", "ingestion_source", "ingestion_timestamp", "ingestion_date", "fetched_at"}


def column_for(field: str) -> str:
    """The raw column of a top-level body field: its name, with ``body_`` before one that
    ingestion sets itself."""
    return f"body_{field}" if field.lower() in SET_BY_INGESTION else field


def dedup_responses(responses: DataFrame) -> DataFrame:
    """One row per response_id (rows sharing an id are copies of one landed attempt)."""
    return responses.dropDuplicates(["response_id"])


def is_success() -> Column:
    """A usable fetch: HTTP 200, a requested city, and a body that is a JSON object."""
    return (
        F.coalesce(F.col("status") == 200, F.lit(False))
        & F.col("city").isNotNull()
        & is_json_object("body")
    )


def failure_reason() -> Column:
    return (
        F.when(F.col("city").isNull(), "no_city")
        .when(F.col("status").isNull(), "no_response")
        .when(F.col("status") != 200, "http_status")
        .when(~is_json_object("body"), "bad_body")
    )


def successful_responses(responses: DataFrame) -> DataFrame:
    return dedup_responses(responses).where(is_success())


def isolate_failures(responses: DataFrame) -> DataFrame:
    """Every distinct failed attempt with the first reason that applies."""
    return with_reason(dedup_responses(responses))


def with_reason(attempts: DataFrame) -> DataFrame:
    """The failed ones of distinct attempts, each with the first reason that applies."""
    return (
        attempts.withColumn("reason", failure_reason())
        .where(F.col("reason").isNotNull())
        .select("response_id", "location_id", "city", "status", "error", "fetched_at", "reason")
    )


def decode_bodies(successes: DataFrame, extra_fields: T.StructType | None = None) -> DataFrame:
    """Decode JSON bodies with the declared body schema (plus ``extra_fields``).

    Fields whose names differ only in case feed one column, since column names ignore case:
    the first of them that is not null. Numbers decode to double or bigint whether written as integers or fractions; the
    two nested objects decode to string maps that keep every key. The requested city
    is carried from the response and never taken from the body.
    """
    fields = list(BODY_FIELDS.fields) + (list(extra_fields.fields) if extra_fields else [])
    # Whole numbers may be written as 18000.0, which only reads as a fraction.
    kinds = [T.DoubleType() if isinstance(f.dataType, T.LongType) else f.dataType for f in fields]
    schema = T.StructType([T.StructField(f.name, kind) for f, kind in zip(fields, kinds)])
    numbered = T.StructType([T.StructField(f"f{i}", kind) for i, kind in enumerate(kinds)])
    decoded = successes.select(
        "response_id", "city", "fetched_at", F.from_json("body", schema).cast(numbered).alias("b")
    )
    columns: dict[str, tuple[T.StructField, list[Column]]] = {}
    for i, f in enumerate(fields):
        columns.setdefault(column_for(f.name).lower(), (f, []))[1].append(F.col(f"b.f{i}"))
    return decoded.select("response_id", "city", "fetched_at", *[
        F.coalesce(*values).try_cast(f.dataType).alias(column_for(f.name), metadata=f.metadata) for f, values in columns.values()])


def decode_payloads(responses: DataFrame) -> DataFrame:
    """Successful responses as raw-shaped rows keyed by response_id."""
    d = decode_bodies(successful_responses(responses))
    return d.select(
        "response_id", "city", "latitude", "longitude", "elevation", "generationtime_ms",
        "utc_offset_seconds", "timezone", "timezone_abbreviation", "current", "current_units",
        F.col("fetched_at").alias("ingestion_timestamp"),
    )


def _kind(value: Column) -> Column:
    t = F.schema_of_variant(value)
    return (
        F.when(t.startswith("OBJECT"), "object")
        .when(t.rlike("^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"), "number")
        .when(t == "STRING", "string")
        .when(t == "BOOLEAN", "boolean")
        .when(t == "VOID", "null")
        .otherwise("other")
    )


def infer_payload_schema(responses: DataFrame) -> DataFrame:
    """Every top-level field of successful bodies, its value kind, how many bodies carry it
    and when it was first seen. Kinds are combined per field with a partial aggregate."""
    ok = dedup_responses(responses).where(
        F.coalesce(F.col("status") == 200, F.lit(False)) & is_json_object("body")
    )
    return body_field_kinds(ok)


def body_field_kinds(bodies: DataFrame) -> DataFrame:
    """Field, kind, bodies and first_seen over rows whose ``body`` is a JSON object
    (already de-duplicated and checked by the caller)."""
    entries = bodies.select(
        "fetched_at", F.explode(F.from_json("body", "map<string,variant>")).alias("field", "value")
    )
    kinds = entries.select("field", "fetched_at", _kind(F.col("value")).alias("kind"))
    per = kinds.groupBy("field").agg(
        F.count(F.lit(1)).alias("bodies"),
        F.min("fetched_at").alias("first_seen"),
        F.collect_set(F.when(F.col("kind") != "null", F.col("kind"))).alias("kinds"),
    )
    kind = (
        F.when(F.size("kinds") == 0, "null")
        .when((F.size("kinds") == 1) & (F.col("kinds")[0] != "other"), F.col("kinds")[0])
        .otherwise("mixed")
    )
    return per.select("field", kind.alias("kind"), "bodies", "first_seen")


# Spark type for a discovered field of each kind.
KIND_TYPES = {
    "number": T.DoubleType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "object": T.MapType(T.StringType(), T.StringType()),
    "mixed": T.StringType(),
}

# The kinds each declared body field may take.
DECLARED_KINDS = {
    "double": {"number", "null"},
    "bigint": {"number", "null"},
    "string": {"string", "null"},
    "map<string,string>": {"object", "null"},
}
