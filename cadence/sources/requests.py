"""Raw API request bodies parsed into typed request rows.

A usable body, blanks around it ignored, is exactly one JSON object. Each
known key becomes a STRING column: strings unescaped and kept exactly,
numbers and booleans in their JSON spelling, nested values as JSON text,
and NULL when the key is absent or JSON null. Other keys are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cadence.schemas import REQUEST_FIELDS

BODY_SCHEMA = StructType([StructField(k, StringType(), True) for k in REQUEST_FIELDS])

# From the end of one match to the next bare number: other text, and whole strings.
BARE_NUMBER = r'\G((?:[^"\d-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?\d[\d.eE+-]*+)'

# Quarantine reasons.
NULL_BODY, EMPTY_BODY, NOT_AN_OBJECT = "null_body", "empty_body", "not_a_json_object"


def parse_requests(api_requests: DataFrame, with_keys: bool = False) -> DataFrame:
    """Every request with ``body_ok``, a ``reason`` when not, and the typed fields.

    ``with_keys`` adds ``keys``, the keys of a usable body: a key that is JSON
    null is among them, an absent one is not.
    """
    body = F.regexp_replace(F.col("body"), r"^\s+|\s+$", "")
    is_object = F.coalesce(
        (F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1)
        & F.json_object_keys(body).isNotNull() & F.try_parse_json(body).isNotNull(), F.lit(False)
    )
    reason = (
        F.when(F.col("body").isNull(), F.lit(NULL_BODY))
        .when(body == "", F.lit(EMPTY_BODY))
        .when(~is_object, F.lit(NOT_AN_OBJECT))
    )
    # The body is parsed into struct columns; the fields are then read from them
    # instead of parsing the text once per field. Quoted first, numbers keep
    # their spelling; nested values come from the text as it is.
    quoted = F.regexp_replace(body, BARE_NUMBER, '$1"$2"')
    parsed = api_requests.select(
        "request_id", "received_at", "endpoint", is_object.alias("body_ok"), reason.alias("reason"),
        F.when(is_object, F.from_json(body, BODY_SCHEMA)).alias("_plain"),
        F.when(is_object, F.from_json(quoted, BODY_SCHEMA)).alias("_fields"),
        *([F.when(is_object, F.json_object_keys(body)).alias("keys")] if with_keys else []),
    )
    return parsed.select(
        "request_id", "received_at", "endpoint", "body_ok", "reason",
        *[F.when(F.col(f"_plain.{k}").rlike(r"^[\[{]"), F.col(f"_plain.{k}")).otherwise(F.col(f"_fields.{k}")).alias(k)
          for k in REQUEST_FIELDS],
        *(["keys"] if with_keys else []),
    )


def ingest_requests(api_requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed requests, quarantine) from raw bodies; retries stay separate rows."""
    parsed = parse_requests(api_requests)
    typed = parsed.filter("body_ok").select("request_id", "received_at", "endpoint", *REQUEST_FIELDS)
    quarantine = parsed.filter(~F.col("body_ok")).select("request_id", "received_at", "endpoint", "reason")
    return typed, quarantine
