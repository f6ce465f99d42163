"""Strict JSON decoding and lossless JSON encoding of message payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtide.functions.clock import ISO_FORMAT

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": ISO_FORMAT,
}


def to_payload(*columns: Column | str) -> Column:
    """Serialize the columns as a JSON object with explicit nulls and ISO 8601 UTC timestamps."""
    return F.to_json(F.struct(*columns), _JSON_WRITE_OPTIONS)


def with_parsed_body(messages: DataFrame, schema: str) -> DataFrame:
    """Parse ``payload`` against ``schema`` into a new ``body`` column.

    ``body`` is null unless the payload is exactly one well-formed JSON object. A field that is
    missing or has the wrong JSON type becomes null without affecting the other fields.
    """
    # from_json ignores anything after the first value. To reject trailing content, wrap the payload
    # in an array and append a sentinel holding its hash, which the payload cannot spoof.
    sentinel = F.hash("payload")
    wrapped_json = F.concat(
        F.lit("["), "payload", F.lit(',{"_seal":'), sentinel.cast("string"), F.lit("}]")
    )
    elements = F.from_json(
        wrapped_json, f"array<struct<{schema}, _seal int>>", _STRICT_JSON_OPTIONS
    )
    # The generator blocks predicate pushdown, so the JSON is parsed once, not once per predicate.
    parsed_df = messages.withColumn("_elements", F.explode(F.array(elements)))
    sentinel_matches = F.get("_elements", 1)["_seal"] == sentinel
    body = F.explode(F.array(F.when(sentinel_matches, F.get("_elements", 0))))
    return parsed_df.withColumn("body", body).drop("_elements")
