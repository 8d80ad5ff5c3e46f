"""Column expressions that encode flight rows as topic messages and decode them again.

A message is one UTF-8 JSON object with the 27 upper-case flight keys.  Decoding
tells apart an absent key, an explicit null and a value of the wrong type, which a
plain ``from_json`` cannot do: the payload is parsed into a ``VARIANT`` and the
JSON type of each of the four fields the speed layer uses is inspected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.numeric import nan_to_null
from tarmac.schemas import FLIGHT_COLUMNS, FLIGHT_FIELDS

# The bare JSON token NaN, which Python writes for a float NaN, with all that stands before it since
# the last one.  Quoted strings are read as a whole, so text inside them stays as it is.
_NAN_TOKEN = r'\G((?:[^"N]++|"(?:[^"\\]++|\\.)*+"|N(?!aN))*+)(?<![-\w.])NaN(?![\w.])'

# What stands for such a token in the parsed payload: a number, and none that a flight has.
_NAN_NUMBER = "7.7e-300"

# Appended to the payload inside an array so that trailing content makes it invalid.
_SENTINEL = "\\u0000"

_NUMBER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def encode_flight(cols: list[str] | None = None) -> Column:
    """One flight row as UTF-8 JSON bytes: every key present, null written as null, NaN as null."""
    fields = []
    for name, dtype in FLIGHT_FIELDS:
        if cols is not None and name not in cols:
            continue
        c = F.col(name)
        if dtype.typeName() in ("double", "float"):
            c = nan_to_null(c)
        fields.append(c.alias(name))
    json = F.to_json(F.struct(*fields), {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"})
    return F.encode(json, "UTF-8")


def _kind(v: Column) -> Column:
    """JSON kind of a variant value: null (absent key), 'null', 'string', 'number' or 'other'."""
    t = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(t == "VOID", "null")
        .when(t == "STRING", "string")
        .when(t.isin(*_NUMBER_KINDS) | t.startswith("DECIMAL"), "number")
        .otherwise("other")
    )


def with_decoded_message(df: DataFrame, value: str = "value") -> DataFrame:
    """Add the decoded fields of the raw message bytes in column ``value``.

    Added columns: ``reason`` (null when the message decodes, else 'null_value',
    'bad_utf8', 'bad_json' or 'bad_type', the first that applies), ``ok``, and the four
    fields ``ORIGIN`` (exactly as written), ``ARR_DELAY``, ``DEP_DELAY`` (NaN or absent
    give null) and ``CANCELLED`` (absent gives 0.0, explicit null stays null), plus
    ``FL_DATE`` (a date, null unless written as yyyy-MM-dd); all are null when the
    message is not ok.

    Of a repeated key the last value counts, as in most parsers; the session setting for it
    is switched on here.  Each step is its own projection so that the payload is parsed once
    per message.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    raw = F.col(value)
    keys = ("ORIGIN", "ARR_DELAY", "DEP_DELAY", "CANCELLED")
    text = F.try_validate_utf8(raw.cast("string"))
    wrapped = F.concat(F.lit("["), text, F.lit(f',"{_SENTINEL}"]'))
    step1 = df.withColumns(
        {
            "_text_ok": text.isNotNull(),
            # Once the payload parses, it is an object exactly when it starts with a brace.
            "_is_object": F.coalesce(text.rlike(r"^\s*\{"), F.lit(False)),
            "_parsed": F.coalesce(
                F.try_parse_json(wrapped),
                F.try_parse_json(F.regexp_replace(wrapped, _NAN_TOKEN, f"$1 {_NAN_NUMBER}")),
            ),
        }
    )
    step2 = step1.withColumns(
        {
            "_one": F.coalesce(
                (F.try_variant_get("_parsed", "$[1]", "string") == F.lit("\u0000"))
                & F.try_variant_get("_parsed", "$[2]", "variant").isNull(),
                F.lit(False),
            ),
            "_obj": F.try_variant_get("_parsed", "$[0]", "variant"),
        }
    )
    step3 = step2.withColumns(
        {f"_v_{k}": F.try_variant_get("_obj", f"$.{k}", "variant") for k in keys}
    )
    step4 = step3.withColumns({f"_k_{k}": F.coalesce(_kind(F.col(f"_v_{k}")), F.lit("absent")) for k in keys})
    types_ok = F.col("_k_ORIGIN").isin("absent", "null", "string")
    for k in keys[1:]:
        types_ok = types_ok & F.col(f"_k_{k}").isin("absent", "null", "number")
    reason = (
        F.when(raw.isNull(), "null_value")
        .when(~F.col("_text_ok"), "bad_utf8")
        .when(~(F.col("_one") & F.col("_is_object")), "bad_json")
        .when(~types_ok, "bad_type")
    )
    step5 = step4.withColumn("reason", reason).withColumn("ok", F.col("reason").isNull())

    def number(k: str) -> Column:
        value = F.when(F.col(f"_k_{k}") == "number", F.try_variant_get(f"_v_{k}", "$", "double"))
        return nan_to_null(F.when(value != float(_NAN_NUMBER), value))

    ok = F.col("ok")
    step6 = step5.withColumns(
        {
            "ORIGIN": F.when(ok & (F.col("_k_ORIGIN") == "string"), F.try_variant_get("_v_ORIGIN", "$", "string")),
            "ARR_DELAY": F.when(ok, number("ARR_DELAY")),
            "DEP_DELAY": F.when(ok, number("DEP_DELAY")),
            "CANCELLED": F.when(ok, F.when(F.col("_k_CANCELLED") == "absent", F.lit(0.0)).otherwise(number("CANCELLED"))),
            # The flight date, for lateness audits; null unless a yyyy-MM-dd string.
            "FL_DATE": F.when(ok, F.try_to_date(F.try_variant_get("_obj", "$.FL_DATE", "string"), "yyyy-MM-dd")),
        }
    )
    return step6.drop("_text_ok", "_parsed", "_one", "_obj", "_is_object", *[f"_{p}_{k}" for p in "vk" for k in keys])


def decode_flight(value: str | Column = "value") -> Column:
    """Decode a message back into all 27 typed flight columns (a struct); the inverse of encode_flight."""
    raw = F.col(value) if isinstance(value, str) else value
    ddl = ", ".join(f"{n} {t.simpleString()}" for n, t in FLIGHT_FIELDS)
    return F.from_json(raw.cast("string"), ddl, {"dateFormat": "yyyy-MM-dd"})


__all__ = ["encode_flight", "with_decoded_message", "decode_flight", "FLIGHT_COLUMNS"]
