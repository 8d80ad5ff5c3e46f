"""Column expressions that parse one line of a delivered flight CSV file.

Lines are parsed by Spark expressions rather than by the CSV reader so that the
line number and file name survive, and so that a malformed line is rejected the
same way whichever columns a query later selects (the CSV reader's
``DROPMALFORMED`` mode depends on column pruning).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.schemas import FLIGHT_FIELDS, FLIGHT_HEADER

# One CSV field preceded by its comma: a double-quoted field with "" as an escaped quote, or
# anything up to the next comma.  The line is prefixed with a comma, so every field has one.
# The quantifiers are possessive: a field of any length is read without backtracking, and where
# the quoting is broken the field is the plain text up to the next comma.
CSV_FIELD = r',("(?:[^"]++|"")*+"(?=,|$)|[^,]*+)'

# Accepted spellings of typed fields; surrounding spaces are not allowed.
INT_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

N_FIELDS = len(FLIGHT_FIELDS)


def prepared_line(line: str | Column = "line") -> Column:
    """The line without one leading byte-order mark and one trailing carriage return."""
    c = F.col(line) if isinstance(line, str) else line
    no_bom = F.when(c.startswith("\ufeff"), c.substr(F.lit(2), F.length(c))).otherwise(c)
    return F.when(no_bom.endswith("\r"), no_bom.substr(F.lit(1), F.length(no_bom) - 1)).otherwise(no_bom)


def is_blank(prepared: Column) -> Column:
    return F.trim(prepared) == ""


def is_header(prepared: Column) -> Column:
    return prepared == F.lit(FLIGHT_HEADER)


def csv_fields(prepared: Column) -> Column:
    """The raw CSV fields of a line, quotes still in place."""
    return F.regexp_extract_all(F.concat(F.lit(","), prepared), F.lit(CSV_FIELD), 1)


def unquote(token: Column) -> Column:
    """A field without its surrounding double quotes, "" inside standing for one quote."""
    inner = token.substr(F.lit(2), F.length(token) - 2)
    whole = F.instr(F.replace(inner, F.lit('""'), F.lit("")), '"') == 0
    quoted = token.startswith('"') & token.endswith('"') & (F.length(token) >= 2) & whole
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(token)


def raw_fields(prepared: Column) -> Column:
    """The raw fields of a line, quotes still in place.

    A line without a double quote is split on commas; only a line with a quote goes
    through the quote-aware tokenizer, which gives the same fields for such lines.
    """
    return F.when(F.instr(prepared, '"') > 0, csv_fields(prepared)).otherwise(F.split(prepared, ",", -1))


# Characters a typed field may hold; a field made only of these parses as its type exactly
# when the cast succeeds (casts alone would also accept spaces, NaN, Infinity or 1d).
_INT_CHARS = "0123456789+-"
_DECIMAL_CHARS = "0123456789+-.eE"


def _only(chars: str, texts: list[Column]) -> Column:
    joined = F.concat_ws(",", *texts)
    return F.length(F.translate(joined, chars + ",", "")) == 0


def with_parsed_line(df: DataFrame, line: str = "line") -> DataFrame:
    """Add the parse of a raw line.

    Added columns: ``blank``, ``header``, ``field_count`` and ``well_formed``, plus the 27
    typed flight columns (null unless the line is well formed).  A line is well formed when
    it has exactly 27 fields and every non-empty field parses as its type (date yyyy-MM-dd,
    integer, decimal number; no surrounding spaces); empty fields are null.
    """
    prepared = df.withColumn("_prep", prepared_line(line))
    tokenized = prepared.withColumns(
        {"blank": is_blank(F.col("_prep")), "header": is_header(F.col("_prep")), "_tok": raw_fields(F.col("_prep"))}
    ).withColumn("field_count", F.size("_tok").cast("int"))
    texts = tokenized.withColumns({f"_t{i}": unquote(F.get(F.col("_tok"), i)) for i in range(N_FIELDS)})
    values, ints, decimals = {}, [], []
    for i, (name, dtype) in enumerate(FLIGHT_FIELDS):
        t, kind = F.col(f"_t{i}"), dtype.typeName()
        if kind == "date":
            v = F.when(t.rlike(DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))
        elif kind == "integer":
            v = t.try_cast("int")
            ints.append(t)
        elif kind == "double":
            v = t.try_cast("double")
            decimals.append(t)
        else:
            v = t
        values[f"_v{i}"] = F.when(t != "", v)
    typed = texts.withColumns(values)
    # Every non-empty typed field must have cast; the casts are evaluated once, above.
    ok = (F.col("field_count") == N_FIELDS) & _only(_INT_CHARS, ints) & _only(_DECIMAL_CHARS, decimals)
    for i, (_, dtype) in enumerate(FLIGHT_FIELDS):
        if dtype.typeName() in ("date", "integer", "double"):
            ok = ok & ((F.col(f"_t{i}") == "") | F.col(f"_v{i}").isNotNull())
    checked = typed.withColumn("well_formed", F.coalesce(ok, F.lit(False)))
    out = checked.withColumns(
        {name: F.when(F.col("well_formed"), F.col(f"_v{i}")).cast(dtype) for i, (name, dtype) in enumerate(FLIGHT_FIELDS)}
    )
    return out.drop("_prep", "_tok", *[f"_{p}{i}" for p in "tv" for i in range(N_FIELDS)])
