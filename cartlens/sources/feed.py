"""Parsing CSV export lines into typed transactions, with a quarantine.

Each line is split on commas outside double quotes; every field is trimmed
of blanks and then unquoted ("" inside quotes is one quote).  A data line is
valid when it has exactly ten fields and every non-empty field parses to its
declared type; empty fields are null.  Nothing is inferred: the schema is
declared here.  All parsing is built-in column expressions, so it runs in
whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The ten columns of an export line, in file order, with their types.
TRANSACTION_SCHEMA = [
    ("order_id", "bigint"), ("user_id", "bigint"), ("product_id", "bigint"),
    ("product_name", "string"), ("product_category", "string"), ("quantity", "bigint"),
    ("item_price", "decimal(18,4)"), ("order_timestamp", "timestamp_ntz"),
    ("days_since_last_order", "int"), ("is_reorder", "boolean"),
]
TRANSACTION_DDL = ", ".join(f"{name} {dtype}" for name, dtype in TRANSACTION_SCHEMA)

_BYTE_ORDER_MARK = "﻿"
_FIELD_END = "\uffff"  # a noncharacter, which no text holds
_INTEGER = r"^[+-]?[0-9]+$"
_PLAIN_DECIMAL = r"^[0-9]+(\.[0-9]+)?$"
_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _unquote(field: Column) -> Column:
    trimmed = F.trim(field)
    quoted = trimmed.startswith('"') & trimmed.endswith('"') & (F.length(trimmed) >= 2)
    inner = F.substring(trimmed, F.lit(2), F.length(trimmed) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(trimmed)


def _split_fields(line: Column) -> Column:
    """Split at the commas that have an even number of quotes after them.  The
    pieces between quotes are looked at once each, however many there are."""
    def join(pieces: Column) -> Column:
        outside = lambda i: (F.size(pieces) - 1 - i) % 2 == 0
        return F.array_join(F.transform(pieces, lambda piece, i: F.when(
            outside(i), F.replace(piece, F.lit(","), F.lit(_FIELD_END))).otherwise(piece)), '"')

    # Inside a one-element array the pieces are made once, not once for each piece.
    marked = F.transform(F.array(F.split(line, '"')), join)[0]
    return F.when(line.contains('"'), F.split(marked, _FIELD_END)).otherwise(F.split(line, ","))


def _typed(dtype: str, raw: Column) -> Column:
    """The field parsed to ``dtype``, or null when it does not parse."""
    if dtype in ("bigint", "int"):
        return F.when(raw.rlike(_INTEGER), raw.try_cast(dtype))
    if dtype.startswith("decimal"):
        return F.when(raw.rlike(_PLAIN_DECIMAL), raw.try_cast(dtype))
    if dtype == "timestamp_ntz":
        text = F.regexp_replace(raw, "T", " ")
        parts = [F.substring(text, pos, n).cast("int") for pos, n in ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2))]
        value = F.when(raw.rlike(_DATE_TIME), F.try_make_timestamp_ntz(*parts))
        # A real date-time round-trips to the same text (no rolled-over seconds).
        return F.when(F.date_format(value, "yyyy-MM-dd HH:mm:ss") == text, value)
    if dtype == "boolean":
        lowered = F.lower(raw)
        return F.when(lowered.isin("1", "true"), F.lit(True)).when(lowered.isin("0", "false"), F.lit(False))
    return raw.cast(dtype)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse raw lines ``(file_name, line_no, line)``: each data line with its
    transaction in ``row``, or with the ``reason`` why it has none.

    Line 1 of every file is the header; it and lines empty after trimming are
    skipped.
    """
    text = F.when(F.col("line_no") == 1, F.regexp_replace("line", "^" + _BYTE_ORDER_MARK, "")).otherwise(F.col("line"))
    data = (lines.withColumn("_text", text)
            .where((F.col("line_no") != 1) & (F.trim(F.col("_text")) != ""))
            .withColumn("_fields", _split_fields(F.col("_text"))))
    # Three projections, each referring to the previous one's columns: the
    # unquoted fields, their typed values, then the row and its reason.  Kept
    # apart, every field is unquoted and parsed once and the generated code
    # of each stage stays small enough to compile.
    n = len(TRANSACTION_SCHEMA)
    unquoted = data.select("file_name", "line_no", "line", F.size("_fields").alias("_n"),
                           *[_unquote(F.get(F.col("_fields"), i)).alias(f"_raw{i}") for i in range(n)])
    typed = unquoted.select(
        "file_name", "line_no", "line", "_n",
        *[(F.col(f"_raw{i}") == "").alias(f"_empty{i}") for i in range(n)],
        *[_typed(dtype, F.col(f"_raw{i}")).alias(f"_val{i}") for i, (_, dtype) in enumerate(TRANSACTION_SCHEMA)])
    values = [F.when(F.col(f"_empty{i}"), F.lit(None).cast(dtype)).otherwise(F.col(f"_val{i}")).alias(name)
              for i, (name, dtype) in enumerate(TRANSACTION_SCHEMA)]
    checks = [F.when(~(F.col(f"_empty{i}") | F.col(f"_val{i}").isNotNull()), F.lit(f"bad_{name}"))
              for i, (name, _) in enumerate(TRANSACTION_SCHEMA)]
    count_ok = F.col("_n") == n
    reason = F.when(~count_ok, F.concat(F.lit("field_count_"), F.col("_n").cast("string"))) \
        .otherwise(F.coalesce(*checks))
    return typed.select("file_name", "line_no", "line", F.when(count_ok, F.struct(*values)).alias("row"),
                        reason.alias("reason"))


def split_parsed(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(transactions, quarantine) of parsed lines.  Store the parsed lines first:
    over a plan that still has to parse, both outputs would parse every line, and
    Spark would move their filters into the parsing."""
    good = parsed.where(F.col("reason").isNull()).select("file_name", "line_no", "row.*")
    bad = parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    return good, bad
