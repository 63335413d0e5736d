"""Loading transactions from CSV files with a header."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.sources.feed import TRANSACTION_SCHEMA


def read_transactions_csv(spark: SparkSession, path: str) -> DataFrame:
    """Transactions in the declared ten columns from all CSV files at ``path``.

    Columns are found by their names in each file's header, in any order.  Text
    stays exact, line breaks and outer blanks included; an empty field is null,
    and so is a value that isn't of its column's type.  A missing path raises
    FileNotFoundError, a file without the header ValueError.
    """
    names = [name for name, _ in TRANSACTION_SCHEMA]
    try:
        lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            raise FileNotFoundError(f"no CSV files at {path}") from err
        raise
    fields = F.transform(F.split("value", ","), lambda f: F.regexp_replace(f, r'^[﻿" ]+|[" \r]+$', ""))
    # Few lines hold the first name at all, so only these are split.
    is_header = F.col("value").contains(names[0]) & (F.array_sort(fields) == F.array(*(F.lit(n) for n in sorted(names))))
    headers = (lines.groupBy("file").agg(F.max(F.when(is_header, F.array_join(fields, ","))).alias("header"))
               .groupBy("header").agg(F.collect_list("file").alias("files")).collect())
    loaded = spark.createDataFrame([], ", ".join(f"{name} string" for name in names))
    for header, files in headers:
        if header is None:
            raise ValueError(f"no header with the columns {', '.join(names)} in {len(files)} files, such as {files[0]}")
        part = (spark.read.schema(", ".join(f"{name} string" for name in header.split(",")))
                .csv(path if len(headers) == 1 else files, header=True, multiLine=True, quote='"', escape='"', enforceSchema=True,
                     ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False))
        loaded = part if len(headers) == 1 else loaded.unionByName(part)
    return loaded.select(*(F.when(F.col(name) != "", F.col(name)).try_cast(kind).alias(name) for name, kind in TRANSACTION_SCHEMA))
