"""Exporting formatted rules as CSV and reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.operators.mining import METRIC_COLUMNS

# Header of an exported rule file, in column order; two names keep their spaces.
EXPORT_HEADER = [
    "antecedents", "consequents", "antecedent support", "consequent support", "support", "confidence",
    "lift", "representativity", "leverage", "conviction", "zhangs_metric", "jaccard", "certainty",
    "kulczynski",
]
_COLUMNS = ["antecedents", "consequents", *METRIC_COLUMNS]
_READ_SCHEMA = ", ".join(f"`{h}` {'string' if i < 2 else 'double'}" for i, h in enumerate(EXPORT_HEADER))


def write_rules_csv(formatted: DataFrame, path: str) -> None:
    """Write formatted rules (labels and rounded metrics) as one CSV file with a
    header, replacing earlier content.  The rule set is bounded by the rule
    limit, so one output file is fine; an empty set writes a header-only file.
    Values holding a comma or quote are quoted with doubled quotes."""
    ordered = formatted.orderBy("rank") if "rank" in formatted.columns else formatted
    out = ordered.select(*[F.col(c).alias(h) for c, h in zip(_COLUMNS, EXPORT_HEADER)])
    (out.coalesce(1).write.mode("overwrite")
     .option("header", True).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_rules_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported rule file back with the declared schema; Infinity reads as +Infinity."""
    raw = (spark.read.schema(_READ_SCHEMA).option("header", True).option("quote", '"').option("escape", '"')
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .option("enforceSchema", False).csv(path))
    return raw.select(*[F.col(f"`{h}`").alias(c) for h, c in zip(EXPORT_HEADER, _COLUMNS)])

