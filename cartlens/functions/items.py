"""Column expressions on item sets kept as sorted, duplicate-free arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator between items in a readable rule label.
LABEL_SEPARATOR = ", "
# Arrow between the two sides of a rule in its readable text.
RULE_ARROW = " → "


def label(items: Column) -> Column:
    """Readable label of an item set: items sorted by code point, joined by ', '."""
    return F.array_join(F.array_sort(items), LABEL_SEPARATOR)


def clean_item_set(items: Column) -> Column:
    """Basket items as a set: null elements dropped, repeats counted once, sorted."""
    return F.array_sort(F.array_distinct(F.filter(items, lambda x: x.isNotNull())))


def split_label(text: Column) -> Column:
    """Parse a comma-joined label into a sorted item array.

    Pieces are trimmed of blanks, empty pieces and repeats are dropped; case and
    Unicode form stay as written.
    """
    pieces = F.transform(F.split(text, ","), lambda x: F.trim(x))
    return F.array_sort(F.array_distinct(F.filter(pieces, lambda x: x != F.lit(""))))


def rule_text(antecedent_label: Column, consequent_label: Column) -> Column:
    return F.concat(antecedent_label, F.lit(RULE_ARROW), consequent_label)
