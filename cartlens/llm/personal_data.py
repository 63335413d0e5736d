"""Personal data in texts: patterns propose spans, checksums confirm them, and
words nearby adjust their score.  Everything is a column expression."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.batches import documents

#: Put around matches.  The patterns match neither of the two; a text's own
#: marks are replaced by the other, which keeps all positions.
_MARK, _OTHER = "\x01", "\x02"
_CONTEXT = 40
#: Pieces of a text whose places are summed up together; even, so that each block starts outside of a match.
_BLOCK = 256


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """The check sum of payment cards: every second digit from the right counts
    twice, and the sum of all digits is a multiple of ten."""
    def add(total: Column, place: Column) -> Column:
        doubled = F.substring(digits, -place, F.lit(1)).cast("int") * F.when(place % 2 == 0, 2).otherwise(1)
        return total + F.when(doubled > 9, doubled - 9).otherwise(doubled)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def mod_97(value: Column) -> Column:
    """The check of bank account numbers: the first four characters moved to
    the end, letters read as 10 to 35, the number leaves 1 when divided by 97."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))

    def add(rest: Column, place: Column) -> Column:
        code = F.ascii(F.substring(moved, place, F.lit(1)))
        return F.when(code < 58, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)
    return F.aggregate(F.sequence(F.lit(1), F.length(moved)), F.lit(0), add) == 1


def _between(n: Column, low: int, high: int) -> Column:
    return (n >= low) & (n <= high)


def _card(value: Column) -> Column:
    return _between(F.length(_digits(value)), 13, 19) & luhn(_digits(value))


#: Characters of an account number after its country and two check digits.
_ACCOUNT_LENGTHS = {
    11: "NO", 12: "BE", 14: "DK FI FK FO GL NL SD", 15: "MK SI", 16: "AT BA EE KZ LT LU MN XK", 17: "CH HR LI LV",
    18: "BG BH CR DE GB GE IE ME RS VA", 19: "AE GI IL IQ OM SO TL", 20: "AD CZ ES MD PK RO SA SE SK TN VG",
    21: "AO CV GW LY MZ PT ST", 22: "DZ IR IS TR", 23: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    24: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 25: "BR EG PS QA UA", 26: "JO KW MU YE", 27: "MT SC", 28: "LC", 29: "RU",
}
_ACCOUNT = "|".join(f"(?:{'|'.join(countries.split())})[0-9]{{2}}(?: ?[A-Z0-9]){{{n}}}" for n, countries in _ACCOUNT_LENGTHS.items())


@dataclass(frozen=True)
class Kind:
    """``score`` is that of a confirmed match; a word of ``context`` in the 40
    characters before it adds ``boost``.  Spans below a half are dropped."""
    name: str
    pattern: str
    confirm: Callable[[Column], Column]
    context: str
    score: float = 0.6
    boost: float = 0.3


# A match starts where a run of its characters starts, or right after the match
# before (\G).  With possessive repeats, each pattern reads a text in linear time.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda v: F.lit(True), "mail|contact|write to"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda v: F.forall(F.split(v, r"\."), lambda part: part.cast("double") <= 255), "ip|address|host|server"),
    # Shorter runs of digits can't be a card and aren't worth a mark.
    Kind("card", r"[0-9](?:[ -]?[0-9]){12,}+", _card, "card|visa|credit|payment"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda v: _between(F.length(_digits(v)), 9, 15), "phone|call|tel|mobile|fax"),
    Kind("iban", rf"(?<![A-Za-z0-9])(?:{_ACCOUNT})(?![A-Za-z0-9])", mod_97, "iban|account|bank"),
    # Its digits have no checksum, so only the words before it tell.
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
         lambda v: ~v.rlike(r"^(000|666|9)|-00-|-0000$"), "ssn|social security", 0.3, 0.5),
)
BASE_KINDS = ("email", "ip", "card", "phone")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often it is named."""
    return F.transform(F.array(value), use)[0]


def _running_sums(numbers: Column) -> Column:
    """0 and the sum up to each number.  Each step copies the list, so lists must be short."""
    return F.aggregate(numbers, F.array(F.lit(0)), lambda sums, n: F.concat(sums, F.array(F.element_at(sums, -1) + n)))


def find_spans(text: Column, kind: Kind) -> Column:
    """The confirmed spans of one kind: array of (kind, start, end, score), in
    characters, end exclusive.  Matches don't overlap, the leftmost first.

    The marked text is split into what lies outside and inside of matches, in turn.
    Places are summed up within blocks of pieces, and each block is then moved by
    the length of those before it, so the time grows with the number of matches.
    """
    marked = F.regexp_replace(F.replace(text, F.lit(_MARK), F.lit(_OTHER)), kind.pattern, f"{_MARK}$0{_MARK}")
    none = F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>")

    def match(block: Column, places: Column, i: Column) -> Column:
        before = F.lower(F.right(F.get(block, i - 1), F.lit(_CONTEXT)))
        score = F.lit(kind.score) + F.when(before.rlike(rf"\b({kind.context})"), kind.boost).otherwise(0.0)
        return F.struct(F.lit(kind.name).alias("kind"), F.get(places, i).alias("start"), F.get(places, i + 1).alias("end"), score.alias("score"))

    def in_block(block: Column) -> Column:
        inside = F.filter(F.sequence(F.lit(0), F.size(block) - 1), lambda i: (i % 2 == 1) & kind.confirm(F.get(block, i)))
        return _let(_running_sums(F.transform(block, F.length)), lambda places: F.struct(
            F.element_at(places, -1).alias("length"),
            F.filter(F.transform(inside, lambda i: match(block, places, i)), lambda m: m["score"] >= 0.5).alias("found")))

    def moved(block: Column, by: Column) -> Column:
        return F.transform(block["found"], lambda m: F.struct(m["kind"].alias("kind"), (m["start"] + by).alias("start"), (m["end"] + by).alias("end"), m["score"].alias("score")))

    blocks = _let(F.split(marked, _MARK, -1), lambda pieces: F.transform(
        F.sequence(F.lit(1), F.size(pieces), F.lit(_BLOCK)), lambda at: _let(F.slice(pieces, at, F.lit(_BLOCK)), in_block)))
    found = _let(blocks, lambda own: F.flatten(F.zip_with(
        own, F.slice(_running_sums(F.transform(own, lambda block: block["length"])), F.lit(1), F.size(own)), moved)))
    return F.when(text.rlike(kind.pattern), found).otherwise(none)


def find_personal_data(docs: DataFrame, kinds: tuple[Kind, ...] = KINDS, text_col: str = "text", found_col: str = "found") -> DataFrame:
    """``docs`` with an array of all spans, by kind as listed, then by start.

    Kinds are searched independently, so spans of different kinds may overlap.
    Null and empty texts have an empty array.  Rows and other columns stay.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    by_kind = [f"_{kind.name}" for kind in kinds]
    marked = docs.select("*", *(find_spans(text, kind).alias(name) for kind, name in zip(kinds, by_kind)))
    return marked.withColumn(found_col, F.concat(*by_kind)).drop(*by_kind)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the personal data in every document.  ``base_sha256``
    fingerprints the spans of the four basic kinds, to compare runs by."""
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    of = lambda *names: F.filter("found", lambda s: s["kind"].isin(*names))
    found = find_personal_data(documents(spark, data_dir).select("doc_id", "text")).select("doc_id", "found")
    return found.select("doc_id", *(F.size(of(name)).cast("long").alias(f"n_{name}") for name in BASE_KINDS),
                        F.sha2(written(of(*BASE_KINDS)), 256).alias("base_sha256"), written(F.col("found")).alias("spans"),
                        F.transform("found", lambda s: s["score"]).alias("scores"))
