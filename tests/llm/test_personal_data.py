import hashlib
import re
import time

from cartlens.llm.personal_data import document_personal_data, find_personal_data

# All numbers and addresses here are made up for the tests.
TEXTS = [
    "mail a@b.co or c.d+e@f-g.example.org_x@y.z, not a@b or @c.d", "1.2.3.4.5.6.7.8 300.1.1.1 010.020.030.040 1.2.3",
    "card 4111 1111 1111 1111 and 4111-1111-1111-1112, 4111111111111111", "call +49 (30) 123-456.78) or +1 2 or +1234567890123456",
    "IBAN DE89 3704 0044 0532 0130 00 and DE88 3704 0044 0532 0130 00", "ssn 123-45-6789 but 123-45-6789 alone far away from any word that would tell us so",
    "\x01a@b.co\x01 é😀 z@y.xx", None, "", "a" * 30000 + " " + "1" * 30000 + "." * 500, "x@" + "y." * 20000 + "z", "1 " * 20000, "+" * 5000 + "1",
]


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain(text, short=False):
    text, found = text or "", []
    short = short or len(text) <= 9999  # the shorter patterns are slow on long runs
    checks = {
        "email": (r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+" if not short else r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)" if short else r"(?<![0-9])[0-9]+(\.[0-9]+){3}", lambda v: all(int(p) <= 255 for p in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 13 <= len(re.sub("[^0-9]", "", v)) <= 19 and luhn(re.sub("[^0-9]", "", v))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(re.sub("[^0-9]", "", v)) <= 15),
    }
    for kind, (pattern, check) in checks.items():
        found += [(kind, m.start(), m.end()) for m in re.finditer(pattern, text) if check(m[0])]
    return found


def digest(found):
    return hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in found).encode()).hexdigest()


def test_spans_match_plain_search(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    for row in find_personal_data(docs).collect():
        assert [(s.kind, s.start, s.end) for s in row.found if s.kind in ("email", "ip", "card", "phone")] == plain(TEXTS[row.doc_id]), row.doc_id


def test_texts_with_very_many_matches(spark):
    # Tables of made-up numbers and a made-up server log.
    texts = [" ; ".join(f"{i % 90 + 10}" for i in range(200_000)), "\n".join(f"10.{i % 300}.0.{i % 256} ok" for i in range(50_000)),
             ", ".join(f"{4000000000000000 + 7 * i}" for i in range(30_000))]
    began = time.monotonic()
    rows = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)).collect()
    assert time.monotonic() - began < 60
    for row in rows:
        assert [(s.kind, s.start, s.end) for s in row.found] == plain(texts[row.doc_id], short=True)


def test_checksums_and_context_decide_on_further_kinds(spark):
    docs = spark.createDataFrame([(4, TEXTS[4]), (5, TEXTS[5])], "doc_id long, text string")
    got = {r.doc_id: [TEXTS[r.doc_id][s.start:s.end] for s in r.found if s.kind in ("iban", "ssn")] for r in find_personal_data(docs).collect()}
    assert got[4] == ["DE89 3704 0044 0532 0130 00"]
    assert len(got[5]) >= 1


def test_documents(spark, tables):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()}
    for row in document_personal_data(spark, tables).collect():
        want = plain(texts[row.doc_id])
        assert row.base_sha256 == digest(want)
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(k == kind for k, _, _ in want) for kind in ("email", "ip", "card", "phone")]


def test_odd_rows(spark, odd_docs):
    rows = find_personal_data(odd_docs)
    assert rows.count() == odd_docs.count() and rows.where("found is null").count() == 0
    assert find_personal_data(odd_docs.limit(0)).count() == 0


def test_account_numbers_end_where_their_country_says(spark):
    # Published sample numbers, in sentences made up for this test.
    german, british, norwegian = "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32", "NO93 8601 1117 947"
    texts = {"DE89370400440532013000 EUR 500": ["DE89370400440532013000"], f"{german} BIC COBADEFF": [german],
             f"{german} {british} {norwegian} NOK 20": [german, british, norwegian], f"ROOM AB12 {german}": [german], f"{german}0": []}
    docs = spark.createDataFrame([(text,) for text in texts], "text string")
    assert {r.text: [r.text[s.start:s.end] for s in r.found if s.kind == "iban"] for r in find_personal_data(docs).collect()} == texts
