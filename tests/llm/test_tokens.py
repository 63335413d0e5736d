import os

import pytest
from conftest import ODD_TEXTS
from tokenizers import Tokenizer

from cartlens.llm.tokens import TokenCounter, count_tokens, document_token_counts

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR holds no byte_bpe_50k.json")


@pytest.fixture(scope="module")
def reference():
    tokenizer = Tokenizer.from_file(PATH)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


def test_chunks_splice_to_the_count_of_the_whole_text(reference):
    counter = TokenCounter(open(PATH, encoding="utf-8").read(), chunk=64, overlap=8)
    texts = ["the cat sat on the mat, " * 40, "x" * 700, "ab " * 10 + "y" * 300 + " end of it" * 20, "  \n\n " * 60,
             "before <|endoftext|> after " * 20, "été à la plage 中文字 😀 " * 30, "it's we'll " * 50, " " * 500 + "a", "1234567890" * 40 + " z"]
    assert [counter.count(t) for t in texts] == [reference(t) for t in texts]


@pytest.mark.parametrize("text", [" " * 2_000_000, "\n" * 1_500_000, "a" + " " * 1_200_000 + "word"], ids=["blanks", "breaks", "word"])
def test_very_long_runs_of_blanks(reference, text):
    assert TokenCounter(open(PATH, encoding="utf-8").read()).count(text) == reference(text)


def test_odd_rows(spark, odd_docs, reference):
    rows = count_tokens(odd_docs, open(PATH, encoding="utf-8").read()).collect()
    assert len(rows) == odd_docs.count()
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in rows if r.doc_id is not None}
    for i, text in enumerate(ODD_TEXTS):
        n = reference(text)
        assert got[i] == (len((text or "").encode()), n, n > 512)
    assert count_tokens(odd_docs.limit(0), open(PATH, encoding="utf-8").read()).count() == 0


def test_documents(spark, tables, reference):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    for row in document_token_counts(spark, tables).collect():
        assert row.n_tokens == reference(texts[row.doc_id])
