"""Token counts of whole documents under a byte-level BPE vocabulary.

Short texts are encoded in one call.  A huge text is encoded in overlapping
chunks, so memory is bounded by the chunk; neighbouring chunks are spliced at a
boundary that both encodings share and that the split rule proves stable.  When
an overlap holds no such boundary it is widened until one is found.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartlens.llm.batches import documents, pieces, raw_texts

#: How byte-level BPE vocabularies of this family split a text into words.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Here a word ends and the next begins, whatever surrounds them: no branch of
#: SPLIT_PATTERN passes from a non-blank to a blank.
_STABLE = re.compile(r"(?<=\S)[ \n]")


class TokenCounter:
    """Counts tokens as the tokenizer file defines them.

    ``definition`` is the text of a ``tokenizer.json`` with a byte-level BPE
    model.  Strings of its special tokens inside a text count as that one
    token, which is the default of the file's own library.
    """

    def __init__(self, definition: str, chunk: int = 1 << 16, overlap: int = 512):
        parsed = json.loads(definition)
        if parsed["model"]["type"] != "BPE" or parsed["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError("only byte-level BPE tokenizer files are supported")
        special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        # Printable bytes stand for themselves; the others for the characters from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(byte_of[c] for c in token): i
                 for token, i in parsed["model"]["vocab"].items() if token not in special}
        self._encoding = tiktoken.Encoding("documents", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                           special_tokens=special)
        self._bytes = np.zeros(self._encoding.max_token_value + 1, dtype=np.int64)
        for token, i in [*ranks.items(), *((k.encode(), v) for k, v in special.items())]:
            self._bytes[i] = len(token)
        self.chunk, self.overlap, self._definition = chunk, overlap, definition

    def encode(self, text: str) -> list[int]:
        return self._encoding.encode(text, allowed_special="all")

    def count(self, text: str) -> int:
        try:
            return len(self.encode(text)) if len(text) <= self.chunk else self._spliced(text)
        except ValueError:  # tiktoken gives up on blanks in a row by the hundred thousand
            return len(Tokenizer.from_str(self._definition).encode(text, add_special_tokens=False).ids)

    def _offsets(self, ids: list[int]) -> np.ndarray:
        """Byte offset at which each token starts, and the end of the last."""
        return np.concatenate([[0], np.cumsum(self._bytes[ids])])

    def _spliced(self, text: str) -> int:
        total, start, end = 0, 0, self.chunk
        ids = self.encode(text[:end])
        while end < len(text):
            width, found = self.overlap, None
            further = min(end + self.chunk, len(text))
            while found is None and width < end - start:
                after = self.encode(text[end - width:further])
                found = self._boundary(text, ids, start, after, end - width, end)
                width *= 2
            if found is None:  # no stable boundary in the whole chunk: let it grow
                end = min(2 * end - start, len(text))
                ids = self.encode(text[start:end])
                continue
            start, left, right = found
            total, ids, end = total + left, after[right:], further
        return total + len(ids)

    def _boundary(self, text, ids, start, after, after_start, end):
        """The first stable position from which both encodings give the same
        tokens up to the next stable position, with its token index in each."""
        spots = [after_start + m.start() for m in _STABLE.finditer(text[after_start:end])]
        if len(spots) < 2:
            return None
        old, new = self._offsets(ids), self._offsets(after)
        base = len(text[start:after_start].encode("utf-8", "surrogatepass"))
        places = [len(text[after_start:p].encode("utf-8", "surrogatepass")) for p in spots]
        for spot, at, then in zip(spots, places, places[1:]):
            i, i_end = np.searchsorted(old, [base + at, base + then])
            j, j_end = np.searchsorted(new, [at, then])
            if old[i] == base + at and new[j] == at and ids[i:i_end] == after[j:j_end]:
                return spot, int(i), int(j)
        return None


def count_tokens(docs: DataFrame, definition: str, limit: int = 512, id_col: str = "doc_id",
                 text_col: str = "text", chunk: int = 1 << 16, overlap: int = 512) -> DataFrame:
    """``(id, n_bytes, n_tokens, over_limit)`` for every row of ``docs``.

    A null text counts as empty: no bytes, no tokens.  Repeated rows each get a
    row; an empty table gives an empty result; other columns are not read.
    The tokenizer's definition travels with the job, so executors need no file.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(definition, chunk, overlap)
        for batch in pieces(batches, "text"):
            raw = raw_texts(batch, "text")
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array([len(r) for r in raw], pa.int64()),
                pa.array([counter.count(r.decode("utf-8", "replace")) for r in raw], pa.int64())],
                names=["id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, n_bytes long, n_tokens long"
    return (rows.mapInArrow(count, schema)
            .select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Size every document in tokens, and flag those over a 512-token context.
    ``tokenizer`` is a tokenizer.json; by default byte_bpe_50k.json in the
    folder that TOKENIZER_DIR names."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return count_tokens(documents(spark, data_dir), file.read())
