"""URL filtering by glob rules, all of them matched at once.

The rules' letters lie side by side in a row of 64-bit words (Shift-And).  One
step for each character of a URL moves the states of all patterns, and a whole
batch of URLs takes that step together.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.batches import pieces, raw_texts


@dataclass(frozen=True)
class UrlRule:
    """``name`` is reported; ``glob`` is matched against ``.host#path``, where
    ``*`` is any run of characters and ``?`` any one; # is in neither part."""
    name: str
    glob: str
    verdict: str


def site_rule(name: str, verdict: str) -> UrlRule:
    """A rule such as ``example.net/en/``: the host with all its subdomains,
    and every path that begins so."""
    host, slash, path = name.partition("/")
    return UrlRule(name, f"*.{host}#{slash}{path}*", verdict)


SITE_RULES = (site_rule("net/", "block"), site_rule("example.net/en/", "allow"),
              site_rule("example.com/de/", "block"), site_rule("org/fr/", "allow"))
#: Pages without prose, whatever the site.  They decide where no site rule does.
PAGE_RULES = tuple(UrlRule(glob, glob, "block") for glob in (
    "*#*.jpg", "*#*.png", "*#*.gif", "*#*.css", "*#*.js", "*#*.zip", "*#*.exe",
    "*#*/wp-login*", "*#*/cart/*", "*#*/checkout/*", "*.doubleclick.*#*"))


class GlobAutomaton:
    """Simulates all globs on many texts at the same time, byte by byte.

    A pattern of n letters takes n + 1 bits: its start and a state after each
    letter.  A state before ``*`` may stay as it is on any byte.
    """

    def __init__(self, globs: list[str]):
        bits, self.final = 0, []
        letters: list[tuple[int, int | None]] = []
        loops, starts = [], []
        for glob in globs:
            starts.append(bits)
            for byte in glob.encode():
                if byte == ord("*"):
                    loops.append(bits)
                else:
                    bits += 1
                    letters.append((bits, None if byte == ord("?") else byte))
            self.final.append(bits)
            bits += 1
        self.words = bits // 64 + 1
        self.start, self.loop = self._mask(starts), self._mask(loops)
        table = np.zeros((256, self.words), dtype=np.uint64)
        for bit, byte in letters:
            table[slice(None) if byte is None else byte, bit // 64] |= np.uint64(1 << bit % 64)
        self.table = table

    def _mask(self, bits: list[int]) -> np.ndarray:
        mask = np.zeros(self.words, dtype=np.uint64)
        for bit in bits:
            mask[bit // 64] |= np.uint64(1 << bit % 64)
        return mask

    def matches(self, texts: list[bytes]) -> np.ndarray:
        """A row for each text, a column for each glob: does it match as a whole?"""
        order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
        lengths = np.array([len(texts[i]) for i in order], dtype=np.int64)
        flat = np.frombuffer(b"".join(texts[i] for i in order), dtype=np.uint8)
        begins = np.concatenate([[0], np.cumsum(lengths)[:-1]]) if len(texts) else lengths
        state = np.tile(self.start, (len(texts), 1))
        for place in range(int(lengths[0]) if len(texts) else 0):
            alive = np.searchsorted(-lengths, -place)  # texts longer than `place` come first
            now = state[:alive]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:alive] = (moved & self.table[flat[begins[:alive] + place]]) | (now & self.loop)
        found = np.zeros((len(texts), len(self.final)), dtype=bool)
        for k, bit in enumerate(self.final):
            found[order, k] = (state[:, bit // 64] >> np.uint64(bit % 64)) & np.uint64(1) != 0
        return found


def split_url(url: F.Column) -> tuple[F.Column, F.Column]:
    """Host with A-Z in lower case, and path; both empty without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, site_rules: tuple[UrlRule, ...] = SITE_RULES, page_rules: tuple[UrlRule, ...] = PAGE_RULES,
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``(id, host, path, rule, verdict)`` for every row of ``pages``.

    The longest fitting site rule decides and is named.  Without one the rule
    is null and the page rules decide; what none of them blocks is allowed.
    A null URL, or one without ``://``, has an empty host and path, fits no
    site rule and is allowed.  Repeated rows each get a row.
    """
    sites = sorted(site_rules, key=lambda r: (-len(r.name), r.name))

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = GlobAutomaton([rule.glob for rule in (*sites, *page_rules)])
        for batch in pieces(batches, "canonical", max_rows=8192):
            found = automaton.matches(raw_texts(batch, "canonical"))
            rules, verdicts = [], []
            for row in found:
                site = next((rule for rule, hit in zip(sites, row) if hit), None)
                page = next((rule for rule, hit in zip(page_rules, row[len(sites):]) if hit), None)
                rules.append(site.name if site else None)
                verdicts.append((site or page).verdict if site or page else "allow")
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", "host", "path")), pa.array(rules, pa.string()),
                                              pa.array(verdicts, pa.string())], names=["id", "host", "path", "rule", "verdict"])

    host, path = split_url(F.col(url_col))
    rows = (pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
            .withColumn("canonical", F.concat(F.lit("."), "host", F.lit("#"), "path")))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, host string, path string, rule string, verdict string"
    return rows.mapInArrow(judge, schema).withColumnRenamed("id", id_col)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every crawled page by its URL."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))
