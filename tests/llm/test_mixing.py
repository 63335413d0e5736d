import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cartlens.llm.mixing import document_mix, mix_sources


def targets(sizes):
    """Share the total by weight; cap, and share the excess again."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    found, open_, left = {}, set(names), float(sum(sizes.values()))
    while open_:
        share = {s: left * weight[s] / sum(weight[t] for t in open_) for s in open_}
        over = {s for s in open_ if share[s] > 3 * sizes[s]}
        if not over:
            return found | share
        found |= {s: 3.0 * sizes[s] for s in over}
        left -= sum(found[s] for s in over)
        open_ -= over
    return found


def check(rows, docs):
    sizes, taken = defaultdict(int), defaultdict(int)
    for _, text, source in docs:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    want = targets(sizes)
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
        assert 0 <= r.taken <= 3 * r.size
        taken[r.source] += r.taken
    for source, target in want.items():
        assert abs(taken[source] - target) <= 1 + sum(d[2] == source for d in docs) * (len(docs) != len({d[0] for d in docs}))


def test_documents_meet_their_sources_targets(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "source")
    check(mix_sources(docs).collect(), [tuple(r) for r in docs.collect()])
    assert sorted(document_mix(spark, tables).collect()) == sorted(document_mix(spark, tables).collect())


def test_small_sources_are_capped_and_take_whole_passes_first(spark):
    docs = [(i, "w " * 10, "big") for i in range(100)] + [(100 + i, "w " * (i + 1), "tiny") for i in range(3)] + [(200, "w " * 40, None)]
    rows = mix_sources(spark.createDataFrame(docs, "doc_id long, text string, source string")).collect()
    check(rows, docs)
    assert all(r.taken == 3 * r.size for r in rows if r.source == "tiny")
    assert all(r.taken in (0, 10) or r.source != "big" for r in rows) or sum(r.taken not in (0, 10) for r in rows if r.source == "big") == 1


def test_odd_rows(spark, odd_docs):
    rows = mix_sources(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert all(r.taken == 0 for r in rows if not (r.text or "").strip())
    assert mix_sources(odd_docs.limit(0)).count() == 0
    assert mix_sources(odd_docs.where("text = ''")).agg(F.sum("taken")).first()[0] == 0


def test_heavier_documents_come_first(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, F.repeat(F.lit("w "), F.lit(200))).otherwise("w").alias("text"),
                                    F.when(F.col("id") < 3000, "a").otherwise("b").alias("source"))
    rates = {r.size: r.rate for r in mix_sources(docs).where("source = 'a'").groupBy("size").agg(F.avg((F.col("taken") > 0).cast("int")).alias("rate")).collect()}
    assert rates[200] > 2 * rates[1] > 0
