"""The corpus pipeline and the queries over a small stored table of made-up documents."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import corpus_pipeline
from claimwise.llm import queries


def test_pipeline_packs_what_every_stage_keeps(spark, docs, scratch):
    folder = f"{scratch}/pipeline"
    docs.write.parquet(f"{folder}/documents.parquet")
    kept = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, stage(spark, kept, folder)
        assert kept.columns == docs.columns
        assert {x.doc_id for x in kept.select("doc_id").collect()} <= {x.doc_id for x in before.select("doc_id").collect()}
    ids = {x.doc_id for x in kept.select("doc_id").collect()}
    sequences = defaultdict(list)
    for x in corpus_pipeline.run(spark, folder).collect():
        assert x.doc_id in ids
        sequences[x.sequence_id].append((x.offset, x.length))
    for pieces in sequences.values():
        ends = [0, *(a + b for a, b in sorted(pieces))]
        assert [a for a, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 4096


def test_queries_of_stored_documents(spark, docs, rows, scratch):
    folder = f"{scratch}/queries"
    docs.where("doc_id is not null").dropDuplicates(["doc_id"]).write.parquet(f"{folder}/documents.parquet")
    count = len({x[0] for x in rows if x[0] is not None})
    kept = {x.doc_id: x for x in queries.documents_without_repeats(spark, folder).collect()}
    texts = {x[0]: (x[1] or "").encode().split() for x in rows}
    whole = [k for k, x in kept.items() if not x.n_removed]
    assert len(kept) == count and whole
    assert all(kept[k].kept_sha256 == hashlib.sha256(b" ".join(texts[k])).hexdigest() for k in whole)
    near = queries.near_duplicate_documents(spark, folder).collect()
    assert len(near) == count and all(len(x.fingerprint) == 16 and x.component_id <= x.doc_id for x in near)
    mixed = queries.source_mixture(spark, folder).collect()
    assert all(x.taken == x["size"] * x.times and len(x.shards or []) == x.times for x in mixed) and len(mixed) == count
    assert {x.held_out for x in queries.document_languages(spark, folder).collect()} == {True, False}
