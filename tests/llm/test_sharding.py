"""Tests that shards are equally sized and stratified by source."""

import zlib
from collections import Counter
from itertools import groupby

import pyarrow.parquet as pq

from propensity.llm import jobs
from propensity.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import Doc, frame, count_rows_by


def test_assigns_unique_slots_in_equally_sized_shards(spark, corpus):
    rows = jobs.shard_places(spark, corpus.source).collect()
    encoded = [(doc.doc_id, (doc.text or "").encode()) for doc in corpus.docs]
    assert Counter(row[:4] for row in rows) == Counter(
        (i, len(b) + 1, zlib.crc32(b), "rows") for i, b in encoded
    )
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard) for shard in range(16)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert (
        sum(map(len, slots_by_shard)) == len(rows)
        and max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1
    )


def test_assignment_is_stratified_and_depends_on_seed_not_partitioning(spark):
    source_sizes = {"hot": 1_500, "warm": 403, None: 150, "rare": 21, "single": 1}
    sources = list(Counter(source_sizes).elements())
    docs = frame(
        spark, [Doc(i, None, None, source) for i, source in enumerate(sources)]
    )
    assignments_df = assign_shards(docs, 7)
    counts = count_rows_by(assignments_df, "shard", "source")
    assert all(
        abs(counts[shard, source] - n / 7) < 3
        for shard in range(7)
        for source, n in source_sizes.items()
    )
    variants = (
        assignments_df,
        assign_shards(docs.repartition(5), 7),
        assign_shards(docs, 7, seed=1),
    )
    baseline, repartitioned, reseeded = (
        count_rows_by(variant, "doc_id", "shard", "slot") for variant in variants
    )
    assert baseline == repartitioned and len(baseline & reseeded) < 20


def test_long_tail_sources_are_distributed_across_all_shards(spark):
    docs = frame(
        spark,
        [Doc(i, None, None, f"tiny{i}" if i % 2 else "large") for i in range(4_000)],
    )
    counts = count_rows_by(assign_shards(docs, 8), "shard", "source")
    assert all(abs(counts[shard, "large"] - 250) < 30 for shard in range(8))


def test_writes_documents_in_slot_order(spark, odd_corpus, tmp_path):
    written_df = write_shards(odd_corpus.frame(spark), str(tmp_path / "shards"), 3)
    assert count_rows_by(written_df, *Doc._fields, "key") == Counter(
        (*doc, "own key") for doc in odd_corpus.docs
    )
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read(["slot"])["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots))) != []


def test_assignment_matches_sort_by_fractional_rank(spark):
    docs = frame(
        spark, [Doc(i, None, None, f"source{(i * i) % 7}") for i in range(500)]
    )
    hash_exprs = "xxhash64(0, doc_id)", "shiftrightunsigned(xxhash64(0, source), 32)"
    rows = docs.selectExpr("source", *hash_exprs, "doc_id").collect()
    ranked = []
    for source, (*members,) in groupby(sorted(rows), lambda row: row.source):
        ranked += [
            ((rank - row[2] / 2**32) / len(members), source, row.doc_id)
            for rank, row in enumerate(members, 1)
        ]
    shards = groupby(
        enumerate(sorted(ranked)), lambda indexed_row: indexed_row[0] * 7 // len(rows)
    )
    expected = [
        (row[-1], shard, slot)
        for shard, members in shards
        for slot, (_, row) in enumerate(members)
    ]
    assert count_rows_by(assign_shards(docs, 7), "doc_id", "shard", "slot") == Counter(
        expected
    )
