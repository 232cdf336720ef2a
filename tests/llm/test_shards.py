"""The uniform shuffle: exact sizes, every row once, and the chances of all places."""

from collections import Counter

import numpy as np

from parcelspark.llm.jobs import shard_documents
from parcelspark.llm.shards import draw_hypergeometric, rows_to_parts, shuffle_into_shards, write_shards


def test_draws_have_the_exact_chances():
    random = np.random.default_rng(1)
    drawn = Counter(draw_hypergeometric(3, 4, 3, random) for _ in range(40_000))
    for k, ways in enumerate([4, 18, 12, 1]):  # of 35 ways to draw 3 rows from 7
        assert abs(drawn[k] / 40_000 - ways / 35) < 0.015
    assert draw_hypergeometric(0, 5, 3, random) == 0 and draw_hypergeometric(5, 0, 3, random) == 3
    large = [draw_hypergeometric(4 * 10**12, 6 * 10**12, 10**6, random) for _ in range(300)]
    assert abs(np.mean(large) - 400_000) < 150 and 380 < np.std(large) < 610


def test_matrix_has_the_sizes_of_both_sides():
    before, parts = np.array([0, 5, 5, 30, 31, 100]), np.array([40, 0, 35, 25])
    rows = [rows_to_parts(i, before, parts, seed=3) for i in range(5)]
    assert [int(row.sum()) for row in rows] == np.diff(before).tolist()
    assert np.sum(rows, axis=0).tolist() == parts.tolist()


def test_large_tables_are_dealt_alike():
    before = np.array([0, 10**6, 3 * 10**9, 5 * 10**9])
    parts = np.array([2 * 10**9, 2 * 10**9, 10**9])
    rows = [rows_to_parts(i, before, parts, seed=3) for i in range(3)]
    assert np.sum(rows, axis=0).tolist() == parts.tolist() and int(rows[0].sum()) == 10**6


def test_shards_are_equal_and_complete(spark):
    rows = spark.range(0, 5_003, 1, 7).selectExpr("id", "if(id % 3 = 0, null, 'same') as text", "id as slot")
    found = shuffle_into_shards(rows, 4, parts=3).collect()
    assert found == shuffle_into_shards(rows, 4, parts=3).collect()
    assert sorted(r.id for r in found) == list(range(5_003))
    slots = {shard: sorted(r.slot for r in found if r.shard == shard) for shard in range(4)}
    assert slots == {0: list(range(1_251)), 1: list(range(1_251)), 2: list(range(1_251)), 3: list(range(1_250))}
    assert shuffle_into_shards(rows, 4, seed=1, parts=3).collect() != found


def test_whole_rows_are_written(spark, tmp_path):
    rows = spark.range(0, 50, 1, 3).selectExpr("id", "if(id = 7, null, concat('text ', id % 5)) as text")
    found = write_shards(rows, str(tmp_path / "shards"), 4)
    assert sorted((r.id, r.text) for r in found.collect()) == [(r.id, r.text) for r in rows.collect()]
    for shard in range(4):
        stored = spark.read.parquet(str(tmp_path / "shards" / f"shard={shard}")).collect()
        assert sorted(r.slot for r in stored) == list(range(13 if shard < 2 else 12))
    assert write_shards(rows.limit(0), str(tmp_path / "none"), 4).count() == 0


def test_documents_are_stored_with_their_texts(spark, tmp_path):
    spark.sql("select 'a' as doc_id, 'é' as text union all select 'b', null").write.parquet(str(tmp_path / "documents.parquet"))
    listed = shard_documents(spark, str(tmp_path), shards=2)
    assert sorted((r.doc_id, r.size, r.slot) for r in listed.collect()) == [("a", 3, 0), ("b", 1, 0)]
    stored = spark.read.parquet(*{name.rsplit("/shard=", 1)[0] for name in listed.inputFiles()})
    assert {(r.doc_id, r.text) for r in stored.collect()} == {("a", "é"), ("b", None)}


def test_small_tables(spark):
    assert shuffle_into_shards(spark.range(0), 3).count() == 0
    assert sorted(r.shard for r in shuffle_into_shards(spark.range(2), 3).collect()) == [0, 1]


def test_each_place_is_equally_likely(spark):
    seen = Counter()
    for seed in range(60):
        seen.update((r.id, r.shard, r.slot) for r in shuffle_into_shards(spark.range(0, 4, 1, 2), 2, seed=seed).collect())
    # 60 shuffles put each of 4 rows into each of 4 places about 15 times.
    assert len(seen) == 16 and min(seen.values()) >= 4 and max(seen.values()) <= 30
