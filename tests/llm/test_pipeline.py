"""All stages in a row, over a small corpus that each of them has something to do with."""

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_each_stage_acts_and_keeps_clean_documents(spark, tmp_path):
    prose = lambda i: " ".join(f"w{chr(97 + i)}{chr(97 + j % 26)}{chr(97 + j // 26)}" for j in range(80))
    leaked = " ".join(f"question{i}" for i in range(30))
    rows = [(i, prose(i), "en", "host", None) for i in range(6)]
    rows += [(10, prose(0) + " end", "en", "host", None), (11, "too short", "en", "host", None), (12, None, None, None, None)]
    # A made-up credential.
    rows += [(13, prose(7) + " " + leaked, "en", "host", None), (14, prose(8) + " password = abcdefgh1234", "en", "host", None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("q", leaked)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(found) == {0, 1, 2, 3, 4, 5, 14}
    assert found[1].text == prose(1) and found[1].n_chars == len(prose(1)) and len(found[1].token_ids) > 0
    assert "abcdefgh1234" not in found[14].text and found[14].text.startswith(prose(8))
