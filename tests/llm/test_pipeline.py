"""Stages of the corpus pipeline on rows with null and repeated ids; all texts are made up."""

import corpus_pipeline
from tests.llm.rows import SCHEMA, sentence


def stored(spark, path, rows):
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], SCHEMA)
    docs.selectExpr("*", "7 as removed_lines", "8 as row").write.parquet(str(path))
    return spark.read.parquet(str(path))


UNLIKE = [(i, sentence(n, 40)) for n, i in enumerate((1, 1, None, None))]


def test_unlike_documents_stay_whatever_their_ids(spark, tmp_path):
    docs = stored(spark, tmp_path / "unlike", UNLIKE)
    for name in ("line_dedup", "simhash_near_dedup"):
        out = dict(corpus_pipeline.STAGES)[name](spark, docs, "")
        assert out.columns == docs.columns
        assert sorted(map(str, out.collect())) == sorted(map(str, docs.collect())), name


def test_one_copy_of_a_text_stays(spark, tmp_path):
    docs = stored(spark, tmp_path / "copies", [*UNLIKE, *UNLIKE, (9, UNLIKE[2][1])])
    for name in ("line_dedup", "simhash_near_dedup"):
        out = dict(corpus_pipeline.STAGES)[name](spark, docs, "").collect()
        assert sorted(r.text for r in out) == sorted(t for _, t in UNLIKE), name
        assert {(r.removed_lines, r.row) for r in out} == {(7, 8)}


def test_empty_table_passes_all_stages_after_the_first(spark, tmp_path):
    docs = stored(spark, tmp_path / "empty", [])
    for name, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, docs, "").count() == 0, name
