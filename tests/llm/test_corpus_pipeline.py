"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.test_operators import prose


def frame(spark, rows):
    return spark.createDataFrame([(i, t, len(t or "")) for i, t in rows], "doc_id long, text string, n_chars long")


def test_documents_left_with_blank_lines_only_are_dropped(spark):
    text = f"{prose(1, 20)}\n\n\n{prose(2, 20)}"
    docs = frame(spark, [(1, text), (2, text), (3, None), (4, "\n\n")])
    assert sorted(r["doc_id"] for r in corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()) == [1, 3, 4]


def test_rows_are_judged_by_themselves_whatever_their_ids(spark, tmp_path):
    passage, clean, other = prose(3, 30), prose(4, 30), prose(5, 30)
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = frame(spark, [(1, passage), (1, clean), (None, passage), (None, other)])
    left = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))
    assert {(r["doc_id"], r["text"]) for r in left.collect()} == {(1, clean), (None, other)}

    docs = frame(spark, [(None, clean), (3, clean), (2, clean), (2, clean), (2, other), (5, ""), (5, ""), (6, "")])
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted((r["doc_id"], r["text"]) for r in left.collect()) == sorted([(2, clean), (2, other), (5, ""), (6, "")])


def test_columns_with_clashing_names_keep_their_values(spark, tmp_path):
    names = ["content", "row", "score", "lines_dropped", "copied_from", "digest", "component_id", "contaminated"]
    spark.createDataFrame([(1, prose(3, 30))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = frame(spark, [(i, prose(20 + i, 30)) for i in range(3)]).selectExpr("*", *[f"'{n}' as {n}" for n in names])
    for stage in (corpus_pipeline.drop_repeated_lines, corpus_pipeline.drop_near_duplicates, corpus_pipeline.drop_contaminated):
        left = stage(spark, docs, str(tmp_path))
        assert left.columns == docs.columns and sorted(left.collect()) == sorted(docs.collect())
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0


def test_near_duplicates_are_dropped_without_storing_the_texts(spark, monkeypatch):
    stored, store = [], corpus_pipeline.store
    monkeypatch.setattr(corpus_pipeline, "store", lambda df, name: stored.append(df.columns) or store(df, name))
    text = "one two three four five six seven"
    docs = frame(spark, [(2, text), (1, text), (1, text), (3, "something else altogether"), (None, None), (None, None)])
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in left) == [(0, None), (1, text), (3, "something else altogether")]
    assert stored and all("text" not in columns for columns in stored)
