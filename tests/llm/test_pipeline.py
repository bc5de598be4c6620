"""Every stage of the corpus pipeline on odd, repeated and missing documents."""

from __future__ import annotations

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def tables(spark, odd_rows, tmp_path_factory) -> str:
    """Labels for the odd documents, and a benchmark with a passage of one of them."""
    folder = str(tmp_path_factory.mktemp("tables"))
    passage = " ".join(odd_rows[12][1].split()[500:530])
    labels = [(row[0], i % 2, None) for i, row in enumerate(odd_rows)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    items = [(1, passage), (2, None), (None, "no id")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def ids(df) -> list:
    return sorted((r.doc_id for r in df.select("doc_id").collect()), key=str)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_on_odd_documents(spark, docs, no_docs, tables, name, stage):
    kept = stage(spark, docs, tables)
    assert set(docs.columns) <= set(kept.columns)
    if name != "sharding":
        assert kept.columns == docs.columns
    if name != "source mixing":
        assert set(ids(stage(spark, docs.union(docs), tables))) == set(ids(kept))
        assert None in ids(kept)
    assert stage(spark, no_docs, tables).isEmpty()


def test_decisions_take_effect(spark, docs, tables):
    stages = dict(corpus_pipeline.STAGES)
    assert not {4, 5, 6, 7, 8} & set(ids(stages["quality rules"](spark, docs, tables)))
    unique = ids(stages["near-duplicate removal"](spark, docs, tables))
    assert 0 in unique and 1 not in unique and {7, 8} & set(unique) == {7}
    assert ids(stages["benchmark decontamination"](spark, docs, tables)) == [i for i in ids(docs) if i != 12]
