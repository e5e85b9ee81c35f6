"""The corpus pipeline over a small folder of tables that the test writes."""

from __future__ import annotations

import corpus_pipeline
from made_up import documents, prose, with_odd_rows


def test_stages_take_effect_and_keep_clean_documents(spark, scratch):
    items = [prose(900 + k, 25) for k in range(3)]
    good = [prose(k, 40) for k in range(60)]
    bad = [prose(100 + k, 40).replace(" ", "$$ %% ") for k in range(60)]
    docs = documents(spark, [*good, *bad, good[0], good[1] + " " + items[0], None, ""])
    with_odd_rows(docs).write.parquet(f"{scratch}/documents.parquet")
    docs.filter("doc_id < 120").selectExpr("doc_id", "int(doc_id < 60) AS quality", "0 AS toxic").write.parquet(
        f"{scratch}/labels.parquet"
    )
    spark.createDataFrame([*enumerate(items)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = spark.read.parquet(f"{scratch}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, rows, scratch)
        assert rows.columns == docs.columns
        rows.write.parquet(f"{scratch}/{name}")
        rows = spark.read.parquet(f"{scratch}/{name}")
        left[name] = {r["doc_id"] for r in rows.select("doc_id").collect()}
    assert len(left["quality"] & set(range(60))) >= 57 and len(left["quality"] & set(range(60, 120))) <= 3
    assert 120 not in left["near_duplicates"] and 121 not in left["decontamination"]
    assert left["quality"] - left["decontamination"] <= {120, 121, 122, 123} | set(range(60, 120))
    tokens = corpus_pipeline.run(spark, scratch)
    assert 0 < tokens.count() <= len(left["decontamination"]) + 2
