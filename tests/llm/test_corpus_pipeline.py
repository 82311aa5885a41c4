from corpus_pipeline import STAGES, run
from tests.llm.texts import documents, edited, prose


def test_stages_take_out_noise_copies_and_benchmark_passages(spark, tmp_path):
    clean = [prose(150, i) for i in range(20)]
    item = prose(40, 500)
    texts = [*clean, edited(clean[0], 200, 1), clean[1], "buy now " * 90, None, prose(60, 30) + item + prose(60, 31)]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns
        kept[name] = {r.doc_id for r in docs.collect()}
    everything = set(range(len(texts)))
    assert kept["quality_rules"] == kept["line_dedup"] == everything - {22, 23}
    assert kept["near_duplicates"] == everything - {20, 21, 22, 23}
    assert kept["decontamination"] == set(range(20))
    assert {r.doc_id for r in run(spark, str(tmp_path)).collect()} == set(range(20))
