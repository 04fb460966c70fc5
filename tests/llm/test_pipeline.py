"""The corpus pipeline's stages over small tables with known results.  All texts and addresses are made up."""

import random

import corpus_pipeline
from rillet.llm.byte_bpe import decode_tokens, default_vocabulary
from rillet.llm.jobs import VOCABULARY
from rillet.session import scratch_path


def test_stages_keep_clean_documents_and_deal_with_the_others(spark):
    draw = random.Random(1)
    words = lambda n: [f"w{draw.randrange(5_000)}" for _ in range(n)]
    item = words(30)
    texts = {k: words(60) for k in range(20)}
    texts[20] = [*texts[3][:-1], "changed"]  # a near copy
    texts[21] = texts[3]
    texts[22] = words(10) + item + words(10)
    texts[23] = [*words(20), "write", "to", "someone@example.org"]
    texts = {k: " ".join(t) for k, t in texts.items()} | {24: None, 25: ""}
    folder = scratch_path(spark, "tables")
    spark.createDataFrame([(0, " ".join(item)), (1, "w1 w2")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.createDataFrame([(k, t, "en", "made up", len(t or "")) for k, t in texts.items()],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[1:]:
        columns = docs.columns
        path = scratch_path(spark, "stage")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        kept[name] = {r["doc_id"] for r in docs.collect()}
        assert name == "byte-level BPE" or docs.columns == columns
    assert kept["n-gram Jaccard join"] == texts.keys() - {20, 21}
    assert kept["benchmark decontamination"] == kept["personal data"] == kept["byte-level BPE"] == texts.keys() - {20, 21, 22}
    told = {r["doc_id"]: bytes(r["decoded"]).decode() for r in decode_tokens(docs, default_vocabulary(VOCABULARY)).collect()}
    texts[23] = texts[23].replace("someone@example.org", "[email]")
    assert told == {k: texts[k] or "" for k in told}
