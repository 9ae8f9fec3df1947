import corpus_pipeline
from tests.llm.plain import documents


def prose(name: str, n: int = 90) -> str:
    return " ".join(f"{name}{i}," for i in range(n)) + " end."


def test_each_stage_does_its_part(spark, tmp_path):
    # Made-up documents: two alike, one of symbols, one with a benchmark item, two that share a long passage.
    shared = prose("shared", 60)
    texts = [prose("a"), prose("a").replace("a7,", "b7,"), "$$$ *** ### | | |\n" * 9, prose("c", 60) + " " + prose("item", 20),
             prose("d", 80) + " " + shared, prose("e", 80) + " " + shared, None]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(5, prose("item", 20))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    done = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert sorted(done) == [0, 4, 5]
    assert "shared" not in done[4].decoded
    assert "d</w> 7</w> 8</w>" in done[4].decoded
    assert all(len(r.ids) > 4 and r.lang == "en" for r in done.values())


def test_cuts_short_passages_of_over_50_words(spark):
    # Made-up passages of 51 words in about 300 bytes, and of 50 words.
    long, short = (" ".join(f"{name}{i:03}" for i in range(n)) for name, n in (("ab", 51), ("cd", 50)))
    assert len(long) < 310
    texts = [f"one {long} two", f"three\n{long}\nfour", f"five {short} six", f"seven {short} eight"]
    done = corpus_pipeline.cut_repeated_passages(spark, documents(spark, texts), "").orderBy("doc_id").collect()
    assert [r.text.split() for r in done] == [["one", "two"], ["three", "four"], texts[2].split(), texts[3].split()]


def test_more_columns_pass_through(spark, tmp_path):
    names = ["ids", "decoded", "row", "kept", "hits", "items", "component_id", "n_words"]
    docs = documents(spark, [prose("a"), prose("b"), None]).selectExpr("*", *[f"{i} as {name}" for i, name in enumerate(names)])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    done = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(done.columns) == sorted({*docs.columns} - {"text"})
    assert {(r.row, r.kept, r.hits, r["items"], r.component_id, r.n_words, len(r.ids) > 4) for r in done.collect()} == {(2, 3, 4, 5, 6, 7, True)}
    assert done.count() == 2


def test_no_documents(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
