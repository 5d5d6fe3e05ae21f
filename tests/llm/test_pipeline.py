"""The whole pipeline over a small made-up corpus."""

import random

import pytest

import corpus_pipeline


def made_up_corpus():
    rnd = random.Random(6)
    words = ["".join(rnd.choices("abcdefghij", k=rnd.randrange(3, 9))) for _ in range(900)]
    text = lambda n: " ".join(rnd.choices(words, k=n))
    item, near = text(40), text(150)
    clean = {i: text(120) + ".\n" + text(30) + "." for i in range(40)}
    rows = {**clean, 100: near, 101: near + " more", 102: text(30) + " " + item, 103: "one two three " * 40, 104: None, 105: "few words"}
    labels = [(i, 1) for i in range(20)] + [(1000 + i, 0) for i in range(20)]
    rows |= {1000 + i: " ".join(f"{w}&&& $$$" for w in rnd.choices(words, k=60)) for i in range(20)}
    return rows, labels, item, clean


def test_stages_keep_clean_documents_and_go_on(spark, tmp_path, monkeypatch):
    rows, labels, item, clean = made_up_corpus()
    tables = {"documents": ([(i, t, "en", "x", len(t or "")) for i, t in rows.items()],
                            "doc_id long, text string, lang string, source string, n_chars int"),
              "benchmark": ([("q1", item)], "item_id string, text string"),
              "labels": ([(i, q, 0) for i, q in labels], "doc_id long, quality int, toxic int")}
    for name, (content, schema) in tables.items():
        spark.createDataFrame(content, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    stages, folder, run_id = corpus_pipeline.STAGES, str(tmp_path), tmp_path.name

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(corpus_pipeline, "STAGES", [*stages[:3], ("stopped", stop), *stages[4:]])
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, folder, run_id)
    # Finished stages don't run again.
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*[(name, stop) for name, _ in stages[:3]], *stages[3:]])
    packed = {r.doc_id for r in corpus_pipeline.run(spark, folder, run_id).collect()}
    assert set(clean) <= packed and len(packed & {100, 101}) == 1
    assert not packed & {102, 103, 104, 105, *range(1000, 1020)}
