import pytest

import corpus_pipeline
from fleetpulse.llm.common import store
from fleetpulse.sources.snapshots import FileStore, checkpoint_dir


def test_each_stage_keeps_the_columns_and_its_decisions(spark, documents):
    sizes, docs = [], documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = store(stage(spark, docs, ""), name)
        assert docs.schema == documents.schema
        sizes.append((docs.count(), sum(len((row.text or "").split()) for row in docs.collect())))
    assert documents.count() > sizes[0][0] > sizes[1][0] > sizes[2][0] == sizes[3][0]
    assert sizes[3][1] < sizes[2][1]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_empty_tables_pass_every_stage(spark, no_documents):
    docs = no_documents
    for name, stage in corpus_pipeline.STAGES:
        docs = store(stage(spark, docs, ""), name)
    assert docs.count() == 0


def test_a_stopped_run_goes_on_after_its_last_finished_stage(spark, tmp_path, monkeypatch):
    ran = []

    def stage(name, fails=False):
        def work(spark, docs, folder):
            ran.append(name)
            if fails:
                raise RuntimeError("stopped")
            return docs.filter(f"doc_id <> {len(name)}")

        return name, work

    def write_documents(number):
        spark.range(number).withColumnRenamed("id", "doc_id").write.mode("overwrite").parquet(
            str(tmp_path / "documents.parquet")
        )

    def left():
        return sorted(r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect())

    write_documents(6)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("a"), stage("bb"), stage("ccc", fails=True)])
    with pytest.raises(RuntimeError):
        left()
    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("a"), stage("bb"), stage("ccc")])
    ran.clear()
    assert left() == [0, 4, 5] and ran == ["ccc"]
    # A finished run is not taken up again, and leaves its last table only.
    ran.clear()
    assert left() == [0, 4, 5] and ran == ["a", "bb", "ccc"]
    files, root = FileStore(spark), f"{checkpoint_dir(spark)}/corpus"
    runs = [name for name in files.list_names(f"{root}/data") if name.endswith("r1")]
    assert [name.split("-")[0] for run in runs for name in files.list_names(f"{root}/data/{run}")] == ["ccc"]
    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("a"), stage("bb", fails=True)])
    with pytest.raises(RuntimeError):
        left()
    write_documents(8)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("a"), stage("bb")])
    ran.clear()
    assert left() == [0, 3, 4, 5, 6, 7] and ran == ["a", "bb"]
