"""The corpus pipeline end to end, with planted copies among the documents."""

import glob
import os
from collections import defaultdict

import corpus_pipeline
from slatally.session import checkpoint_dir

# Texts made up for the test: an exact copy in capitals, a near copy, a text of its own, an empty one and a null.
STORY = " ".join(f"word{i * i % 977} of{i}" for i in range(600))
PLANTED = [(10**7, STORY), (10**7 + 1, STORY.upper()), (10**7 + 2, STORY.replace(" of300 ", " other ")),
           (10**7 + 3, " ".join(f"apart{i * 7 % 501}" for i in range(500))), (10**7 + 4, ""), (10**7 + 5, None)]


def test_stages_drop_what_they_should_and_pack_the_rest(spark, tmp_path, monkeypatch):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{source}/documents.parquet")
    planted = spark.createDataFrame([(i, text, "en", "planted", len(text or "")) for i, text in PLANTED],
                                    "doc_id long, text string, lang string, source string, n_chars long")
    docs.unionByName(planted).write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.read.parquet(f"{source}/labels.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    taken = {}

    def watched(name, stage):
        def call(spark, docs, folder):
            taken[name] = {r.doc_id for r in docs.select("doc_id").collect()}
            return stage(spark, docs, folder)
        return name, call

    monkeypatch.setattr(corpus_pipeline, "STAGES", [watched(*stage) for stage in corpus_pipeline.STAGES])
    folders = f"{checkpoint_dir(spark).removeprefix('file:')}/corpus-*"
    before = set(glob.glob(folders))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()

    _, clean, unique, distinct, mixed = taken.values()
    toxic = {r.doc_id: r.toxic for r in labels.collect()}
    assert sum(toxic[i] for i in clean & toxic.keys()) <= 0.2 * sum(toxic.values())
    assert sum(1 - toxic[i] for i in clean & toxic.keys()) >= 0.9 * sum(1 - t for t in toxic.values())
    ids = {i for i, _ in PLANTED}
    assert ids <= clean
    assert clean & ids - unique == {10**7, 10**7 + 4}  # the copy with the largest id stays; a null text is an empty one
    assert len(distinct & {10**7 + 1, 10**7 + 2}) == 1 and 10**7 + 3 in distinct
    assert {r.doc_id for r in packed} == mixed <= distinct

    sequences = defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(set(glob.glob(folders)) - before) == 1  # only the result's own folder is left
