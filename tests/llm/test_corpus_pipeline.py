from collections import Counter

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from forgelake.llm import settings
from forgelake.sources.inputs import input_path
from forgelake.sources.scratch import materialize
from tests.llm.corpus import random_text, table
from tests.support import collect_rows


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    valid = [
        (doc_id, random_text(doc_id, 2000), "aa", ["x", "y", None][doc_id % 3])
        for doc_id in range(30)
    ]
    rejected = [
        (100, None, "aa", "x"),
        (101, "", None, None),
        (102, "12 34", "aa", "x"),
        (103, "αβγ δεζ", None, "x"),
    ]
    duplicates = [
        valid[0],
        (200, valid[1][1], None, "y"),
        (201, valid[2][1] + " more", "aa", "x"),
    ]
    documents_df = table(spark, [*valid, *rejected, *duplicates])

    ids_by_stage, df = {}, documents_df
    for name, stage in corpus_pipeline.STAGES:
        assert df.dtypes == documents_df.dtypes
        df = materialize(stage(spark, df, str(tmp_path)))
        ids_by_stage[name] = Counter(
            doc_id for (doc_id,) in collect_rows(df.select("doc_id"))
        )

    assert ids_by_stage["language_id"] == Counter(
        row[0] for row in [*valid, *duplicates]
    )
    assert ids_by_stage["exact_dedup"] == Counter({*range(30), 200, 201} - {1})
    assert ids_by_stage["simhash_dedup"] == Counter({*range(30), 200} - {1})
    assert ids_by_stage["bpe_encoding"] == ids_by_stage["source_mix"]
    source_by_id = {doc_id: source for doc_id, *_, source in [*valid, *duplicates]}
    assert Counter(
        source_by_id[doc_id] for doc_id in ids_by_stage["source_mix"].elements()
    ) == {"x": 20, "y": 17, None: 8}
    first_row = df.filter("doc_id = 0").first()
    expected = Tokenizer.from_file(settings.vocabulary_path()).encode(valid[0][1]).ids
    assert np.frombuffer(first_row.token_ids, "<u4").tolist() == expected


def test_empty_input_returns_no_rows(spark, tmp_path):
    table(spark, []).write.parquet(input_path(tmp_path, "documents"))
    assert collect_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
