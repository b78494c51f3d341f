import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from closebook.llm.packing import assemble_sequences
from closebook.llm.tokens import TOKEN_ID_DTYPE
from closebook.storage.scratch import materialize
from tests.faults import losing_shuffle_output
from tests.llm.corpus import (
    replace_random_words,
    generate_text,
    reference_repeated_spans,
)
from tests.llm.test_tokens import reference_encode


@pytest.fixture
def folder(tmp_path):
    """Write input tables with 40 clean documents, 20 low-quality ones and a test case for each downstream stage."""
    long_passage = generate_text(100, 52)
    short_passage = generate_text(101, 46)
    benchmark_text = generate_text(102, 30)
    texts = [generate_text(seed, 200) for seed in range(40)] + [
        generate_text(seed, 200).replace(" ", "$$$ ") for seed in range(40, 60)
    ]
    texts += [
        texts[0],
        replace_random_words(texts[1], 0, 2),
        f"{generate_text(62, 150)} {benchmark_text}",
        None,
        "",
        generate_text(65, 30_000),
    ]
    for seed, passage in enumerate([long_passage, short_passage] * 2, 66):
        texts.append(
            f"{generate_text(seed, 150)} {passage} {generate_text(seed + 99, 9)}"
        )
    extra_columns = dict.fromkeys(
        ("meta.url", "score", "spans", "row", "component_id", "item_id"), "mine"
    )
    rows = [
        extra_columns | {"doc_id": n, "text": text, "n_chars": len(text or "")}
        for n, text in enumerate(texts)
    ]
    tables = {
        "documents": [*rows, rows[5], rows[6] | {"doc_id": None}],
        "labels": [
            {"doc_id": n, "quality": int(not 40 <= n < 60)} for n in range(len(texts))
        ],
        "benchmark": [{"item_id": 0, "text": benchmark_text}],
    }
    for name, records in tables.items():
        pq.write_table(pa.Table.from_pylist(records), tmp_path / f"{name}.parquet")
    return tmp_path


def test_each_stage_applies_expected_changes_and_preserves_clean_documents(
    spark, folder
):
    docs = spark.read.parquet(str(folder / "documents.parquet"))
    input_dtypes = docs.dtypes
    snapshots = [{row.doc_id: row for row in docs.collect()}]
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, str(folder)))
        assert docs.dtypes == input_dtypes or name == "packing"
        assert name == "quality" or docs.filter("doc_id = 5").count() == 1
        snapshots.append({row.doc_id: row for row in docs.collect()})
    dropped_ids = [
        set(before) - set(after) for before, after in zip(snapshots, snapshots[1:])
    ]
    assert dropped_ids == [set(range(40, 60)), {60, 61, None}, set(), {62}, set()]
    changed_rows = {
        doc_id: row
        for doc_id, row in snapshots[4].items()
        if row.text != snapshots[0][doc_id].text
    }
    assert set(changed_rows) == {66, 68} and all(
        row.n_chars == len(row.text) < 950 for row in changed_rows.values()
    )


def test_pipeline_recovers_from_shuffle_loss_and_writes_self_contained_output(
    spark, folder
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_files = set(checkpoint_dir.glob("stage-*/*.parquet"))
    with losing_shuffle_output(spark) as shuffle_losses:
        corpus_pipeline.run(spark, str(folder)).write.parquet(str(folder / "output"))
    new_files = set(checkpoint_dir.glob("stage-*/*.parquet")) - existing_files
    assert (
        shuffle_losses
        and new_files
        and not any("text" in pq.read_schema(path).names for path in new_files)
    )

    output_df = spark.read.parquet(str(folder / "output"))
    restored_ids = {}
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, TOKEN_ID_DTYPE)
        for row in assemble_sequences(output_df).collect()
    }
    for row in output_df.drop("ids").orderBy("doc_id", "piece").collect():
        ids = sequences[row.sequence_id][row.offset : row.offset + row.length]
        assert zlib.crc32(ids) == row.ids_crc32
        restored_ids.setdefault(row.doc_id, []).extend(ids.tolist())
    expected_doc_ids = [*range(40), *range(63, 70)]
    texts = pq.read_table(folder / "documents.parquet")["text"].to_pylist()
    for doc_id, [(start, stop)] in zip(
        (66, 68),
        reference_repeated_spans([texts[66], texts[68]], len(generate_text(100, 52))),
    ):
        texts[doc_id] = texts[doc_id][:start] + texts[doc_id][stop:]
    assert restored_ids == {
        doc_id: [*ids, 1]
        for doc_id, ids in enumerate(reference_encode(texts))
        if doc_id in expected_doc_ids
    }


def test_handles_empty_input(spark, folder):
    pq.write_table(
        pq.read_table(folder / "documents.parquet")[:0], folder / "documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(folder)).collect() == []
