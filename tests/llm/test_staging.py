import pytest
from pyspark.sql.functions import spark_partition_id

from closebook.llm import staging
from closebook.llm.staging import deduplicate_by_id
from tests.llm.corpus import make_documents_df


@pytest.mark.parametrize("broadcast_ids", [3, 2])
def test_deduplication_keeps_max_value_per_id(spark, monkeypatch, broadcast_ids):
    monkeypatch.setattr(staging, "MAX_BROADCAST_IDS", broadcast_ids)
    ids = [1, 1, 2, 3, 3, *[4] * 50, 5]
    texts = ["a", "b", "c", None, "d", *["e"] * 50, None]
    deduped_rows = deduplicate_by_id(
        make_documents_df(
            spark, texts, ids, count=[text and text.upper() for text in texts]
        )
    ).collect()
    assert sorted(map(tuple, deduped_rows)) == [
        (1, "b", "B"),
        (2, "c", "C"),
        (3, "d", "D"),
        (4, "e", "E"),
        (5, None, None),
    ]


def test_deduplication_does_not_shuffle_rows_with_unique_ids(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs = spark.range(300, numPartitions=3).selectExpr(
        "greatest(id, 1) AS doc_id", "string(id) AS text"
    )
    partition_by_doc_id = dict(
        deduplicate_by_id(docs).select("doc_id", spark_partition_id()).collect()
    )
    assert partition_by_doc_id.pop(1) >= 3 and partition_by_doc_id == {
        doc_id: doc_id // 100 for doc_id in range(2, 300)
    }
