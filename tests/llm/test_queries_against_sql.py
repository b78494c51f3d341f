"""Check that corpus queries with an SQL equivalent return the same rows as that SQL on sample and edge-case data."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from closebook.llm import queries
from closebook.queries.catalog import equivalent_sql
from tests.compare import assert_same_rows, rows, run_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, replace_random_words, generate_text
from tests.llm.test_url_filter import CASES


@pytest.fixture
def sample_rows(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture
def odd_rows(tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(replace_random_words(generate_text(0, 100), seed, seed) for seed in range(6)),
    ]
    urls = [url for url, *_ in CASES]
    tables = {
        "documents": {
            "doc_id": [*range(len(texts)), 3, None],
            "text": [*texts, "y", "x"],
        },
        "pages": {"page_id": [*range(len(urls)), 0, None], "url": [*urls, *urls[:2]]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("tables", ["sample_rows", "odd_rows"])
@pytest.mark.parametrize("query", [queries.url_verdicts, queries.jaccard_groups])
def test_query_matches_equivalent_sql(spark, request, query, tables):
    input_dir = request.getfixturevalue(tables)
    expected = run_sql(input_dir, equivalent_sql(query))
    result_df = query(spark, input_dir)
    assert result_df.columns == expected.column_names and len(expected)
    assert_same_rows(rows(result_df), rows(expected))
