import numpy as np
import pyarrow as pa

from closebook.llm import bloom
from closebook.llm.bloom import build_bloom_filter, probe_bloom_filter

HASHES = np.random.default_rng(0).integers(-(2**63), 2**63, 220_000)
KEYS = np.append(HASHES[:20_000], [-(2**63), -1, 0, 0, 2**63 - 1])
STRANGERS = HASHES[20_000:]


def make_bloom_filter(spark, keys):
    return build_bloom_filter(spark.createDataFrame(pa.table({"key": keys})))


def test_filter_grows_to_keep_false_positive_rate_low(spark, monkeypatch):
    monkeypatch.setattr(bloom, "MIN_BITS", 1 << 10)
    bloom_filter = make_bloom_filter(spark, KEYS)
    assert (
        probe_bloom_filter(bloom_filter, KEYS).tolist() == list(range(len(KEYS)))
        and len(probe_bloom_filter(bloom_filter, STRANGERS)) <= 1
    )


def test_filter_is_capped_at_max_bits_without_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(bloom, "MAX_BITS", 1 << 17)
    bloom_filter = make_bloom_filter(spark, KEYS)
    assert bloom_filter.value.nbytes == 1 << 14 and len(
        probe_bloom_filter(bloom_filter, KEYS)
    ) == len(KEYS)


def test_empty_filter_matches_nothing(spark):
    assert not len(probe_bloom_filter(make_bloom_filter(spark, KEYS[:0]), STRANGERS))
