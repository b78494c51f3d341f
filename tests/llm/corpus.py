"""Small synthetic corpora and brute-force reference implementations of the operators."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "X",
    "!?",
    "12 34",
    "É é   😀\x00",
    "a\x0bb\x0cc\rd\x1fe",
]


def generate_text(seed, n_words, vocabulary=5000):
    """Generate text by sampling words uniformly from a synthetic vocabulary."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def replace_random_words(text, seed, n_edits):
    """Replace `n_edits` randomly chosen words in the text."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"e{rng.randrange(10**6)}"
    return " ".join(words)


def make_documents_df(spark, texts, ids=None, **extra_columns):
    """Build a multi-partition documents DataFrame, numbered from 0 unless `ids` are given."""
    ids = range(len(texts)) if ids is None else ids
    table = pa.table(
        {
            "doc_id": pa.array(ids, pa.int64()),
            "text": pa.array(texts, pa.string()),
            **extra_columns,
        }
    )
    return spark.createDataFrame(table).repartition(3)


def exact_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text):
    return exact_words((text or "").encode().lower().decode())


def reference_connected_components(ids, edges):
    """Map each id to the smallest id in its connected component."""
    labels = {node: node for node in ids}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def reference_repeated_spans(texts, length):
    """Return each text's maximal byte spans covered by windows that occur more than once in the corpus."""
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        text[i : i + length]
        for text in encoded_texts
        for i in range(len(text) - length + 1)
    )
    result = []
    for text in encoded_texts:
        spans = []
        for i in range(len(text) - length + 1):
            if window_counts[text[i : i + length]] > 1:
                spans.append(
                    (spans.pop()[0] if spans and spans[-1][1] >= i else i, i + length)
                )
        result.append(spans)
    return result


def reference_periodic_runs(words, min_repeats=4, min_words=6):
    """Return all periodic runs as (start, length, period) by checking every period at every position."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        matches = np.pad(word_ids[:-period] == word_ids[period:], 1)
        starts, stops = np.flatnonzero(np.diff(matches)).reshape(-1, 2).T
        for start, length in zip(starts.tolist(), (stops - starts + period).tolist()):
            if length >= max(min_words, min_repeats * period):
                periods.setdefault((start, length), period)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def collapsed(words, runs):
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped_positions)
