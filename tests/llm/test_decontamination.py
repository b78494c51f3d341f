import itertools

import numpy as np
import pyarrow.parquet as pq
import pytest

from closebook.llm import decontamination, queries
from closebook.llm.alignment import GAP, MATCH, MISMATCH, align, score_upper_bounds
from closebook.llm.decontamination import (
    LeakRules,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    generate_text,
)

ITEM = generate_text(1, 40)
SHORT_ITEM = generate_text(2, 12)


def make_benchmark_df(spark, *texts):
    return make_documents_df(spark, texts).withColumnRenamed("doc_id", "item_id")


def best_alignment_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, j in np.ndindex(len(item), len(passage)):
        match_score = MATCH if item[i] == passage[j] else MISMATCH
        scores[i + 1, j + 1] = max(
            0,
            scores[i, j] + match_score,
            scores[i, j + 1] + GAP,
            scores[i + 1, j] + GAP,
        )
    return scores.max()


def test_alignments_match_smith_waterman_reference():
    rng = np.random.default_rng(0)
    items, passages = (
        [rng.integers(2, 7, rng.integers(1, max_len)) for _ in range(150)]
        for max_len in (20, 50)
    )
    for item, passage, (score, start, stop) in zip(
        items, passages, align(items, passages)
    ):
        assert (
            score
            == best_alignment_score(item, passage)
            == best_alignment_score(item, passage[start:stop])
        )


@pytest.mark.parametrize("vocabulary", [3, 12, 60])
def test_alignment_scores_do_not_exceed_upper_bounds(vocabulary):
    randint = np.random.default_rng(vocabulary).integers
    items, passages = (
        [randint(2, 2 + vocabulary, randint(1, max_len)) for _ in range(80)]
        for max_len in (20, 50)
    )
    scores = align(*zip(*itertools.product(items, passages)))[:, 0].reshape(
        len(items), -1
    )
    assert (scores <= score_upper_bounds(items, passages)).all()
    assert score_upper_bounds(items, items).diagonal().tolist() == [
        MATCH * len(item) for item in items
    ]


def test_finds_verbatim_edited_and_partial_copies(spark):
    words = ITEM.split()
    with_deletions = " ".join(
        word for position, word in enumerate(words) if position % 5
    )
    copies = [
        ITEM,
        ITEM.upper().replace(" ", ", "),
        replace_random_words(ITEM, 0, 8),
        " ".join(words[10:25]),
    ]
    copies += [
        replace_random_words(SHORT_ITEM, 1, 2),
        with_deletions,
        " ".join([*words[:9], "so", *words[9:20]]),
    ]
    contaminated = [
        f"{generate_text(seed + 10, 300)} {copy} {generate_text(seed + 50, 20)}"
        for seed, copy in enumerate(copies)
    ]
    contaminated += [f"{generate_text(3, 80_000)} {ITEM}", *[ITEM] * 200]
    clean = [*EDGE_CASE_TEXTS, " ".join(words[:6]), " ".join(reversed(words))]
    clean += [generate_text(seed, 500) for seed in range(100, 140)]
    benchmark_df = make_benchmark_df(spark, ITEM, SHORT_ITEM, None, "", "absent")
    leaks = {
        row.doc_id: row
        for row in find_leaks(
            make_documents_df(spark, contaminated + clean), benchmark_df
        ).collect()
    }
    assert set(leaks) == set(range(len(contaminated)))
    assert tuple(leaks[0]) == (0, 0, 40, 1, 300, 340) and leaks[1].similarity == 1
    assert leaks[4].item_id == 1 and leaks[7].start == 80_000


@pytest.mark.parametrize(
    "rules",
    [LeakRules(), LeakRules(expected_hits=0)],
    ids=["as it is", "as in a huge corpus"],
)
def test_recall_per_edit_type_against_all_pairs_alignment(spark, data_dir, rules):
    def make_nth_word_editor(step, edit):
        return lambda text, _: " ".join(
            edit(word) if n % step == 0 else word
            for n, word in enumerate(text.split(), 1)
        )

    def hash_words(text):
        return np.array([hash(word.strip(".,").lower()) for word in text.split()])

    edits = {
        "replaced": lambda word: "other",
        "inserted": lambda word: f"{word} so",
        "deleted": lambda word: "",
    }
    editors = {
        f"every {step} {name}": make_nth_word_editor(step, edit)
        for name, edit in edits.items()
        for step in (2, 3, 4)
    }
    editors["random"] = lambda text, seed: replace_random_words(
        text, seed, len(text.split()) // 3
    )
    tables = (
        pq.read_table(f"{data_dir}/{name}.parquet")
        for name in ("benchmark", "documents")
    )
    items, corpus_texts = (table["text"].to_pylist() for table in tables)
    copies = [
        f"so {edit(item, seed)} on"
        for edit in editors.values()
        for seed, item in enumerate(items)
    ]

    item_lengths = np.array([len(item.split()) for item in items])[:, None]
    scores = align(
        *zip(*itertools.product(map(hash_words, items), map(hash_words, copies)))
    )[:, 0].reshape(len(items), -1)
    expected = scores / MATCH >= np.clip(item_lengths / 2, 7, 13)
    actual = np.zeros(scores.shape, bool)
    leaks_df = find_leaks(
        make_documents_df(spark, copies + corpus_texts),
        make_benchmark_df(spark, *items),
        rules,
    )
    for row in leaks_df.filter(f"doc_id < {len(copies)}").collect():
        assert row.overlap == scores[row.item_id, row.doc_id] / MATCH
        actual[row.item_id, row.doc_id] = True
    n_found, n_expected = (
        pairs.reshape(len(items), len(editors), -1).sum(axis=(0, 2))
        for pairs in (actual, expected)
    )
    assert (
        (actual <= expected).all()
        and n_expected.all()
        and (n_found >= 0.9 * n_expected).all()
    ), dict(zip(editors, n_found / n_expected))


def test_one_and_two_word_items_require_full_match(spark):
    docs_df = make_documents_df(
        spark,
        [
            "Far, far away!",
            "far",
            "far gone away",
            f"{generate_text(5, 50)} alone",
            *["far away"] * 5,
        ],
    )
    leaks = (
        find_leaks(docs_df, make_benchmark_df(spark, "far away", "Alone."))
        .select("doc_id", "item_id", "start")
        .collect()
    )
    assert sorted(leaks) == [
        (0, 0, 1),
        (3, 1, 50),
        *((doc_id, 0, 0) for doc_id in range(4, 9)),
    ]


def test_alignment_count_is_bounded_with_shared_template_and_duplicate_passages(
    spark, monkeypatch
):
    n_alignments = spark.sparkContext.accumulator(0)

    def align_spy(items, passages):
        n_alignments.add(len(items))
        return align(items, passages)

    monkeypatch.setattr(decontamination, "align", align_spy)
    items = [f"{SHORT_ITEM} {generate_text(seed, 25)}" for seed in range(1000, 1200)]
    texts = [f"{generate_text(seed, 20)} {SHORT_ITEM}" for seed in range(10, 110)] + [
        items[77]
    ] * 300
    leaks = (
        find_leaks(make_documents_df(spark, texts), make_benchmark_df(spark, *items))
        .select("doc_id", "item_id")
        .collect()
    )
    assert sorted(leaks) == [(doc_id, 77) for doc_id in range(100, 400)]
    assert n_alignments.value <= 101 * LeakRules().items_per_seed + 5


def test_shared_text_matches_every_item_containing_it(spark):
    benchmark_df = make_benchmark_df(
        spark,
        *(f"{ITEM} {generate_text(seed, seed - 990)}" for seed in range(1000, 1030)),
    )
    flagged_df = flag_contaminated(
        make_documents_df(
            spark, [f"{generate_text(5, 30)} {ITEM}", generate_text(6, 30)]
        ),
        benchmark_df,
    )
    assert sorted(map(tuple, flagged_df.collect())) == [
        (0, True, 30, 0, 0.8),
        (1, False, 0, None, None),
    ]


def make_contaminated_corpus():
    items = [
        f"{SHORT_ITEM} {generate_text(seed, seed - 980)}" for seed in range(1000, 1020)
    ]
    # The template is one word below the leak threshold. Two non-adjacent matches reach it, for one item only.
    texts = [
        f"{SHORT_ITEM} so {item.split()[12]} so {item.split()[14]}" for item in items
    ]
    texts += [
        f"{SHORT_ITEM} {item.split()[13]} so {item.split()[14]}" for item in items
    ]
    items += [
        f"{generate_text(seed, seed % 7)} {ITEM} {SHORT_ITEM if seed % 2 else ''}"
        for seed in range(2000, 2020)
    ]
    return [
        *texts,
        SHORT_ITEM,
        ITEM,
        replace_random_words(ITEM, 0, 12),
        items[3],
        items[25],
        generate_text(7, 60),
    ], items


@pytest.mark.parametrize("words_per_tile", [1 << 15, 100])
def test_leaks_match_all_pairs_alignment_when_items_share_text(
    spark, monkeypatch, words_per_tile
):
    def hash_words(text):
        return np.array([hash(word) for word in text.split()])

    monkeypatch.setattr(decontamination, "WORDS_PER_TILE", words_per_tile)
    texts, items = make_contaminated_corpus()
    overlaps = (
        align(*zip(*itertools.product(map(hash_words, items), map(hash_words, texts))))[
            :, 0
        ]
        / MATCH
    )
    pairs = zip(np.ndindex(len(items), len(texts)), overlaps)
    expected = [
        (*pair, overlap)
        for pair, overlap in pairs
        if overlap >= LeakRules().long_overlap
    ]
    leaks_df = find_leaks(
        make_documents_df(spark, texts), make_benchmark_df(spark, *items)
    )
    assert (
        sorted(map(tuple, leaks_df.select("item_id", "doc_id", "overlap").collect()))
        == expected
    )


def test_tiled_search_matches_pairwise_join_with_few_seeds(spark):
    texts, items = make_contaminated_corpus()
    rule_sets = LeakRules(expected_hits=0), LeakRules(
        expected_hits=0, items_per_seed=len(items), common_seeds=1
    )
    tiled, pairwise = (
        find_leaks(
            make_documents_df(spark, texts), make_benchmark_df(spark, *items), rules
        ).collect()
        for rules in rule_sets
    )
    assert pairwise and sorted(tiled) == sorted(pairwise)


def test_finds_full_span_of_short_medium_and_long_items(spark):
    medium_item = f"{ITEM} {generate_text(3, 500)}"
    long_item = generate_text(4, 2500)
    texts = [
        f"{generate_text(seed, 900)} {item} {generate_text(seed + 5, 900)}"
        for seed, item in enumerate((ITEM, medium_item, long_item), 10)
    ]
    leaks = find_leaks(
        make_documents_df(spark, texts),
        make_benchmark_df(spark, ITEM, medium_item, long_item),
    ).collect()
    actual = {
        (row.doc_id, row.item_id): (row.overlap, row.start, row.stop) for row in leaks
    }
    expected_overlaps = {(0, 0): 40, (0, 1): 40, (1, 0): 40, (1, 1): 540, (2, 2): 2500}
    assert actual == {
        pair: (overlap, 900, 900 + overlap)
        for pair, overlap in expected_overlaps.items()
    }


def test_flags_all_verbatim_leaks_in_sample_corpus(spark, data_dir):
    docs, items = (
        queries.read_corpus_table(spark, data_dir, name).collect()
        for name in ("documents", "benchmark")
    )
    verbatim_ids = {
        doc.doc_id for doc in docs if any(item.text in doc.text for item in items)
    }
    rows = queries.benchmark_contamination(spark, data_dir).collect()
    flagged_ids = {row.doc_id for row in rows if row.contaminated}
    assert (
        len(rows) == len(docs)
        and verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) < len(docs) / 10
    )


def test_handles_ties_duplicate_rows_column_collisions_and_empty_input(spark):
    docs_df = make_documents_df(
        spark, [ITEM, ITEM, None, "clean"], [1, 1, 2, None], item_id=["mine"] * 4
    )
    benchmark_df = make_benchmark_df(spark, ITEM, ITEM)
    flagged = sorted(map(tuple, flag_contaminated(docs_df, benchmark_df).collect()))
    assert flagged == [(1, True, 2, 0, 1), (2, False, 0, None, None)]
    assert [
        tuple(row) for row in drop_contaminated(docs_df, benchmark_df).collect()
    ] == [(2, None, "mine")]
    assert (
        find_leaks(docs_df, make_benchmark_df(spark)).collect()
        == find_leaks(make_documents_df(spark, []), benchmark_df).collect()
        == []
    )
