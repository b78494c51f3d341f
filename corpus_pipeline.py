"""Turn raw documents into training sequences: filter, deduplicate, decontaminate and pack.

Each stage takes the previous stage's full output and processes every text without truncation. All stages but the
last preserve their input columns, whatever their names. The last returns token IDs, so its output is all that
training needs: `closebook.llm.packing.assemble_sequences` converts it to one row per sequence.

Null text is treated as empty: the classifier scores it, no later stage drops it, and it is packed as just the end
token. Near-duplicate removal also drops duplicate rows and rows without a `doc_id`. Empty input gives empty output.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from closebook.llm.decontamination import drop_contaminated
from closebook.llm.jaccard import drop_near_duplicates
from closebook.llm.packing import pack_pieces
from closebook.llm.quality import filter_by_quality_score
from closebook.llm.queries import (
    MIN_QUALITY,
    train_quality_classifier,
    read_corpus_table,
    build_training_pieces,
)
from closebook.llm.repeats import deduplicate_substrings
from closebook.storage.scratch import materialize, staged


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the rule-ensemble quality classifier rejects."""
    return filter_by_quality_score(
        docs, train_quality_classifier(spark, docs, sf_dir), MIN_QUALITY
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest ID in each cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of over 50 words or 400 bytes, and drop documents left empty as a result."""
    deduped = deduplicate_substrings(docs, min_bytes=400, min_words=51)
    return (
        deduped.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a verbatim or edited benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a training sequence, with its token `ids` as the last column."""
    packed = pack_pieces(build_training_pieces(spark, docs))
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", keep_one_per_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result in the shared scratch directory.

    Each stage's output is deleted once the next is written, so at most two exist at a time.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with ExitStack() as staged_tables:
        for stage in intermediate_stages:
            with staged_tables.pop_all():
                docs = staged_tables.enter_context(staged(stage(spark, docs, sf_dir)))
        return materialize(final_stage(spark, docs, sf_dir))
