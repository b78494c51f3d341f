"""Ready-made runs of the corpus operators over a data folder, with the settings used in production."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrays_overlap,
    col,
    crc32,
    length,
    lit,
    make_valid_utf8,
    sha2,
    size,
    when,
)

from closebook.llm.decontamination import flag_contaminated
from closebook.llm.embedding_dedup import group_similar_embeddings
from closebook.llm.jaccard import group_near_duplicates
from closebook.llm.language_id import fit_language_tagger, identify_languages
from closebook.llm.language_model import score_texts, train_language_model
from closebook.llm.packing import chunk_documents, pack_pieces
from closebook.llm.quality import fit_quality_model, score_quality
from closebook.llm.quality_rules import evaluate_quality_rules
from closebook.llm.repeats import remove_repeats
from closebook.llm.rule_ensemble import RuleEnsemble
from closebook.llm.token_alignment import align_documents, count_links, encode_pairwise
from closebook.llm.token_counts import length_histogram
from closebook.llm.tokenizer_pair import TokenizerPair
from closebook.llm.tokens import TextEncoder
from closebook.llm.url_filter import UrlRule, apply_url_rules
from closebook.sources.tables import table_path

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)
MIN_QUALITY = 0.3
VOCABULARY_FILE = "word_bpe_49k.json"
ALIGNED_VOCABULARY_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
END_OF_DOCUMENT = 1


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the tables `documents`, `labels`, `benchmark`, `pages` and `embeddings`."""
    return spark.read.parquet(table_path(data_dir, name))


def held_out(folds: int = 5, fold: int = 0) -> Column:
    """Whether a document belongs to the fold that models must not learn from."""
    return (crc32(col("doc_id").cast("string")) % folds == fold).alias("held_out")


def train_quality_classifier(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> RuleEnsemble:
    """A classifier fitted to those of the documents that the folder labels, outside the held-out fold."""
    return fit_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out())
    )


def build_training_pieces(
    spark: SparkSession, docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """The documents in pieces of at most 4,096 tokens, with their `ids` and a checksum of those."""
    return chunk_documents(
        docs, _load_encoder(spark, tokenizer_dir), END_OF_DOCUMENT
    ).withColumn("ids_crc32", crc32("ids"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL. A page that no rule fits is allowed."""
    judged = apply_url_rules(read_corpus_table(spark, data_dir, "pages"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose five-word shingles have a Jaccard similarity of 0.75 or more."""
    return group_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality and predict its label."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = score_quality(docs, train_quality_classifier(spark, docs, data_dir))
    return scored.select(
        "doc_id",
        held_out(),
        "score",
        (col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut every repeated string of 400 bytes out: what each document loses, its cleaned `text` and the cut `spans`.

    Where a cut goes through a character, the text has U+FFFD for the rest of it.
    """
    cut = remove_repeats(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    removed = aggregate(
        "spans", lit(0).cast("long"), lambda total, span: total + span.stop - span.start
    )
    return cut.select(
        "doc_id",
        (length("kept") + removed).alias("n_bytes"),
        removed.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        make_valid_utf8(col("kept").cast("string")).alias("text"),
        "spans",
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tell where each piece of every document goes when all are packed into training sequences."""
    pieces = build_training_pieces(
        spark, read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return pack_pieces(pieces.drop("ids"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tell for every document whether it holds a verbatim or edited benchmark item."""
    return flag_contaminated(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a tagger learned from the documents outside the held-out fold."""
    docs = read_corpus_table(spark, data_dir, "documents")
    languages = identify_languages(docs, fit_language_tagger(docs.filter(~held_out())))
    return languages.select("doc_id", held_out(), "lang_pred", "score")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on six sevenths of them."""
    docs = read_corpus_table(spark, data_dir, "documents")
    unseen = held_out(folds=7, fold=2)
    model = train_language_model(docs.filter(~unseen))
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id", unseen, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def token_histogram(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count documents by encoded length, with the quantile and the truncated total at each length."""
    return length_histogram(
        read_corpus_table(spark, data_dir, "documents"),
        _load_encoder(spark, tokenizer_dir),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the embeddings whose cosine is 0.9 or more, and keep one of each group."""
    return group_similar_embeddings(read_corpus_table(spark, data_dir, "embeddings"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much every document repeats itself, and tell whether the quality rules keep it."""
    judged = evaluate_quality_rules(read_corpus_table(spark, data_dir, "documents"))
    basic = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select(
        "doc_id",
        *(f"measures.{name}" for name in basic),
        arrays_overlap("broken", lit(["too_short", "repeated_words"])).alias(
            "base_failed"
        ),
        (size("broken") == 0).alias("kept"),
        *(
            f"measures.{name}"
            for name in ("repeat_chars", "n_repeats", "longest_repeat")
        ),
        array_join("broken", ",").alias("broken_rules"),
    )


def tokenizer_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align every document's byte-level and SentencePiece tokens, and tell how usual its links are in the corpus."""
    tokenizers = TokenizerPair(
        spark,
        *(_vocabulary_path(name, tokenizer_dir) for name in ALIGNED_VOCABULARY_FILES),
    )
    encoded = encode_pairwise(
        read_corpus_table(spark, data_dir, "documents"), tokenizers
    )
    sizes = {"n_a": "a_ids", "n_b": "b_ids", "n_groups": "a_ends"}
    return align_documents(encoded, count_links(encoded), spelled=True).select(
        "doc_id",
        *(size(column).cast("long").alias(name) for name, column in sizes.items()),
        *("n_links", "n_best", "count_sum"),
        when(col("n_links") > 0, sha2("groups", 256))
        .otherwise("")
        .alias("groups_sha256"),
    )


def _load_encoder(spark: SparkSession, tokenizer_dir: str | None) -> TextEncoder:
    return TextEncoder(
        spark, _vocabulary_path(VOCABULARY_FILE, tokenizer_dir), word_by_word=True
    )


def _vocabulary_path(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
