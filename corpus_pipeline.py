"""Five-stage pipeline that filters, deduplicates, mixes and tokenizes raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory, and
processes the full output of the previous stage. All but the last preserve the columns of ``docs``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, sha2, size

from crewledger.llm import (
    corpus,
    jaccard_join,
    language_id,
    mixing,
    quality,
    sentence_pieces,
)
from crewledger.workspace import materialize, release


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a line-level quality classifier trained on the corpus's labelled documents."""
    return quality.filter_by_quality_score(
        docs, quality.fit_corpus_model(spark, sf_dir)
    )


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or match none of the corpus's language profiles."""
    train_docs = corpus.load(spark, sf_dir, "documents").filter(~corpus.held_out(5))
    return language_id.filter_languages(
        docs, language_id.fit_language_profiles(train_docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first of each group of documents that share 80% of their five-word shingles."""
    return jaccard_join.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the same size with cyclic source weights 5, 2, 1 (max 3 copies per document)."""
    return mixing.mix_sources(
        docs, mixing.assign_cyclic_weights(docs, mixing.DEFAULT_WEIGHTS)
    ).rows()


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and flag whether its text round-trips."""
    model = sentence_pieces.PieceModel(
        corpus.get_tokenizer_path(sentence_pieces.DEFAULT_MODEL)
    )
    digest = sha2(coalesce("text", lit("")), 256).alias("digest")
    passthrough_cols = ["doc_id", "lang", "source", digest]
    return sentence_pieces.encode_pieces(
        docs, model, passthrough_cols, round_trip=True
    ).select(
        "doc_id",
        "lang",
        "source",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        (sha2("decoded", 256) == col("digest")).alias("round_trips"),
    )


STAGES = [
    ("quality", filter_by_quality),
    ("language", filter_by_language),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("sentence_pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each stage's output as Parquet."""
    docs = corpus.load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir), name)
        release(previous_docs)
    return docs
