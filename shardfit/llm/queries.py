"""Each operator applied to its whole table with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardfit.llm.grid_join import near_vectors
from shardfit.llm.language import identify_languages, train_text_model
from shardfit.llm.mixing import mix_sources, mixed_documents
from shardfit.llm.ngram_join import near_documents
from shardfit.llm.packing import pack_documents, pack_sequences
from shardfit.llm.quality import score_quality, train_quality
from shardfit.llm.quality_rules import judge_documents
from shardfit.llm.search import search_documents
from shardfit.llm.token_alignment import align_tokens
from shardfit.session import ensure_checkpoint_dir, join_small, table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def word_tokenizer_file() -> str:
    return tokenizer_file("word_bpe_49k.json")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every piece of every document, placed in sequences of at most 2048 tokens."""
    return pack_documents(table(spark, sf_dir, "documents"), word_tokenizer_file(), capacity=2048)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words taken of each document so that the sources weigh 3, 1, 2, repeating, in 150% of all words."""
    mix = mix_sources(table(spark, sf_dir, "documents"), weights=(3, 1, 2), share=1.5, most=2.0)
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def _document_evidence(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.lit(None).cast("long").alias("page_id"), "text", F.lit(False).alias("markup"),
                       F.col("lang").alias("declared"), F.col("source").alias("host"))


def _language_model(docs: DataFrame):
    return train_text_model(docs.select("text", F.col("lang").alias("language")))


def row_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document and every web page; ``doc_id`` or ``page_id`` is null, as the row is the other."""
    docs, pages = table(spark, sf_dir, "documents"), table(spark, sf_dir, "pages")
    declared = F.regexp_extract("html", r"(?i)<html[^>]*\blang\s*=\s*[\"']?([A-Za-z-]+)", 1)
    web = pages.select(F.lit(None).cast("long").alias("doc_id"), "page_id", F.col("html").alias("text"),
                       F.lit(True).alias("markup"), F.nullif(declared, F.lit("")).alias("declared"),
                       F.lower(F.regexp_extract("url", r"^[a-z]+://([^/:?#]+)", 1)).alias("host"))
    return identify_languages(_document_evidence(docs).unionByName(web), *_language_model(docs))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The probability that each document is of good quality, and whether it is kept."""
    docs = table(spark, sf_dir, "documents")
    return score_quality(docs, train_quality(docs, table(spark, sf_dir, "labels")))


def near_embedding_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classes of embeddings of equal label whose cosine is at least 0.98."""
    return near_vectors(table(spark, sf_dir, "embeddings"), least=0.98)


def near_document_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classes of documents whose sets of 5-word shingles have a Jaccard similarity of at least 0.75."""
    return near_documents(table(spark, sf_dir, "documents"), least="0.75")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the quality classifier, trained on them and the labels, does not reject."""
    return score_quality(docs, train_quality(docs, table(spark, sf_dir, "labels")), keep_columns=True)


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` is not in ``ids``.  Their texts stay where they are unless these are very many."""
    ensure_checkpoint_dir(docs.sparkSession)
    ids = ids.distinct().checkpoint()
    return join_small(docs, ids, "doc_id", "left_anti", small_rows=ids.count()).select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without those whose language stays in doubt.  Documents without an id stay."""
    doubtful = identify_languages(_document_evidence(docs), *_language_model(docs)).where(~F.col("kept"))
    return _without(docs, doubtful.where("doc_id is not null").select("doc_id"))


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near copies, the one of smallest id, and one row of it."""
    copies = near_documents(docs, least="0.75").where("component_id != doc_id").select("doc_id")
    left = _without(docs, copies)
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id").checkpoint()
    if repeated.isEmpty():
        return left
    return left.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(
        left.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"]))


def mix_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the mix of sources takes them."""
    return mixed_documents(docs, mix_sources(docs, weights=(3, 1, 2), share=1.5, most=2.0))


def pack_mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of at most 2048 tokens that hold all documents."""
    return pack_sequences(docs, word_tokenizer_file(), capacity=2048)


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each document whose id is divisible by 20, the ten documents that its whole text finds best."""
    docs = table(spark, sf_dir, "documents")
    asked = docs.where("doc_id % 20 = 0").select(F.col("doc_id").alias("query_id"), "text")
    return search_documents(docs, asked, k=10)


def token_correspondence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How each document's tokens by a byte-level tokenizer and by a piece tokenizer correspond."""
    return align_tokens(table(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What quality rules find in each document, and whether it is kept given the record of its source."""
    return judge_documents(table(spark, sf_dir, "documents"))
