"""Jobs over the stored tables of documents, labels and embeddings, one for each operator."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.llm import bit_packing, distinct_word_bpe, embedding_dedup, exact_dedup, near_dedup, packing, rule_ensemble, token_totals, toxicity, va_file
from hoopline.llm.staging import documents
from hoopline.session import run_folder

#: How texts are split before the merges of the ranked byte tokens.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_file(name: str) -> str:
    """A file in the folder of public tokenizers, which TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def text_hash(doc_id: Column) -> Column:
    """A number that splits documents for good into those to learn from and those held out."""
    return F.crc32(doc_id.cast("string").cast("binary"))


def labelled(spark: SparkSession, root: str, label: str, learn: Column, rows: int = 20_000) -> DataFrame:
    """text and label of a fixed random choice of at most ``rows`` documents that may be learned from."""
    labels = spark.read.parquet(f"{root.rstrip('/')}/labels.parquet").where(learn & F.col(label).isNotNull())
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).select("doc_id", F.col(label).alias("label"))
    return documents(spark, root).join(F.broadcast(chosen), "doc_id").select("text", "label")


def quality_model(spark: SparkSession, root: str) -> rule_ensemble.RuleModel:
    """The rule ensemble, learned from two thirds of the labels."""
    return rule_ensemble.fit_rules(labelled(spark, root, "quality", text_hash(F.col("doc_id")) % 3 != 1))


def toxicity_lexicon(spark: SparkSession, root: str) -> toxicity.Lexicon:
    """The lexicon, learned from four fifths of the labels."""
    return toxicity.fit_lexicon(labelled(spark, root, "toxic", text_hash(F.col("doc_id")) % 5 != 0))


def verdicts(scores: DataFrame, held_out: Column) -> DataFrame:
    """doc_id, held_out, score and predicted label."""
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as unpadded training sequences of at most 2048 tokens, in one bucket per length,
    and list the sequences from there with checksums of their ids."""
    pieces = packing.pack(documents(spark, root), tokenizer_file("word_bpe_49k.json"), end_id=1)
    path = f"{run_folder(spark, 'sequences')}/buckets"
    packing.write_buckets(pieces, path)
    return spark.read.schema(pieces.schema).parquet(path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", F.lit(0).cast("bigint").alias("offset")
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, from rules learned on the labels."""
    scores = rule_ensemble.score_quality(documents(spark, root), quality_model(spark, root))
    return verdicts(scores, text_hash(F.col("doc_id")) % 3 == 1)


def byte_bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token count, checksum of the ids and checksum of the decoded bytes of every document."""
    ranks = distinct_word_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    decoded = distinct_word_bpe.decode(distinct_word_bpe.encode(documents(spark, root), ranks, SPLIT_PATTERN), ranks)
    n_tokens = (F.octet_length("ids") / 4).cast("bigint")
    return decoded.select("doc_id", n_tokens.alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 highest inner products of every twentieth embedding with all others."""
    vectors = spark.read.parquet(f"{root.rstrip('/')}/embeddings.parquet")
    return va_file.top_k(vectors, F.col("vec_id") % 20 == 0, k=20, scale=64)


def corpus_token_totals(spark: SparkSession, root: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version, committed as the corpus' first batch."""
    path = f"{run_folder(spark, 'token-totals')}/totals"
    counts = token_totals.count_tokens(documents(spark, root), tokenizer_file("byte_bpe_50k.json"), "byte_bpe_50k")
    token_totals.commit(token_totals.signed_changes(inserted=counts), path, "corpus")
    return token_totals.totals(spark, path)


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as a bit-packed token table and list, from that table, where each one lies."""
    path = f"{run_folder(spark, 'tokens')}/blocks"
    bit_packing.write_tokens(documents(spark, root), path, tokenizer_file("byte_bpe_50k.json"), end_id=0, vocabulary=50_257)
    stored = bit_packing.read_tokens(spark, path)
    return stored.select("doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def exact_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """For every document the one that stays among its exact copies."""
    groups = exact_dedup.copy_groups(documents(spark, root))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def near_copy_components(spark: SparkSession, root: str) -> DataFrame:
    """For every document the component of near copies it belongs to, by three-word shingles at 85 %."""
    return near_dedup.near_copies(documents(spark, root), words=3, percent=85)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, from a lexicon learned on the labels."""
    scores = toxicity.score_toxicity(documents(spark, root), toxicity_lexicon(spark, root))
    return verdicts(scores, text_hash(F.col("doc_id")) % 5 == 0)


def near_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """For every embedding its links to others of its label at a cosine of 0.98, and their component."""
    return embedding_dedup.near_vectors(spark.read.parquet(f"{root.rstrip('/')}/embeddings.parquet"), cosine=0.98)
