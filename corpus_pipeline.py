"""Turn raw documents into packed training sequences, in five stages.

Documents of poor quality go first, then toxic ones, exact copies and near copies; what remains is cut
into token sequences. Each stage is written to storage and the next reads it from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopline.llm import exact_dedup, near_dedup, packing, queries, rule_ensemble, toxicity
from hoopline.llm.staging import documents, stored


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the rule ensemble finds good."""
    return rule_ensemble.keep_good(docs, queries.quality_model(spark, sf_dir))


def civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the lexicon does not find toxic."""
    return toxicity.keep_civil(docs, queries.toxicity_lexicon(spark, sf_dir))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near copies: five-word shingles, 80 % alike."""
    return near_dedup.drop_near_copies(docs, words=5, percent=80)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of at most 2048 tokens with their ids."""
    return packing.pack(docs, queries.tokenizer_file("word_bpe_49k.json"), end_id=1)


STAGES = [
    ("quality", good_quality),
    ("toxicity", civil),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents under ``sf_dir``; the result is the packed sequences."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
