"""Prepare a corpus for training: from raw documents to token ids.

Each stage takes the documents that the one before kept.  ``run`` stores the result of
every stage in the cluster's shared folder and reads it back, so a lost executor never
costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import language_id, mixing, personal_data, sentencepiece_codec, shingle_join
from quarry.llm.tables import read_corpus, stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a main language, and note the language found in ``lang``."""
    return language_id.keep_main_language(docs, language_id.corpus_model(docs))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return shingle_join.drop_near_copies(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by the name of its kind, and bring ``n_chars`` up to date."""
    return personal_data.redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Thin out poor and toxic text until the target shares hold; good documents all stay."""
    return mixing.draw_documents(docs, mixing.labelled_domains(read_corpus(spark, data_dir, "labels")))


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document, beside its id, language and source."""
    return sentencepiece_codec.append_pieces(docs, sentencepiece_codec.read_model())


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("personal data", redact_personal_data),
    ("mixing", mix_to_targets),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents`` below ``data_dir``."""
    docs = read_corpus(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "corpus-" + name.replace(" ", "-"))
    return docs
