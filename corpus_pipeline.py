"""A corpus of documents made ready for training, stage by stage.

``STAGES`` lists (name, function); each function takes (spark, docs, sf_dir) and works on all rows
that the one before it kept. ``run`` applies them to the table ``documents`` of a folder and writes
every stage's result below the session's shared folder, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import byte_pairs, host_rules, mixing, personal_data, similar_texts
from shoplake.llm.queries import documents, tokenizer_path
from shoplake.session import materialize


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return host_rules.keep_good_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of equal or similar texts."""
    return similar_texts.keep_one_of_each(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind; ``n_chars`` follows the text."""
    clean = personal_data.redact(docs)
    return clean.select(
        *[F.length("text").cast(t).alias(c) if c == "n_chars" else F.col(f"`{c}`") for c, t in clean.dtypes]
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's documents as often as its target needs."""
    return mixing.mixed_documents(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text to token ids (``ids``) and decode them again (``text``); keeps doc_id and source."""
    return byte_pairs.encode_and_decode(docs.select("doc_id", "source", "text"), tokenizer_path())


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near copies", drop_near_copies),
    ("personal data", redact_personal_data),
    ("source mix", mix_to_weights),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The last stage's result for the documents of ``sf_dir``."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
