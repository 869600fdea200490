"""From crawled documents to a training mix, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that go on.  Stages
are written as Parquet and read again, so a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm import decontamination, language_id, mixing, secret_scan, similarity_join
from rillet.llm.tables import keep, read


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a recognisable language.

    Texts go that are null, have no letter, or match their nearest language less than every
    labelled document whose language was found, such as those in a script never learned.  Rows
    with the same id go together.
    """
    profiles = language_id.learn_profiles(docs)
    found = keep(language_id.identify(docs.select("doc_id", "lang", "text"), profiles, with_text=False), "languages")
    near = (F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") > 0)
    least = found.where(near & (F.col("lang") == F.col("lang_pred"))).agg(F.min("score")).first()[0]
    strange = keep(found.where(~near | (F.col("score") < F.lit(least or 0.0))).select(F.col("doc_id").alias("strange")), "unknown-languages")
    return docs.join(strange, F.col("doc_id").eqNullSafe(F.col("strange")), "left_anti")


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return similarity_join.without_copies(docs)


def no_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontamination.remove_contaminated(docs, read(spark, data_dir, "benchmark"))


def no_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets blotted out of their texts."""
    return secret_scan.redact(docs)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the mix of sources takes, with the number of words taken of each."""
    return mixing.mix(docs).where("taken > 0")


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("decontamination", no_benchmarks),
    ("secrets", no_secrets),
    ("mix", mixed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
