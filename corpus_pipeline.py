"""From raw documents to packed training sequences.

Each stage takes what the one before it kept: texts in no known language go, toxic ones go, one
of each group of near copies stays, secrets are blacked out, and the rest is packed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm import language, secrets, toxicity
from lakeforge.llm.minhash import near_duplicates
from lakeforge.llm.packing import pack_documents
from lakeforge.llm.scratch import Scratch

#: Documents from this score on are left out as toxic.
TOXIC = 0.3


def _small_batches(spark: SparkSession) -> None:
    """Hand texts to Python in batches of few rows, for documents are long and workers stay for all stages."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` but for those whose doc_id is in ``rejected``, which is stored first so that its size is known."""
    return docs.join(Scratch(docs.sparkSession).keep(rejected.select("doc_id")), "doc_id", "left_anti").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without words and those that no known language explains; the source acts as host."""
    _small_batches(spark)
    nothing = F.lit(None).cast("string")
    evidence = docs.select(F.col("doc_id").alias("id"), "text", F.col("lang").alias("declared"),
                           nothing.alias("suffix"), nothing.alias("domain"), F.col("source").alias("host"))
    found = language.identify(evidence, language.train(docs))
    return _without(docs, found.where(~F.col("accepted")).withColumnRenamed("id", "doc_id"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that the network, trained on the labelled documents, finds toxic."""
    _small_batches(spark)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    network = toxicity.train(docs, labels, learn_from=F.lit(True))
    return _without(docs, toxicity.score(docs, network, limit=TOXIC).where("predicted = 1"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    _small_batches(spark)
    return _without(docs, near_duplicates(docs, words_each=5, percent=80).where(~F.col("kept")))


def black_out_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens in the texts; every document stays."""
    _small_batches(spark)
    return secrets.redact(docs, secrets.train(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of at most 2048."""
    _small_batches(spark)
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), room=2048, end_id=0)


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("secrets", black_out_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each result is stored before the next stage reads it."""
    scratch = Scratch(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, sf_dir))
    return docs
