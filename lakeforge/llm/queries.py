"""Ready-made jobs over a folder of tables, each ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm import language, secrets, toxicity
from lakeforge.llm.bpe import encode_digests
from lakeforge.llm.byte_bpe import decode_ids, encode_texts
from lakeforge.llm.embeddings import near_duplicate_vectors
from lakeforge.llm.fingerprint import edited_fingerprints
from lakeforge.llm.minhash import near_duplicates
from lakeforge.llm.ngram import train_and_score
from lakeforge.llm.packing import pack_documents
from lakeforge.llm.resampling import resample
from lakeforge.llm.scratch import Scratch
from lakeforge.llm.warc import read_archives, write_archives
from lakeforge.session import run_instant


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def minhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of documents by four-word shingles at a similarity of 0.8."""
    return near_duplicates(_table(spark, folder, "documents"), words_each=4, percent=80)


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of embeddings of equal label at a cosine of 0.93."""
    return near_duplicate_vectors(_table(spark, folder, "embeddings"), least=0.93)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the token ids and of the decoded text of every document."""
    return encode_digests(_table(spark, folder, "documents"), _tokenizer())


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the byte-level token ids and of the decoded bytes of every document."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    decoded = decode_ids(encode_texts(_table(spark, folder, "documents"), ranks), ranks)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def target_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark's texts, with the weight and score of all."""
    return resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), percent=10, seed=2024,
                    least_words=20, buckets=10_000)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of at most 2048 tokens, with a digest of each piece's ids."""
    packed = pack_documents(_table(spark, folder, "documents"), _tokenizer(), room=2048, end_id=0)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness."""
    return edited_fingerprints(_table(spark, folder, "documents"))


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to web archives and read back."""
    archives = Scratch(spark).folder()
    pages = _table(spark, folder, "pages")
    if not write_archives(pages, archives, date=f"{run_instant():%Y-%m-%dT%H:%M:%SZ}"):
        return pages.limit(0).selectExpr("page_id", "0L AS payload_bytes", "'' AS payload_digest", "'' AS record_type", "0L AS refers_to")
    return read_archives(spark, archives, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model of six sevenths of them."""
    scored = train_and_score(_table(spark, folder, "documents"), held_out=_fold(7) == 2)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity")


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every web page, from its text, markup and address."""
    model = language.train(_table(spark, folder, "documents"))
    found = language.identify(language.page_evidence(_table(spark, folder, "pages")), model)
    return found.withColumnRenamed("id", "page_id")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels."""
    docs = _table(spark, folder, "documents")
    network = toxicity.train(docs, _table(spark, folder, "labels"), learn_from=_fold(4) != 2)
    return toxicity.score(docs, network, limit=0.3).withColumn("held_out", _fold(4) == 2)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by rule and all spans."""
    docs = _table(spark, folder, "documents")
    found = secrets.find_secrets(docs, secrets.train(docs))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["kind"] != "model")
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
                        F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
