"""Language identification by Bayesian fusion of text and address evidence.

The likelihood of a text under hashed byte trigrams of each language is combined with the
declared markup language, the suffix of the address and a prior for its host. What a
declaration or a suffix says about the language is counted over all rows, and so are the
priors: a host's counts are smoothed by its domain's, and these by those of all rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.llm.scratch import Scratch
from lakeforge.llm.words import text_bytes, text_slices

#: The language of a text that no known one explains better than evenly spread trigrams.
UNKNOWN = "und"
BUCKETS = 1 << 16
#: Trigrams of a text depend on one another, so their evidence counts for less, and up to a limit.
WEIGHT, MOST_EVIDENCE = 0.2, 40.0
#: Rows that the coarser level is worth in a prior or a table of evidence.
SMOOTHING = 5.0

#: Share of a language's trigrams that are taken to be spread evenly, as names and codes are.
EVEN = 0.3

#: Letters in lower case; digits, marks and blanks are all alike.
_LETTERS = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 0 for b in range(256)], np.uint32)


@dataclass(frozen=True)
class TrigramModel:
    """Languages, the unknown one last, and the log likelihood of each trigram bucket under them."""

    languages: tuple[str, ...]
    logs: np.ndarray


def _buckets(data: np.ndarray) -> np.ndarray:
    """Bucket of the trigram that begins at each byte but the last two; 0 if it has fewer than two letters."""
    low = _LETTERS[data]
    one, two, three = low[:-2], low[1:-1], low[2:]
    mixed = (one * np.uint32(0x9E3779B1) ^ two * np.uint32(0x85EBCA77) ^ three * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F)
    letters = (one > 0).astype(np.uint8) + (two > 0) + (three > 0)
    return np.where(letters > 1, (mixed >> np.uint32(16)) | np.uint32(1), 0)


def train(docs: DataFrame, most_each: int = 400) -> TrigramModel:
    """Learn trigrams from up to ``most_each`` texts of each language in the column lang.

    Texts are taken whole, in the order of a hash of doc_id.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = docs.where("lang IS NOT NULL AND text <> ''").select("doc_id", "lang").withColumn("place", F.row_number().over(order)).where(F.col("place") <= most_each)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("lang", "text").collect()
    languages = sorted({r["lang"] for r in rows})
    counts = np.zeros((len(languages), BUCKETS))
    for row in rows:
        data = np.frombuffer(row["text"].encode(), np.uint8)
        if len(data) > 2:
            counts[languages.index(row["lang"])] += np.bincount(_buckets(data), minlength=BUCKETS)
    counts[:, 0] = 0
    even = 2 / BUCKETS
    logs = np.log((1 - EVEN) * counts / np.maximum(counts.sum(1, keepdims=True), 1) + EVEN * even)
    logs = np.vstack([logs, np.full((1, BUCKETS), np.log(even))])
    logs[:, 0] = 0
    return TrigramModel((*languages, UNKNOWN), logs.astype(np.float32))


def _text_evidence(rows: DataFrame, model: TrigramModel) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        logs = shared.value.logs
        for batch in (part for whole in batches for part in text_slices(whole, 1, 1 << 20)):
            data, offsets = text_bytes(batch.column(1))
            sums = np.zeros((len(offsets), len(logs)))
            if len(data) > 2:
                found = _buckets(data)
                for k, row in enumerate(logs):
                    total = np.concatenate([[0], np.cumsum(row[found], dtype=np.float64)])
                    sums[:-1, k] = total[np.maximum(offsets[1:] - 2, offsets[:-1]).clip(0, len(found))] - total[offsets[:-1].clip(0, len(found))]
            sums = WEIGHT * sums[:-1]
            sums = np.maximum(sums - sums.max(1, keepdims=True), -MOST_EVIDENCE)
            ends = pa.array(np.arange(0, sums.size + 1, len(logs), dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(ends, pa.array(sums.ravel())), *batch.columns[2:], pa.array(sums.argmax(1).astype(np.int32)),
                 pc.not_equal(pc.utf8_trim_whitespace(pc.fill_null(batch.column(1), "")), "")],
                ["id", "likely", *batch.schema.names[2:], "guess", "has_text"])

    return rows.mapInArrow(run, "id long, likely array<double>, declared string, suffix string, domain string, host string, guess int, has_text boolean")


def identify(rows: DataFrame, model: TrigramModel, least: float = 0.5) -> DataFrame:
    """Most probable language of each row, with all evidence taken together.

    ``rows`` needs id, text, declared, suffix, domain and host; each of the last four may be
    null, and then says nothing. Returns id, language, probability, text_language (what the
    text alone says) and accepted: whether a known language has a probability of ``least``. An
    empty text leaves the decision to the other evidence, and is not accepted.
    """
    scratch = Scratch(rows.sparkSession)
    n = len(model.languages)
    texts = scratch.keep(_text_evidence(rows.select("id", "text", F.lower("declared").alias("declared"), "suffix", "domain", "host"), model))
    sums = F.array(*[F.count_if((F.col("guess") == k) & F.col("has_text")) for k in range(n)])
    overall = texts.agg(sums).first()[0]
    shares = [(x + 1) / (sum(overall) + n) for x in overall]
    everywhere = F.array(*[F.lit(x) for x in shares])

    def counted(level: str) -> DataFrame:
        return texts.where(F.col(level).isNotNull()).groupBy(level).agg(sums.alias(f"{level}_counts"))

    def smoothed(counts: str, coarser: Column) -> Column:
        """Shares of languages in the other rows of a level, with the coarser level as some more rows."""
        others = F.transform(F.coalesce(counts, F.array_repeat(F.lit(0).cast("long"), n)),
                             lambda x, k: x - F.when((k == F.col("guess")) & F.col("has_text") & F.col(counts).isNotNull(), 1).otherwise(0))
        total = F.aggregate(others, F.lit(0).cast("long"), lambda a, b: a + b) + SMOOTHING
        return F.transform(F.arrays_zip(others.alias("n"), coarser.alias("p")), lambda x: (x["n"] + SMOOTHING * x["p"]) / total)

    def says(counts: str) -> Column:
        """Log likelihood of a declaration or suffix under each language, up to a constant."""
        return F.transform(F.arrays_zip(F.coalesce(counts, F.array_repeat(F.lit(0).cast("long"), n)).alias("n"), F.lit(overall).alias("of")),
                           lambda x: F.when(F.col(counts).isNull(), 0.0).otherwise(F.log((x["n"] + 0.5) / (x["of"] + SMOOTHING))))

    joined = texts
    for level in ("declared", "suffix", "domain", "host"):
        joined = joined.join(counted(level), level, "left")
    joined = joined.withColumn("domain_prior", smoothed("domain_counts", everywhere))
    joined = joined.withColumn("prior", smoothed("host_counts", F.col("domain_prior")))
    evidence = F.arrays_zip(F.col("likely").alias("a"), says("declared_counts").alias("b"), says("suffix_counts").alias("c"), F.col("prior").alias("d"))
    fused = joined.withColumn("logs", F.transform(evidence, lambda x: x["a"] + x["b"] + x["c"] + F.log(x["d"])))
    fused = fused.withColumn("top", F.array_max("logs"))
    total = F.aggregate("logs", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("top")))
    names = F.array(*[F.lit(x) for x in model.languages])
    return (fused.select("id", F.element_at(names, F.array_position("logs", F.col("top")).cast("int")).alias("language"),
                         (1 / total).alias("probability"), F.when(F.col("has_text"), F.element_at(names, F.col("guess") + 1)).alias("text_language"), "has_text")
            .withColumn("accepted", F.col("has_text") & (F.col("language") != UNKNOWN) & (F.col("probability") >= least)).drop("has_text"))


def page_evidence(pages: DataFrame) -> DataFrame:
    """What ``identify`` needs from web pages (page_id, url, html): visible text, html's lang and parts of the host."""
    visible = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1))
    found = lambda column: F.when(column != "", column)
    return pages.select(
        F.col("page_id").alias("id"), visible.alias("text"),
        found(F.regexp_extract("html", r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([A-Za-z]{2,8})", 1)).alias("declared"),
        found(F.regexp_extract(host, r"\.([^.]+)$", 1)).alias("suffix"),
        found(F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1)).alias("domain"), found(host).alias("host"))
