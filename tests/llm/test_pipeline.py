"""The stages of the corpus pipeline and the whole run, on small tables with odd rows."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component string, kept boolean"
ENGLISH = "the old man walked along the river and thought about the long winter that was over now"


@pytest.fixture(scope="module")
def folder(spark, data_root, tmp_path_factory):
    """Given documents with made-up ones, NULLs in every column, and columns whose names the operators use inside."""
    folder = str(tmp_path_factory.mktemp("pipeline"))
    given = spark.read.parquet(f"{data_root}/odd/documents.parquet").orderBy("doc_id").limit(400).collect()
    rows = [(r.doc_id, r.text, r.lang, r.source, r.n_chars, "extra", None) for r in given]
    first = max(r[0] for r in rows) + 1
    made = [None, "", " \n ", ENGLISH, ENGLISH, ENGLISH + " password: hunter42x.", "x" * 50_000]
    rows += [(first + k, text, None, None, None, None, None) for k, text in enumerate(made)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.read.parquet(f"{data_root}/odd/labels.parquet").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def ids(df):
    return [r.doc_id for r in df.select("doc_id").orderBy("doc_id").collect()]


def made_up(docs):
    """Ids of the made-up documents, in their order."""
    return ids(docs.where("source is null and component is null"))


def test_blank_texts_go_and_plain_ones_stay(spark, docs, folder):
    left = pipeline.keep_known_languages(spark, docs, folder)
    made = made_up(docs)
    assert left.schema == docs.schema and set(made[:3]).isdisjoint(ids(left)) and set(made[3:6]) <= set(ids(left))
    assert left.count() > 0.8 * docs.where("trim(text) <> ''").count()


def test_one_of_each_group_of_copies_stays(spark, docs, folder):
    left = pipeline.drop_near_copies(spark, docs, folder)
    made = made_up(docs)
    assert left.schema == docs.schema and {*made[:4], made[6]} <= set(ids(left)) and made[4] not in ids(left)
    words = left.where("size(split(trim(text), '\\\\s+')) > 5").groupBy(F.lower("text")).count()
    assert words.where("count > 1").isEmpty()


def test_secrets_are_blacked_out_and_all_documents_stay(spark, docs, folder):
    left = pipeline.black_out_secrets(spark, docs, folder)
    assert left.schema == docs.schema and ids(left) == ids(docs)
    text = left.where(F.col("doc_id") == made_up(docs)[5]).first().text
    assert "hunter42x" not in text and text.startswith(ENGLISH)
    assert left.where("text is not null and n_chars <> length(text)").isEmpty()


def test_every_document_that_is_left_is_packed(spark, docs, folder):
    assert set(ids(pipeline.pack(spark, docs, folder))) == set(ids(docs))


def test_the_whole_run(spark, folder, docs):
    packed = pipeline.run(spark, folder)
    made = made_up(docs)
    left = set(ids(packed))
    assert left < set(ids(docs)) and len(left) > 100
    assert left.isdisjoint(made[:3]) and len(left & set(made[3:5])) == 1
    assert packed.where("length > 2048 or length < 1").isEmpty()


def test_the_whole_run_over_empty_tables(spark, docs, tmp_path):
    docs.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert pipeline.run(spark, str(tmp_path)).collect() == []
