"""Language and quality models: held-out accuracy and odd rows."""

from pyspark.sql import functions as F

from curbside.llm import jobs, language_id, quality
from tests.conftest import data_dir

DOC = "doc_id long, text string, lang string, source string, n_chars long"


def test_language_accuracy_on_held_out_documents(spark):
    tables = data_dir("sf0.01")
    found = jobs.document_languages(spark, tables)
    truth = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    held = found.filter("held_out").join(truth, "doc_id")
    assert held.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.95
    assert found.filter("score < 0 OR score > 1 OR score IS NULL").isEmpty()


def test_texts_without_letters_have_no_language(spark):
    rows = [(i, "the cat and the dog", "en", "s", 1) for i in range(5)]
    rows += [(i, "le chat et le chien", "fr", "s", 1) for i in range(5, 10)]
    docs = spark.createDataFrame(rows + [(20, "the", None, "s", 1), (21, None, "en", "s", 1)], DOC)
    model = language_id.fit(docs)
    asked = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (4, "the dog"), (5, "le chien " * 9000)], "id int, text string")
    found = {row[0]: row[1] for row in asked.select("id", model.predict(F.col("text"))["lang"]).collect()}
    assert found == {1: "und", 2: "und", 3: "und", 4: "en", 5: "fr"}
    empty = language_id.fit(docs.limit(0))
    assert asked.select(empty.predict(F.col("text"))["lang"]).distinct().collect()[0][0] == "und"


def test_quality_accuracy_on_held_out_labels(spark):
    tables = data_dir("sf0.01")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    held = jobs.document_quality(spark, tables).filter("held_out").join(labels, "doc_id")
    assert held.select(F.avg((F.col("quality") == F.col("predicted")).cast("double"))).first()[0] > 0.9


def test_quality_without_labels_is_undecided(spark):
    docs = spark.createDataFrame([(1, "some text", "en", "s", 9), (2, None, None, None, None)], DOC)
    labels = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    model = quality.fit(docs, labels)
    assert [row[0] for row in docs.select(model.score(F.col("text"))).collect()] == [0.5, 0.5]
