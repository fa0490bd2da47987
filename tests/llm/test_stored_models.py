"""Tests for saving and loading classifiers. The languages, HTML page and toxic word are synthetic."""

import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from tests.llm.corpora import generate_text
from tillcast.llm import toxicity
from tillcast.llm.extraction import labeller
from tillcast.llm.language import LanguageFilters, fit_language_filters
from tillcast.llm.stored_models import load_model, save_model
from tillcast.runtime import create_small_dataframe


def save_and_reload(spark, model, folder):
    save_model(spark, model, f"{folder}/model")
    return load_model(spark, type(model), f"{folder}/model")


def test_language_filters_round_trip_and_cannot_be_overwritten(spark, tmp_path):
    texts = [generate_text(1, 200), generate_text(2, 200, ["zx", "qy", "wh"])]
    filters = fit_language_filters(
        create_small_dataframe(
            spark, zip(texts, ["aa", "zz"]), "text string, lang string"
        )
    )
    reloaded = save_and_reload(spark, filters, tmp_path)

    assert reloaded.languages == ("aa", "zz")
    assert reloaded.predict(pa.array(texts)) == filters.predict(pa.array(texts))
    with pytest.raises(AnalysisException, match="already exists"):
        save_model(spark, filters, f"{tmp_path}/model")
    with pytest.raises(TypeError, match="holds a LanguageFilters"):
        load_model(spark, toxicity.ToxicityModel, f"{tmp_path}/model")


def test_reloaded_labeller_extracts_same_text(spark, tmp_path):
    config = labeller.LabellerTrainingConfig(layouts=100, steps=60)
    model = labeller.train(labeller.build_weakly_labelled_examples([], config), config)
    pages = pa.array(
        [
            f"<nav><a>home</a></nav><article><p>{generate_text(1, 90)}</p></article><footer>end</footer>"
        ]
    )
    reloaded = save_and_reload(spark, model, tmp_path)

    assert reloaded.names == model.names
    assert (
        reloaded.extract(pages).to_pylist()
        == model.extract(pages).to_pylist()
        == [generate_text(1, 90)]
    )


def test_reloaded_toxicity_model_filters_streaming_input(spark, tmp_path):
    clean = [generate_text(n, 40) for n in range(90)]
    toxic = [f"{generate_text(-n, 20)} grobnak" for n in range(1, 31)]
    model = save_and_reload(
        spark,
        toxicity.train(clean, toxic, toxicity.ToxicityTraining(steps=80)),
        tmp_path,
    )
    input_df = create_small_dataframe(
        spark,
        [(1, generate_text("new", 30)), (2, "ba grobnak do"), (3, None)],
        "doc_id long, text string",
    )
    input_df.write.parquet(f"{tmp_path}/in")

    filtered_df = toxicity.drop_toxic(
        spark.readStream.schema(input_df.schema).parquet(f"{tmp_path}/in"), model
    )
    writer = filtered_df.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", f"{tmp_path}/progress"
    )
    writer.start(f"{tmp_path}/out", "parquet").awaitTermination()

    assert sorted(
        row.doc_id for row in spark.read.parquet(f"{tmp_path}/out").collect()
    ) == [1, 3]


def test_load_rejects_directory_without_complete_model(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no finished model"):
        load_model(spark, LanguageFilters, str(tmp_path))
