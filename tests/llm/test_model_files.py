import numpy as np
import pytest

from haberdash.llm.language_model import Sampler, train_language_model
from haberdash.llm.model_files import load_model, save_model
from haberdash.llm.perplexity import score_documents
from haberdash.llm.quality import QualityModel, assess_quality
from haberdash.llm.quality_features import BUCKET_BITS
from haberdash.llm.semi_crf import Span, fit_span_model, tag_lines
from haberdash.llm.url_filter import UrlModel
from haberdash.sources.storage import scratch_scope
from tests.llm.texts import make_documents_df, generate_text, make_df
from tests.support.tables import assert_same_rows, collect_rows

QUALITY_MODEL = QualityModel(
    np.random.default_rng(0).random(1 << BUCKET_BITS, np.float32), -3.5
)


@pytest.fixture
def reloaded(spark, tmp_path):
    def save_and_load(model):
        save_model(spark, model, str(tmp_path))
        return load_model(spark, str(tmp_path))

    return save_and_load


def test_saved_language_model_works_after_scratch_table_cleanup(spark, reloaded):
    docs_df = make_documents_df(spark, [(n, generate_text(n)) for n in range(20)])
    with scratch_scope():
        model = train_language_model(docs_df, Sampler(burn_in=0, samples=1))
        expected = collect_rows(score_documents(docs_df, model, waves=1))
        loaded_model = reloaded(model)
    assert_same_rows(score_documents(docs_df, loaded_model, waves=1), expected)


def test_quality_model_round_trip_preserves_probabilities(spark, reloaded):
    docs_df = make_documents_df(spark, [(n, generate_text(n)) for n in range(5)])
    expected = collect_rows(assess_quality(docs_df, QUALITY_MODEL))
    assert_same_rows(assess_quality(docs_df, reloaded(QUALITY_MODEL)), expected)


def test_span_model_round_trip_preserves_predictions(reloaded):
    # The room number is made up for the test.
    line = "meet in room 12b today"
    span = Span("room", 13, 16)
    model = reloaded(fit_span_model([(line, [span])] * 64, epochs=10))
    assert list(tag_lines([line], model)) == [(0, span)]


def test_url_model_round_trip_preserves_populated_and_empty_tables(spark, reloaded):
    lexicon_df = make_df(spark, [("casino", 3)], "word string, count bigint")
    weights_df = make_df(spark, [], "field string, token string, weight double")
    model = reloaded(UrlModel(lexicon_df, -0.25, weights_df))
    assert (collect_rows(model.lexicon), model.prior) == (
        [{"word": "casino", "count": 3}],
        -0.25,
    )
    assert model.weights.dtypes == weights_df.dtypes and model.weights.isEmpty()


def test_save_rejects_overwrite_and_load_rejects_incomplete_model(spark, tmp_path):
    (tmp_path / "blocks").mkdir()
    with pytest.raises(FileExistsError):
        save_model(spark, QUALITY_MODEL, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        load_model(spark, str(tmp_path))
