"""Held-out accuracy of the text models, and their answers for odd texts."""

import pytest

from ferry.llm import language, quality, toxicity
from tests.conftest import tables


def test_language_of_held_out_documents(spark):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(tables("sf0.01") + "/documents.parquet").collect()}
    rows = [r for r in language.document_languages(spark, tables("sf0.01")).collect() if r.held_out]
    assert sum(truth[r.doc_id] == r.lang_pred for r in rows) > 0.95 * len(rows)


def test_inserted_characters_stay_close():
    kernel = toxicity.LandmarkKernel(("scoundrel",))
    near = kernel.similarities(["scoundrel", "scoxundrel", "meadow"])
    assert near[0][0] > 0.99 and near[1][0] > 0.5 and near[2] is None


# Spellings made up for this test.
@pytest.mark.parametrize("text", [
    "i-d-i-o-t", "i*d*i*o*t!", "ixdxixoxt", "i.d.i.o.t", "i..d..i..o..t", "id**iot", "id..iot", "id--io--t",
    "you_are_an_idiot_and_a_liar", "youareanidiotandaliar", "you_are_an_i-d-i-o-t_and_a_liar", "これはidiotという言葉です"])
def test_gapped_and_enclosed_words_are_found(text):
    close, = toxicity.LandmarkKernel(("idiot", "scoundrel")).describe([f"a quiet meadow {text} by the river"])
    assert close[0] > 0.99 and close[1] == 0


def test_gapped_word_within_a_long_run_stays_close():
    close, calm = toxicity.LandmarkKernel(("idiot",)).describe(["youareanidxiotandaliar", "thequietmeadowbytheriver"])
    assert close[0] > 0.5 and calm[0] == 0


def test_text_counts():
    assert quality.text_counts("a b c\na b c\n\n# x") == (8, 8, 1, 1, 6)
    assert quality.text_counts("") == (0, 0, 0, 0, 0)
