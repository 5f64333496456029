"""Test language identification: phrase parsing against brute force, and held-out accuracy."""

from __future__ import annotations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkset.llm import LanguageModel, queries, train_language_model
from linkset.llm.automata import SuffixAutomaton
from linkset.llm.language import SEGMENT_BYTES
from tests.comparison import assert_rows_equal

LABELLED_SCHEMA = "text string, lang string"
SAMPLES = [
    (
        "the quick brown fox jumps over the lazy dog and then runs through the woods",
        "en",
    ),
    (
        "der schnelle braune Fuchs springt über den faulen Hund und läuft durch den Wald",
        "de",
    ),
    ("быстрая бурая лиса прыгает через ленивую собаку и бежит через лес", "ru"),
]


def count_phrases(text: bytes, sample: bytes) -> int:
    count = start = 0
    while start < len(text):
        end = start + 1
        while (
            end < len(text) and end % SEGMENT_BYTES and text[start : end + 1] in sample
        ):
            end += 1
        count, start = count + 1, end
    return count


@given(
    st.text("abé ", max_size=200),
    st.lists(st.tuples(st.text("abcé ", max_size=40), st.integers(1, 20)), max_size=5),
)
@settings(deadline=None)
def test_phrase_counts_match_greedy_longest_match_reference(sample, fragments):
    texts = [text * n_repeats for text, n_repeats in fragments] + [sample]
    model = LanguageModel(
        ("x",), (SuffixAutomaton.of(sample.encode()),), (len(sample),)
    )
    expected = [[count_phrases(text.encode(), sample.encode())] for text in texts]
    assert model.count_phrases(pa.array(texts)).tolist() == expected


def test_handles_edge_case_rows(table):
    invalid_samples = [
        (None, "xx"),
        ("1 2 3", "yy"),
        ("words without a language", None),
    ]
    model = train_language_model(
        table(SAMPLES * 3 + invalid_samples + [("a", "zz")], LABELLED_SCHEMA)
    )
    assert model.languages == ("de", "en", "ru", "zz")
    rows = [(None, "und"), ("", "und"), ("12 + 3 = …", "und"), ("ЧЕРЕЗ ЛЕС!!", "ru")]
    rows += [("over the woods", "en")] * 2 + [
        ("the dog " * 99 + "der Hund läuft " * 300_000, "de")
    ]
    docs_df = table(
        [(*row, 7, "x") for row in rows],
        f"{LABELLED_SCHEMA}, lang_pred int, score string",
    )
    result_df = model.identify(docs_df).selectExpr("lang_pred", "round(score)", "lang")
    assert_rows_equal(
        result_df, [(lang, float(lang != "und"), lang) for _, lang in rows]
    )
    assert model.identify(docs_df.limit(0)).collect() == []


def test_breaks_ties_by_more_frequent_language(table):
    model = train_language_model(
        table([("aa bbb", "x"), ("cc", "y"), ("dd", "y")], LABELLED_SCHEMA)
    )
    assert_rows_equal(model.identify(table([("z",)], "text string")), [("z", "y", 0.5)])


def test_predicts_undetermined_without_training_data(table):
    model = train_language_model(table([], LABELLED_SCHEMA))
    assert_rows_equal(
        model.identify(table([("text",)], "text string")), [("text", "und", 0.0)]
    )


def test_exceeding_max_languages_raises(table):
    with pytest.raises(ValueError, match="max_languages"):
        train_language_model(table(SAMPLES, LABELLED_SCHEMA), max_languages=2)


def test_held_out_accuracy_on_sample_corpus(spark, medium_data):
    labels_df = queries.read_table(spark, medium_data, "documents").select(
        "doc_id", "lang"
    )
    rows = (
        queries.document_languages(spark, medium_data)
        .join(labels_df, "doc_id")
        .collect()
    )
    assert len(rows) == labels_df.count() and all(0 <= row.score <= 1 for row in rows)
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert len(is_correct) > 100 and sum(is_correct) >= 0.95 * len(is_correct)
