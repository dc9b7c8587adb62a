from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import reverse

from leadyield.functions.lists import count_pieces, distinct_items, tagged_items
from leadyield.functions.text import clean_label, words
from tests.support.tables import evaluate_column_function

LIST_TEXTS = st.lists(st.none() | st.text("[]', \tab:$\\", max_size=14), min_size=60)


def reference_list_items(text):
    stripped = (text or "").translate(str.maketrans("", "", "[]'"))
    return {token.strip(" ") for token in stripped.split(",")} - {""}


def test_count_pieces_counts_untrimmed_and_empty_tokens(spark):
    texts = [
        None,
        "[]",
        "['A','A']",
        "['A', 'A']",
        "['A', 'B', 'B', 'C']",
        "['Fish, Chips']",
    ]
    assert evaluate_column_function(spark, count_pieces, texts) == [None, 1, 1, 2, 3, 2]


@given(LIST_TEXTS)
def test_distinct_items_matches_reference_implementation(spark, texts):
    actual = evaluate_column_function(spark, distinct_items, texts)
    assert list(map(sorted, actual)) == [
        sorted(reference_list_items(text)) for text in texts
    ]


@given(LIST_TEXTS)
def test_tagged_items_are_prefixed_with_source_list_name(spark, texts):
    actual = evaluate_column_function(
        spark, lambda text: tagged_items({"b": text, "a": reverse(text)}), texts
    )
    for text, tags in zip(texts, actual, strict=True):
        lists = {"b": text, "a": text and text[::-1]}
        assert tags == sorted(
            f"{name}:{item}"
            for name in lists
            for item in reference_list_items(lists[name])
        )


def test_clean_label_trims_and_lowercases_ascii_only(spark):
    labels = evaluate_column_function(
        spark, clean_label, [" Bad Timing ", "ÉCHEC", "  ", None]
    )
    assert labels == ["bad timing", "Échec", None, None]


def test_words_tokenizes_long_text_without_truncation(spark):
    (actual,) = evaluate_column_function(
        spark, words, ["No FEE2pay, señor! " + "ok " * 50_000 + "finally"]
    )
    assert actual == ["fee", "pay", "señor", "finally"]
