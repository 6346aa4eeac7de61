"""Tests for language identification: held-out accuracy, training data selection and rejection."""

from __future__ import annotations

import random
import zlib

import pytest
from pyspark.sql import functions as F

from cellmart.llm import queries, recipe
from cellmart.llm.language import identify_languages, train_dictionaries
from tests.llm.made_up import collect_by_id, table, with_conflicting_columns
from tests.support.compare import collect_sorted_values

# Syllables used to generate words in two synthetic languages.
SYLLABLES = {
    "ka": "ka ki ku ra ri to mo na shi".split(),
    "ul": "ul og brz ew yd phö ex äv wy".split(),
}
LABELLED_SCHEMA = "doc_id long, text string, lang string"


def generate_text(language, n_words, seed=0):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (doc_id, generate_text(language, 200, doc_id), language)
        for doc_id, language in enumerate(["ka", "ka", "ul"] * 20)
    ]
    return table(
        spark,
        [*rows, (100, None, "xx"), (101, "1 2 3", "xx"), (102, "unlabelled", None)],
        LABELLED_SCHEMA,
    )


@pytest.fixture(scope="module")
def dictionaries(labelled):
    return train_dictionaries(with_conflicting_columns(labelled))


def test_identifies_held_out_documents_without_label_leakage(
    spark, data_root, tmp_path
):
    docs_df = recipe.read(spark, str(data_root / "sf0.01"), "documents")
    ground_truth = collect_by_id(docs_df)
    mislabelled_df = docs_df.withColumn(
        "lang", F.when(recipe.is_held_out(), "xx").otherwise(F.col("lang"))
    )
    mislabelled_df.write.parquet(str(tmp_path / "documents.parquet"))

    rows = collect_by_id(queries.document_languages(spark, str(tmp_path)))
    assert rows.keys() == ground_truth.keys()
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in rows.items()
    )
    assert all(
        0 <= row["score"] <= 1 and row["lang_pred"] != "xx" for row in rows.values()
    )
    is_correct = [
        row["lang_pred"] == ground_truth[doc_id]["lang"]
        for doc_id, row in rows.items()
        if row["held_out"]
    ]
    assert sum(is_correct) / len(is_correct) >= 0.98
    assert sum(row["rejected"] for row in rows.values()) <= 0.02 * len(rows)


def test_training_sample_is_bounded_and_invariant_to_partitioning_and_duplicates(
    labelled, dictionaries
):
    assert list(dictionaries) == ["ka", "ul"]
    assert train_dictionaries(labelled.union(labelled).repartition(7)) == dictionaries
    small_dictionaries = train_dictionaries(labelled, passages=4, passage_chars=50)
    assert all(
        0 < len(dictionary.decode()) <= 4 * 51 + 1
        for dictionary in small_dictionaries.values()
    )
    with pytest.raises(ValueError, match="more than 1"):
        train_dictionaries(labelled, max_languages=1)


def test_handles_edge_case_texts(spark, dictionaries):
    texts_by_kind = {
        "no letter": [None, "", " \n", "12 + 34 \U0001f600"],
        "tie": ["q", "漢字仮名交じり文"],
        "ul": [
            generate_text("ul", 30, 99).upper().replace(" ", "!! "),
            generate_text("ka", 2_000) + " " + generate_text("ul", 800_000),
        ],
    }
    rows = [(kind, text) for kind, texts in texts_by_kind.items() for text in texts]
    result_df = identify_languages(
        with_conflicting_columns(
            table(spark, [*rows, rows[0]], "kind string, text string")
        ),
        dictionaries,
    )
    assert collect_sorted_values(
        result_df, "kind", "lang_pred", "rejected", "`a.b`"
    ) == [
        *[("no letter", "und", True, "mine")] * 5,
        *[("tie", "ka", True, "mine")] * 2,
        *[("ul", "ul", False, "mine")] * 2,
    ]


def test_handles_single_language_no_languages_and_empty_input(spark, dictionaries):
    docs_df = table(spark, [(1, generate_text("ka", 50, 99))])
    assert collect_sorted_values(
        identify_languages(docs_df, {"ka": dictionaries["ka"]}), "lang_pred", "rejected"
    ) == [("ka", False)]
    empty_dictionaries = train_dictionaries(table(spark, [], LABELLED_SCHEMA))
    assert collect_sorted_values(
        identify_languages(docs_df, empty_dictionaries),
        "lang_pred",
        "score",
        "rejected",
    ) == [("und", 0.0, True)]
    assert identify_languages(table(spark, []), dictionaries).count() == 0
