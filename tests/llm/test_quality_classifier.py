import random

import pytest
from pyspark.sql.functions import avg

from convlift.llm.jobs import read_corpus_table
from convlift.llm.quality_classifier import QualityClassifier
from convlift.llm.site_priors import SITE_KEYS, fit_site_priors, url_host, url_section
from convlift.llm.text_model import (
    FEATURE_NAMES,
    LogisticModel,
    TextModel,
    fit_text_model,
)
from convlift.runtime import create_small_dataframe
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, get_test_data_dir

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def make_labelled_document(doc_id):
    """Return a text with its quality and toxicity labels. The two toxic terms are invented words."""
    words = generate_text(doc_id, 60 + doc_id % 200).split()
    if doc_id % 10 == 0:
        return "!! ".join(words).upper(), 0, 0
    if doc_id % 10 == 1:
        return " ".join(word for word in words[:9] for _ in range(20)), 0, 0
    if doc_id % 10 == 2:
        return (
            " ".join(
                word if i % 25 else f"grumbik {word} snarvle"
                for i, word in enumerate(words)
            ),
            1,
            1,
        )
    return " ".join(words), 1, 0


def test_rejects_low_quality_and_toxic_texts_and_keeps_clean_texts(spark, as_if_large):
    docs_df = documents(
        spark,
        [(doc_id, make_labelled_document(doc_id)[0]) for doc_id in range(600)]
        + edge_case_documents(),
    )
    label_rows = [
        (doc_id, *make_labelled_document(doc_id)[1:]) for doc_id in range(300)
    ]
    labels_df = create_small_dataframe(
        spark,
        [
            *label_rows,
            label_rows[0],
            (None, 1, 1),
            (9001, 1, 0),
            (9007, None, None),
            (-5, 0, 0),
        ],
        LABELS_SCHEMA,
    )
    model = fit_text_model(docs_df, labels_df, max_examples=280)
    assert {"grumbik", "snarvle"} <= model.lexicon

    rows = (
        QualityClassifier(model)
        .classify(with_conflicting_columns(docs_df, "kept", "quality"))
        .collect()
    )
    kept_by_id = {row.doc_id: row.kept for row in rows}
    assert len(rows) == 600 + len(edge_case_documents())
    assert [kept_by_id[doc_id] for doc_id in range(300, 600)] == [
        doc_id % 10 > 2 for doc_id in range(300, 600)
    ]
    assert kept_by_id[9005] and kept_by_id[9007] and kept_by_id[9008]
    assert {
        (row.kept, row.quality) for row in rows if not (row.text or "").strip()
    } == {(False, None)}
    assert_conflicting_columns_preserved(rows[0])


def test_held_out_accuracy_on_sample_data(spark):
    docs_df, labels_df = (
        read_corpus_table(spark, get_test_data_dir("sf0.01"), table)
        for table in ("documents", "labels")
    )
    classified_df = QualityClassifier(
        fit_text_model(docs_df, labels_df.filter("doc_id % 3 > 0"))
    ).classify(docs_df)
    rows = classified_df.join(
        labels_df.filter("doc_id % 3 = 0").toDF("doc_id", "good", "toxic"), "doc_id"
    ).collect()
    assert sum((row.quality >= 0.5) == row.good for row in rows) > 0.97 * len(rows)
    clean_kept_flags = [row.kept for row in rows if row.good and not row.toxic]
    assert sum(clean_kept_flags) > 0.97 * len(clean_kept_flags)


def test_url_path_prior_decides_only_borderline_texts(spark):
    uppercase_model = LogisticModel(
        tuple(-12.0 * (name == "capitals") for name in FEATURE_NAMES), 8.0, 0.0
    )
    model = TextModel(
        frozenset(),
        {
            "quality": uppercase_model,
            "toxic": LogisticModel((0.0,) * len(FEATURE_NAMES), -9.0, -9.0),
        },
    )
    good = "aaaaaaaaa"
    borderline = "AAAAaaaaa"
    bad = "AAAAAAAAA"
    sites = {
        "good.example/a": good,
        "good.example/spam": bad,
        "bad.example/a": bad,
        "other.example/a": good,
    }
    pages = [
        (0, f"https://www.{site}/{page}", text)
        for site, text in sites.items()
        for page in range(40)
    ]
    pages += [
        (1, "http://GOOD.example/a/x", borderline),
        (2, "http://good.example/spam/x", borderline),
    ]
    pages += [
        (3, "http://bad.example/a/x", borderline),
        (4, "http://bad.example/a/y", good),
    ]
    pages += [(5, "http://new.example/", borderline), (6, "not a url", good)]
    classifier = QualityClassifier(model, host=url_host("url"), path=url_section("url"))
    classified_df = classifier.classify(
        create_small_dataframe(spark, pages, "doc_id bigint, url string, text string")
    )
    rows = classified_df.filter("doc_id > 0").orderBy("doc_id").collect()
    assert [row.kept for row in rows if row.doc_id != 5] == [
        True,
        False,
        False,
        True,
        True,
    ]
    assert rows[4].site_quality == pytest.approx(0.5, abs=0.03)


def test_recovers_prior_strengths_and_shrinks_sparse_sites(spark):
    rng = random.Random(1)
    rows = [("sparse", "", 1.0)] * 3 + [("dense", "", 1.0)] * 200
    for host in range(300):
        host_rate = rng.betavariate(5, 5)
        for path in range(6):
            path_rate = rng.betavariate(20 * host_rate, 20 * (1 - host_rate))
            rows += [
                (str(host), str(path), float(rng.random() < path_rate))
                for _ in range(rng.randint(1, 40))
            ]
    scored_df = create_small_dataframe(
        spark, rows, "host string, path string, score double"
    )
    priors = fit_site_priors(scored_df, ["score"])
    assert priors.shrinkage["score"].host_strength == pytest.approx(9.5, rel=0.25)
    assert priors.shrinkage["score"].path_strength == pytest.approx(20, rel=0.25)
    rates = dict(
        collect_sorted_rows(
            scored_df.join(priors.sites, SITE_KEYS)
            .groupBy("host")
            .agg(avg(priors.prior("score")))
        )
    )
    assert 0.5 < rates["sparse"] < 0.7 and rates["dense"] > 0.95


def test_drops_only_empty_texts_when_no_labels_exist(spark):
    docs_df = documents(spark, [(1, "some words"), (2, "MORE!!"), (3, None)])
    accepted_df = QualityClassifier(
        fit_text_model(docs_df, create_small_dataframe(spark, [], LABELS_SCHEMA))
    ).keep_accepted(docs_df)
    assert collect_sorted_rows(accepted_df) == collect_sorted_rows(docs_df)[:2]
