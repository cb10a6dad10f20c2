"""Tests for the corpus queries on the sample tables."""

import html
import re

import duckdb
import pytest

from centavo.llm import plans, tables
from tests.comparison import assert_same_rows, collect_rows


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (plans.without_boilerplate, plans.WITHOUT_BOILERPLATE_SQL),
        (plans.without_repeats, plans.WITHOUT_REPEATS_SQL),
        (plans.exact_copies, plans.EXACT_COPIES_SQL),
    ],
    ids=["lines", "passages", "copies"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
        )
        expected = connection.sql(sql)
        result = query(spark, sample_dir)
        assert result.columns == expected.columns
        assert_same_rows(collect_rows(result), expected.fetchall())


def test_language_id_accuracy_on_held_out_documents(spark, sample_dir):
    held_out_df = plans.document_languages(spark, sample_dir).filter("held_out")
    labeled_df = held_out_df.join(tables.documents(spark, sample_dir), "doc_id")
    correct = [
        lang == predicted
        for lang, predicted in collect_rows(labeled_df["lang", "lang_pred"])
    ]
    assert len(correct) > 200 and sum(correct) >= 0.97 * len(correct)


def test_quality_verdicts_match_labels(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    verdicts_df = plans.quality_verdicts(spark, sample_dir)
    labeled_df = verdicts_df.filter("NOT base_failed").join(labels_df, "doc_id")
    correct = [
        kept == bool(label)
        for kept, label in collect_rows(labeled_df.select("kept", "quality"))
    ]
    assert len(correct) > 200 and sum(correct) >= 0.99 * len(correct)


def test_extracts_article_text_from_each_page(spark, sample_dir):
    def extract_article(page: str) -> str:
        inner_html = re.search("(?s)<article>(.*)</article>", page)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = collect_rows(tables.pages(spark, sample_dir))
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert_same_rows(collect_rows(plans.page_texts(spark, sample_dir)), expected)


def test_encoding_round_trips_for_all_documents(spark, sample_dir):
    counts_df = plans.encoded_documents(spark, sample_dir).groupBy("round_trip").count()
    assert collect_rows(counts_df) == [
        (True, tables.documents(spark, sample_dir).count())
    ]
