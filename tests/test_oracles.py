"""Each query with reference SQL returns the same rows as DuckDB over the same tables."""

from pathlib import Path

import pytest

from sentiment_engine.plans import evaluation, lines, reviews

from .compare import assert_same_rows, duckdb_frame

SQL_DIR = Path(__file__).resolve().parents[1] / "sentiment_engine" / "plans" / "sql"

QUERIES = {
    "drop_missing_reviews": reviews.drop_missing_reviews,
    "label_reviews": reviews.label_reviews,
    "label_distribution": reviews.label_distribution,
    "review_table_shape": reviews.review_table_shape,
    "dedupe_exact_reviews": reviews.dedupe_exact_reviews,
    "quarantine_bad_reviews": reviews.quarantine_bad_reviews,
    "upsert_latest_reviews": reviews.upsert_latest_reviews,
    "sentiment_by_product": reviews.sentiment_by_product,
    "sentiment_by_category_month": reviews.sentiment_by_category_month,
    "late_review_profile": reviews.late_review_profile,
    "threshold_scores": evaluation.threshold_scores,
    "prediction_accuracy": evaluation.prediction_accuracy,
    "prediction_log_loss": evaluation.prediction_log_loss,
    "confusion_matrix": evaluation.confusion_matrix,
    "class_report": evaluation.class_report,
    "threshold_sweep": evaluation.threshold_sweep,
    "calibration_table": evaluation.calibration_table,
    "model_agreement": evaluation.model_agreement,
    "clean_text_lines": lines.clean_text_lines,
    "text_line_rejects": lines.text_line_rejects,
}


def test_every_sql_file_has_a_query():
    assert {p.stem for p in SQL_DIR.glob("*.sql")} == set(QUERIES)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_sql(spark, data_dir, scale, name):
    folder = f"{data_dir}/{scale}"
    expected = duckdb_frame((SQL_DIR / f"{name}.sql").read_text(), folder)
    assert_same_rows(QUERIES[name](spark, folder), expected)
