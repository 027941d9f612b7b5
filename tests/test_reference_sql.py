"""Each deterministic job equals its reference SQL, row for row (order ignored)."""

import pytest

from sylva.plans import ingest, reference_sql, registry, samples, stored_trees
from tests.compare import diff, duck, duck_rows, spark_rows

JOBS = {
    "training_set_build": samples.training_set_build,
    "sample_shape": samples.sample_shape,
    "column_summary": samples.column_summary,
    "sample_validation_report": samples.sample_validation_report,
    "class_labels": samples.class_labels,
    "class_priors": samples.class_priors,
    "sample_preview": samples.sample_preview,
    "onehot_decode": samples.onehot_decode,
    "onehot_pack": samples.onehot_pack,
    "feature_vectors": samples.feature_vectors,
    "categorical_columns": samples.categorical_columns,
    "category_index_maps": samples.category_index_maps,
    "random_holdout_split": samples.random_holdout_split,
    "stratified_holdout_split": samples.stratified_holdout_split,
    "three_way_split": samples.three_way_split,
    "kfold_assignment": samples.kfold_assignment,
    "unseen_category_rows": samples.unseen_category_rows,
    "feed_validation_report": samples.feed_validation_report,
    "survey_line_rejects": ingest.survey_line_rejects,
    "ingest_file_summary": ingest.ingest_file_summary,
    "survey_csv_ingest": ingest.survey_csv_ingest,
    "survey_type_inference": ingest.survey_type_inference,
    "search_report": registry.search_report,
    "search_progress": registry.search_progress,
    "run_param_table": registry.run_param_table,
    "find_run": registry.find_run,
    "current_model_stages": registry.current_model_stages,
    "production_model_lookup": registry.production_model_lookup,
    "promote_model_version": registry.promote_model_version,
    "tree_predict_batch": stored_trees.tree_predict_batch,
    "leaf_assignment": stored_trees.leaf_assignment,
    "decision_path": stored_trees.decision_path,
    "confusion_counts": stored_trees.confusion_counts,
    "confusion_pivot": stored_trees.confusion_pivot,
    "class_precision_recall": stored_trees.class_precision_recall,
    "macro_precision_recall": stored_trees.macro_precision_recall,
    "f1_weighted": stored_trees.f1_weighted,
    "f1_macro": stored_trees.f1_macro,
    "tpr_by_label": stored_trees.tpr_by_label,
    "accuracy_hamming": stored_trees.accuracy_hamming,
    "log_loss": stored_trees.log_loss,
}


def test_every_reference_query_has_a_job():
    assert set(reference_sql.ALL) == set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    import os

    tables = os.path.join(data_root, folder)
    got = spark_rows(JOBS[name](spark, tables))
    want = duck_rows(duck(tables), reference_sql.ALL[name])
    assert got == want, diff(got, want)
