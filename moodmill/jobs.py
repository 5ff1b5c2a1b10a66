"""Registry of all jobs and reports. Each is a function of ``(spark, data_dir)``."""

from moodmill.plans.dashboard import dashboard_tables_refresh
from moodmill.plans.model_logs.classifiers import (
    classifier_auc_approx,
    classifier_confusion,
    classifier_fold_summary,
    classifier_metrics,
)
from moodmill.plans.model_logs.regressors import (
    estimate_total_points,
    regressor_fold_summary,
    regressor_metrics,
    residual_histogram,
    residual_statistics,
)
from moodmill.plans.model_logs.runs import best_model_per_run, fold_scores_unpack
from moodmill.plans.posts.clusters import (
    cluster_top_terms,
    posts_cluster,
    posts_cluster_map,
    posts_cluster_risk_report,
)
from moodmill.plans.posts.features import (
    posts_feature_vectors,
    posts_scaled_features,
    tfidf_unigram_vectors,
    tfidf_vocabulary,
    tfidf_weights,
    vocabulary_categories,
)
from moodmill.plans.posts.minority import (
    minority_neighbors,
    minority_neighbors_approx,
    minority_oversample,
)
from moodmill.plans.posts.preparation import posts_prepare, posts_prepare_audit
from moodmill.plans.posts.reports import (
    frequent_terms_approx,
    keyword_hits_by_class,
    positive_top_terms,
    sentiment_label_trend,
)
from moodmill.plans.posts.text import (
    posts_clean_text,
    posts_keyword_counts,
    posts_lexicon_scores,
    posts_scrub_text,
    posts_segment_chinese,
    posts_sentence_vectors,
)
from moodmill.plans.profiles.clusterings import cluster_quality_indices
from moodmill.plans.profiles.prepared import prepared_data_summary, source_check_report
from moodmill.plans.profiles.raw import (
    category_value_counts,
    daily_users_approx,
    raw_numeric_profile,
    source_null_counts,
    source_quantiles_approx,
)
from moodmill.plans.profiles.splits import (
    class_weights,
    model_input_samples,
    posts_stratified_folds,
    posts_stratified_holdout,
    survey_holdout_and_folds,
)
from moodmill.plans.questionnaire.preparation import (
    survey_group_mean_fill,
    survey_iterative_impute,
    survey_prepare,
    survey_prepare_audit,
)
from moodmill.plans.questionnaire.reports import (
    daily_trend,
    happiness_total_points,
    score_distribution,
    severity_by_demographics,
    severity_shares,
    symptom_combinations,
    symptom_cooccurrence,
    symptom_correlation,
    total_by_sex,
    user_trend,
)
from moodmill.plans.questionnaire.users import (
    user_first_scores,
    user_total_stability,
    user_variation_summary,
)
from moodmill.plans.uploads.ingest import (
    export_numeric_features,
    posts_csv_ingest,
    survey_csv_ingest,
)
from moodmill.plans.uploads.inspection import (
    export_encoding_report,
    export_schema_report,
)
from moodmill.streaming.posts import stream_export_upsert, stream_post_screening
from moodmill.streaming.responses import (
    stream_daily_mood,
    stream_survey_scoring,
    stream_user_status,
)

__all__ = [
    "best_model_per_run",
    "category_value_counts",
    "class_weights",
    "classifier_auc_approx",
    "classifier_confusion",
    "classifier_fold_summary",
    "classifier_metrics",
    "cluster_quality_indices",
    "cluster_top_terms",
    "daily_trend",
    "daily_users_approx",
    "dashboard_tables_refresh",
    "estimate_total_points",
    "export_encoding_report",
    "export_numeric_features",
    "export_schema_report",
    "fold_scores_unpack",
    "frequent_terms_approx",
    "happiness_total_points",
    "keyword_hits_by_class",
    "minority_neighbors",
    "minority_neighbors_approx",
    "minority_oversample",
    "model_input_samples",
    "positive_top_terms",
    "posts_clean_text",
    "posts_cluster",
    "posts_cluster_map",
    "posts_cluster_risk_report",
    "posts_csv_ingest",
    "posts_feature_vectors",
    "posts_keyword_counts",
    "posts_lexicon_scores",
    "posts_prepare",
    "posts_prepare_audit",
    "posts_scaled_features",
    "posts_scrub_text",
    "posts_segment_chinese",
    "posts_sentence_vectors",
    "posts_stratified_folds",
    "posts_stratified_holdout",
    "prepared_data_summary",
    "raw_numeric_profile",
    "regressor_fold_summary",
    "regressor_metrics",
    "residual_histogram",
    "residual_statistics",
    "score_distribution",
    "sentiment_label_trend",
    "severity_by_demographics",
    "severity_shares",
    "source_check_report",
    "source_null_counts",
    "source_quantiles_approx",
    "stream_daily_mood",
    "stream_export_upsert",
    "stream_post_screening",
    "stream_survey_scoring",
    "stream_user_status",
    "survey_csv_ingest",
    "survey_group_mean_fill",
    "survey_holdout_and_folds",
    "survey_iterative_impute",
    "survey_prepare",
    "survey_prepare_audit",
    "symptom_combinations",
    "symptom_cooccurrence",
    "symptom_correlation",
    "tfidf_unigram_vectors",
    "tfidf_vocabulary",
    "tfidf_weights",
    "total_by_sex",
    "user_first_scores",
    "user_total_stability",
    "user_trend",
    "user_variation_summary",
    "vocabulary_categories",
]
