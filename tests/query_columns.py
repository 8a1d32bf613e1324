"""The expected output schema of each query."""

QUERY_SCHEMAS = {
    "approx_global_average_tree": "step bigint, left_node bigint, right_node bigint, height double, size bigint",
    "approx_global_complete_clusters": "point_id bigint, cluster_id bigint, cluster_size bigint",
    "approx_nearest_mails": "mail_id bigint, neighbor_id bigint, rank int, cosine double",
    "approx_sentiment_authors": "keyword string, sentiment string, n bigint, authors bigint",
    "approx_trending_hashtags": "hashtag string, estimate bigint, total bigint",
    "class_distribution": "side string, label string, n bigint",
    "classify_posts": "line_id bigint, n_known int, p_pos double, sentiment string",
    "clean_eval_text": "post_id bigint, clean_text string",
    "clean_mail_documents": "mail_id bigint, clean_text string",
    "clean_stream_text": "line_id bigint, clean_text string",
    "cluster_summary": (
        "linkage string, cluster_id bigint, set_id bigint, size bigint, center_x double, center_y double, min_x int, "
        "max_x int, min_y int, max_y int"
    ),
    "complete_linkage_height_cut": "point_id bigint, cluster_id bigint, cluster_size bigint, diameter double",
    "confusion_matrix": "gold string, predicted string, gold_idx int, predicted_idx int, n bigint",
    "dendrogram_order": (
        "linkage string, point_id bigint, set_id bigint, leaf_pos bigint, depth bigint, join_height double"
    ),
    "distinct_post_counts": "keyword string, sentiment string, n_lines bigint, n_posts bigint",
    "embedding_clusters": "linkage string, vec_id bigint, label int, cluster_id bigint",
    "evaluate_corpus_job": (
        "n bigint, accuracy double, macro_f1 double, macro_precision double, macro_recall double, pos_as_pos bigint, "
        "pos_as_neg bigint, pos_as_neu bigint, neg_as_pos bigint, neg_as_neg bigint, neg_as_neu bigint, "
        "neu_as_pos bigint, neu_as_neg bigint, neu_as_neu bigint"
    ),
    "evaluate_sentiment": (
        "n bigint, accuracy double, macro_f1 double, macro_precision double, macro_recall double, pos_as_pos bigint, "
        "pos_as_neg bigint, pos_as_neu bigint, neg_as_pos bigint, neg_as_neg bigint, neg_as_neu bigint, "
        "neu_as_pos bigint, neu_as_neg bigint, neu_as_neu bigint"
    ),
    "export_scored_csv": "sentiment string, clean_text string",
    "feed_intake_report": (
        "keyword string, received_date date, n_lines bigint, n_malformed bigint, n_control bigint, "
        "n_missing_text bigint, n_other_language bigint, n_off_topic bigint, n_tracked bigint"
    ),
    "folder_mail_clusters": "mail_id bigint, folder_id bigint, cluster_id bigint, cluster_size bigint",
    "full_tfidf": "mail_id bigint, term string, tf bigint, weight double",
    "geo_sentiment_clusters": "area_id bigint, n_cells bigint, n_positive bigint, n_negative bigint, n_neutral bigint",
    "global_single_clusters": "point_id bigint, cluster_id bigint, cluster_size bigint",
    "global_spanning_tree": "point_a bigint, point_b bigint, step bigint, distance double",
    "hashtag_sentiment": "hashtag string, n_positive bigint, n_negative bigint, n_neutral bigint",
    "hierarchical_clustering_job": "linkage string, point_id bigint, set_id bigint, cluster_id bigint",
    "keyword_sentiment_daily": (
        "keyword string, received_date date, n_positive bigint, n_negative bigint, n_neutral bigint, balance double, "
        "balance_change double"
    ),
    "label_counts_view": "label string, n bigint",
    "label_dashboard_job": "rank int, label string, n bigint",
    "latest_snapshot": (
        "keyword string, labels array<string>, counts array<bigint>, last_received_at timestamp, version bigint"
    ),
    "learned_post_classifier": "post_id bigint, fold int, label string, predicted string",
    "lexicon_gaps": "word string, side string, n_positive bigint, n_negative bigint, log_odds double, z_score double",
    "lexicon_polarity": "post_id bigint, label string, polarity double, predicted string",
    "linkage_agreement": (
        "set_id bigint, linkage_a string, linkage_b string, n_pairs bigint, n_agree bigint, rand_index double"
    ),
    "linkage_average": "set_id bigint, step bigint, left_node bigint, right_node bigint, height double, size bigint",
    "linkage_complete": "set_id bigint, step bigint, left_node bigint, right_node bigint, height double, size bigint",
    "linkage_silhouette": "set_id bigint, linkage string, silhouette double, is_best boolean",
    "linkage_single": "set_id bigint, step bigint, left_node bigint, right_node bigint, height double, size bigint",
    "live_sentiment_job": "keyword string, sentiment string, n bigint, rank int",
    "mail_campaigns": "mail_id bigint, campaign_id bigint, n_mails bigint, n_folders bigint, mean_score double",
    "mask_post_text": "post_id bigint, masked string",
    "metrics_by_topic": (
        "topic string, n bigint, accuracy double, macro_f1 double, macro_precision double, macro_recall double"
    ),
    "model_agreement": "nb_sentiment string, lexicon_sentiment string, n bigint, share double",
    "nb_corpus_evaluation": "n bigint, accuracy double, macro_f1 double, macro_precision double, macro_recall double",
    "nb_cross_validation": "fold int, n bigint, n_correct bigint, n_tied bigint, accuracy double",
    "nb_informative_terms": "side string, rank int, term string, log_odds double, df_pos bigint, df_neg bigint",
    "nb_streaming_update": "term string, df_pos bigint, df_neg bigint, n_pos bigint, n_neg bigint",
    "nb_train": "term string, df_pos bigint, df_neg bigint, log_p_pos double, log_p_neg double, prior_pos double",
    "nearest_spam_profiles": "mail_id bigint, rank int, neighbor_id bigint, cosine double",
    "negation_stop_list_effect": (
        "stop_list string, n_changed bigint, n bigint, accuracy double, macro_f1 double, macro_precision double, "
        "macro_recall double"
    ),
    "pair_distances": "point_a bigint, point_b bigint, set_id bigint, distance double",
    "parse_posts": (
        "line_id bigint, post_id bigint, created_at timestamp, user_id bigint, lang string, truncated boolean, "
        "text string, lon double, lat double, is_repost boolean, original_id bigint"
    ),
    "per_class_metrics": (
        "label string, n_gold bigint, n_predicted bigint, hits bigint, precision_score double, recall_score double, "
        "f1_score double"
    ),
    "polarity_sign_labels": "line_id bigint, polarity double, sentiment string",
    "polarity_threshold_sweep": "upper_tenths int, lower_tenths int, accuracy double, macro_f1 double, rank int",
    "posts_in_box": "line_id bigint, post_id bigint, lon double, lat double",
    "purge_deleted_posts": "line_id bigint, keyword string, text string, sentiment string, notice_line_id bigint",
    "read_labeled_csv": "file_id bigint, post_id string, text string, label string, topic string",
    "read_mail_documents": "mail_id bigint, folder_id bigint, text string, n_chars bigint",
    "recut_trees": "k int, point_id bigint, set_id bigint, cluster_id bigint",
    "rejected_csv_records": "file_id bigint, reason string, record string",
    "rejected_posts": "line_id bigint, keyword string, reason string, raw_line string",
    "repost_amplification": (
        "keyword string, sentiment string, n bigint, n_reposts bigint, n_originals bigint, top_original_id bigint, "
        "top_reposts bigint"
    ),
    "resolve_full_text": "line_id bigint, source_field string, full_text string",
    "resumed_counts": "keyword string, label string, n bigint",
    "score_feed_to_archive": (
        "line_id bigint, text string, sentiment string, keyword string, ingested_at timestamp, ingest_date date"
    ),
    "sentiment_counts_batch": "sentiment string, n bigint, share double, rank int",
    "sentiment_without_spam": "keyword string, sentiment string, n_clean bigint, n_spam bigint",
    "similar_mail_pairs": "mail_a bigint, mail_b bigint, cosine double",
    "single_linkage_height_cut": "point_id bigint, cluster_id bigint, cluster_size bigint",
    "snapshot_history": "batch_id bigint, rank int, label string, n bigint",
    "spam_score_quantiles": "pct int, n bigint, score double",
    "spam_scores": "mail_id bigint, folder_id bigint, n_terms int, score double",
    "spam_similarity_job": "folder_id bigint, mail_a bigint, mail_b bigint, cosine double",
    "spam_term_counts": "mail_id bigint, term string, term_idx int, tf bigint",
    "spam_term_idf": "term string, term_idx int, df bigint, n_docs bigint, idf double",
    "spam_tfidf": "mail_id bigint, term string, weight double",
    "spam_tfidf_wide": (
        "mail_id bigint, w_invest double, w_free double, w_click double, w_visit double, w_open double, "
        "w_attach double, w_call double, w_number double, w_money double, w_out double, w_extra double, "
        "w_offer double, w_avail double, w_pension double, w_opportun double, w_chanc double"
    ),
    "stem_vocabulary": "word string, stem string, occurrences bigint",
    "stream_spam_scores": "line_id bigint, score double",
    "streaming_idf_update": "term string, df bigint, n_docs bigint, idf double",
    "strip_text_symbols": "post_id bigint, no_colons string, no_mojibake string, no_emoji string, ascii_only string",
    "tokenize_documents": "mail_id bigint, pos int, token string",
    "top_spam_per_folder": "folder_id bigint, rank int, mail_id bigint, score double, top_term string",
    "top_terms_by_sentiment": "keyword string, sentiment string, rank int, term string, n bigint",
    "tracked_posts": "line_id bigint, keyword string, full_text string",
    "trending_hashtags": "rank int, hashtag string, n bigint",
    "watchlist_matches": "rule_id bigint, line_id bigint, n_phrases int",
    "watchlist_sentiment": "rule_id bigint, n_positive bigint, n_negative bigint, n_neutral bigint",
    "weighted_spam_scores": "mail_id bigint, score double",
    "windowed_sentiment": "keyword string, window_start timestamp, sentiment string, n bigint, n_late bigint",
}
