"""Expected output schemas of the named queries. Downstream users rely on these columns and types."""

QUERY_SCHEMAS = {
    "accuracy_by_database": (
        "db_id string, questions bigint, gold_failures bigint, base_accuracy double, adapter_accuracy double, "
        "only_base bigint, only_adapter bigint"
    ),
    "adapter_gain_interval": "metric string, examples bigint, gain double, low double, high double",
    "approx_answer_diversity": (
        "origin string, variant_name string, examples bigint, distinct_gold bigint, distinct_predicted bigint"
    ),
    "balance_dense_rank": "c_custkey bigint, c_name string, c_acctbal double, balance_rank bigint",
    "balance_rank_in_nation": "c_custkey bigint, c_nationkey int, c_acctbal double, balance_rank bigint",
    "balanced_benchmark_sample": "question_id bigint, db_id string, round_no bigint, position bigint",
    "base_vs_adapter_metrics": (
        "split_name string, metric string, examples bigint, base_rate double, adapter_rate double, gained bigint, "
        "lost bigint"
    ),
    "baseline_answer_loss": "split_name string, examples bigint, label_tokens bigint, loss double",
    "benchmark_execution_report": (
        "question_id bigint, variant_name string, db_id string, non_empty boolean, exact_match boolean, "
        "sql_syntax_valid boolean, sql_safe boolean, execution_correct boolean"
    ),
    "benchmark_gold_preflight": "question_id bigint, db_id string, status string, row_count bigint, column_count int",
    "benchmark_prompts": (
        "question_id bigint, db_id string, error string, input_text string, prompt string, expected string"
    ),
    "benchmark_saved_run_report": (
        "variant_name string, examples bigint, exact_match_rate double, sql_examples bigint, "
        "sql_syntax_valid_rate double, sql_safety_pass_rate double, execution_accuracy double"
    ),
    "build_training_examples": (
        "example_id bigint, split_name string, prompt_length int, input_ids array<bigint>, attention_mask array<int>, "
        "labels array<bigint>"
    ),
    "check_sql_form": "source_id bigint, statements int, well_formed boolean, single_query boolean",
    "classify_failure_notes": "failure_id bigint, known_category string, suggested_category string",
    "clause_mismatches": (
        "question_id bigint, variant_name string, missing array<string>, added array<string>, changed array<string>"
    ),
    "compare_result_bags": (
        "question_id bigint, variant_name string, gold_rows bigint, actual_rows bigint, missing_rows bigint, "
        "extra_rows bigint, bags_equal boolean"
    ),
    "compare_result_order": (
        "question_id bigint, variant_name string, mismatches bigint, first_mismatch bigint, lists_equal boolean"
    ),
    "correction_prompts": (
        "request_id bigint, reason string, previous_sql string, message string, correction_prompt string"
    ),
    "customers_above_nation_mean": "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double",
    "customers_per_nation": "c_nationkey int, customer_count bigint, position bigint",
    "daily_event_value": "event_day date, daily_value double",
    "diagnose_wrong_results": "question_id bigint, variant_name string, cause string, wrong_columns array<int>",
    "error_taxonomy": "variant_name string, category string, questions bigint, share double, exact_matches bigint",
    "evaluate_base_and_adapter": (
        "variant_name string, examples bigint, exact_match_rate double, sql_examples bigint, "
        "sql_syntax_valid_rate double, sql_safety_pass_rate double, missing_predictions bigint"
    ),
    "evaluate_generators": (
        "example_id bigint, variant_name string, actual string, non_empty boolean, exact_match boolean, "
        "sql_syntax_valid boolean, sql_safe boolean"
    ),
    "execution_match": "question_id bigint, variant_name string, outcome string, execution_correct boolean",
    "explain_rejections": "request_id bigint, error string, kind string, offender string, detail string",
    "extract_sql_candidates": "prediction_id bigint, candidate string, had_continuation boolean, had_fence boolean",
    "format_prompts": "example_id bigint, prompt string, target string",
    "generate_with_plugin": "example_id bigint, variant_name string, actual string",
    "gold_order_flags": "question_id bigint, ordered boolean",
    "grounding_verdict": "source_id bigint, verdict string, passed boolean",
    "grounding_violations": "source_id bigint, kind string, name string",
    "guarded_benchmark_accuracy": (
        "question_id bigint, first_error string, repair_error string, served string, unguarded_correct boolean, "
        "guarded_correct boolean"
    ),
    "large_line_revenue_by_flag": "l_returnflag string, line_count bigint, total_revenue double, position bigint",
    "latency_percentiles": "variant_name string, percentile int, measured bigint, latency_ms bigint",
    "learned_failure_guard": "question_id bigint, variant_name string, failed boolean, failure_score double",
    "match_rate_by_overlap": (
        "variant_name string, schema_seen boolean, answer_seen boolean, examples bigint, exact_matches bigint, "
        "exact_match_rate double"
    ),
    "match_rate_by_schema_distance": (
        "variant_name string, distance int, examples bigint, exact_matches bigint, exact_match_rate double"
    ),
    "monthly_order_totals": "month_start date, total_amount double",
    "nations_above_mean_balance": "c_nationkey int, mean_balance double",
    "order_value_buckets": "o_orderkey bigint, value_bucket string",
    "orders_last_30_days": "o_orderkey bigint, o_custkey bigint, o_totalprice double, o_orderdate timestamp_ntz",
    "orders_of_segment": (
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, o_orderdate timestamp_ntz, "
        "o_orderpriority string"
    ),
    "pad_training_batches": (
        "example_id bigint, split_name string, batch_no bigint, slot int, pad_count int, input_ids array<bigint>, "
        "attention_mask array<int>, labels array<bigint>"
    ),
    "pair_base_and_adapter": (
        "example_id bigint, expected string, base_actual string, adapter_actual string, pairing string"
    ),
    "parse_schema_catalog": "source_id bigint, table_name string, column_name string",
    "quarter_orders_with_names": "o_orderkey bigint, o_orderdate timestamp_ntz, c_name string",
    "query_column_refs": (
        "source_id bigint, qualifier string, column_name string, quoted boolean, is_output_alias boolean"
    ),
    "query_pattern_coverage": (
        "pattern string, train_examples bigint, questions bigint, judged_questions bigint, base_correct bigint, "
        "adapter_correct bigint"
    ),
    "query_table_refs": "source_id bigint, table_name string, alias string, is_cte boolean",
    "questions_without_evidence": "question_id bigint, db_id string, question string",
    "recent_spend_per_customer": "c_custkey bigint, c_name string, recent_total double",
    "render_db_schemas": "db_id string, table_count bigint, schema_text string",
    "repair_yield": (
        "first_reason string, retried bigint, repaired bigint, failed_again bigint, crashed bigint, "
        "repair_rate double"
    ),
    "repeated_line_keys": "l_orderkey bigint, l_linenumber int, duplicates bigint",
    "result_bag_profile": "question_id bigint, side string, first_row_no bigint, multiplicity bigint, width int",
    "rewrite_equivalence_check": (
        "rewrite string, original_rows bigint, rewritten_rows bigint, missing_rows bigint, extra_rows bigint, "
        "bags_equal boolean"
    ),
    "run_dialect_queries": "query_no int, label string, amount bigint",
    "running_order_total": "o_orderkey bigint, o_orderdate timestamp_ntz, o_totalprice double, running_total double",
    "safety_gate": "request_id bigint, passed boolean, reason string",
    "save_query_runs": (
        "query_no int, row_no bigint, position int, int_value bigint, real_value double, text_value string"
    ),
    "schema_guard_audit": (
        "variant_name string, correct_accepted bigint, correct_rejected bigint, wrong_accepted bigint, "
        "wrong_rejected bigint, catch_rate double"
    ),
    "schema_linking_report": (
        "db_id string, table_name string, column_name string, gold_uses bigint, base_missed bigint, "
        "base_added bigint, adapter_missed bigint, adapter_added bigint"
    ),
    "score_predictions": (
        "example_id bigint, variant_name string, non_empty boolean, exact_match boolean, sql_syntax_valid boolean, "
        "sql_safe boolean"
    ),
    "segment_customers_by_name": "c_custkey bigint, c_name string, c_acctbal double, position bigint",
    "segment_order_status_counts": "o_orderstatus string, order_count bigint",
    "serve_model_requests": "request_id bigint, status int, error string, sql_text string, attempts_used int",
    "serve_template_requests": "request_id bigint, status int, error string, sql_text string",
    "source_to_training_set": (
        "split_name string, examples bigint, batches bigint, input_tokens bigint, label_tokens bigint, "
        "pad_tokens bigint"
    ),
    "spend_per_customer_name": "c_name string, total_sales double",
    "strict_safety_gate": "request_id bigint, passed boolean, reason string, keyword_gate_passed boolean",
    "summarize_failures": "category string, position bigint, failure_id bigint, message string, category_size bigint",
    "token_length_quantiles": "text_kind string, percentile int, records bigint, tokens bigint",
    "token_vocabulary": "token string, token_id bigint, occurrences bigint",
    "top_hallucinated_names": "variant_name string, kind string, name string, examples bigint, place int",
    "top_orders_by_price": "o_orderkey bigint, o_custkey bigint, o_totalprice double, position int",
    "totals_for_all_customers": "c_custkey bigint, c_name string, total_or_null double, total_or_zero double",
    "training_dry_run": (
        "dataset string, train_status string, validation_status string, ready boolean, train_examples bigint, "
        "validation_examples bigint, optimizer_steps bigint, warmup_steps bigint"
    ),
    "transfer_by_origin": (
        "origin string, variant_name string, train_examples bigint, test_examples bigint, train_match_rate double, "
        "test_match_rate double, gap double"
    ),
    "truncation_report": (
        "split_name string, records bigint, prompts_cut bigint, answers_cut bigint, prompt_tokens_lost bigint, "
        "answer_tokens_lost bigint, label_tokens bigint"
    ),
}
