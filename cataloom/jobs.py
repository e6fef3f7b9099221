"""Re-export all jobs. Each takes a SparkSession and an input directory, and returns a DataFrame."""

from cataloom.plans.datafiles.layout import catalog_data_files, data_file_storage
from cataloom.plans.datafiles.profiles import (
    approx_column_cardinality,
    profile_table_columns,
    verify_declared_relationships,
)
from cataloom.plans.expressions.dependencies import column_impact, measure_dependencies
from cataloom.plans.expressions.formulas import (
    broken_references,
    conflicting_measures,
    duplicate_measures,
    expression_references,
    formula_function_usage,
    unused_columns,
)
from cataloom.plans.expressions.lineage import (
    column_source_lineage,
    shaped_column_lineage,
)
from cataloom.plans.expressions.sources import (
    data_sources,
    parameter_usage,
    query_source_lineage,
    source_impact,
    unused_queries,
)
from cataloom.plans.harvest.backfill import backfill_catalog
from cataloom.plans.harvest.catalog import (
    harvest_catalog,
    harvest_changed_files,
    harvest_first_load,
    resume_harvest,
)
from cataloom.plans.harvest.files import (
    decode_report_files,
    extract_model_packages,
    harvest_folder,
    harvest_reports,
)
from cataloom.plans.harvest.loads import (
    dump_raw_extracts,
    load_calculated_tables,
    load_column_statistics,
    load_measures,
    load_metadata,
    load_model_columns,
    load_model_tables,
    load_parameters,
    load_power_queries,
    load_relationships,
)
from cataloom.plans.harvest.maintenance import (
    catalog_storage,
    check_catalog_integrity,
    compact_catalog,
    purge_files_cascade,
    replace_file_columns,
    upsert_file_registry,
)
from cataloom.plans.harvest.outcomes import (
    run_summary,
    scan_outcomes,
    validate_extracts,
)
from cataloom.plans.harvest.publish import publish_catalog
from cataloom.plans.learning.columns import predict_column_size, predict_key_columns
from cataloom.plans.learning.subjects import cluster_models_by_subject
from cataloom.plans.models.consistency import model_consistency
from cataloom.plans.models.contents import (
    export_model_documents,
    measure_documentation,
    metadata_adoption,
    model_overview,
    search_catalog,
)
from cataloom.plans.models.memory import (
    approx_size_quantiles,
    auto_date_overhead,
    largest_columns,
    storage_by_folder,
)
from cataloom.plans.models.relationships import (
    ambiguous_filter_paths,
    filter_reach,
    relationship_audit,
    relationship_islands,
    suggest_relationships,
    table_roles,
)
from cataloom.plans.models.reuse import (
    approx_common_columns,
    column_type_conflicts,
    identical_models,
    model_families,
    repeated_tables,
    similar_models,
)
from cataloom.plans.monitoring.drift import (
    fullest_record_first,
    recover_unmapped_fields,
    resolve_field_aliases,
    schema_drift_report,
)
from cataloom.plans.monitoring.failures import (
    failure_causes,
    failure_streaks,
    live_connection_targets,
    parser_version_health,
    stale_extracts,
)
from cataloom.plans.monitoring.files import (
    duplicate_files,
    find_changed_files,
    find_files_by_pattern,
    inventory_files,
    redundant_scans,
    unregistered_files,
)
from cataloom.plans.monitoring.history import (
    measure_history,
    model_changes,
    model_growth,
)
from cataloom.streaming.harvest import stream_harvest
from cataloom.streaming.monitors import (
    stream_content_changes,
    stream_match_records,
    stream_status_counts,
)

__all__ = [
    "ambiguous_filter_paths",
    "approx_column_cardinality",
    "approx_common_columns",
    "approx_size_quantiles",
    "auto_date_overhead",
    "backfill_catalog",
    "broken_references",
    "catalog_data_files",
    "catalog_storage",
    "check_catalog_integrity",
    "cluster_models_by_subject",
    "column_impact",
    "column_source_lineage",
    "column_type_conflicts",
    "compact_catalog",
    "conflicting_measures",
    "data_file_storage",
    "data_sources",
    "decode_report_files",
    "dump_raw_extracts",
    "duplicate_files",
    "duplicate_measures",
    "export_model_documents",
    "expression_references",
    "extract_model_packages",
    "failure_causes",
    "failure_streaks",
    "filter_reach",
    "find_changed_files",
    "find_files_by_pattern",
    "formula_function_usage",
    "fullest_record_first",
    "harvest_catalog",
    "harvest_changed_files",
    "harvest_first_load",
    "harvest_folder",
    "harvest_reports",
    "identical_models",
    "inventory_files",
    "largest_columns",
    "live_connection_targets",
    "load_calculated_tables",
    "load_column_statistics",
    "load_measures",
    "load_metadata",
    "load_model_columns",
    "load_model_tables",
    "load_parameters",
    "load_power_queries",
    "load_relationships",
    "measure_dependencies",
    "measure_documentation",
    "measure_history",
    "metadata_adoption",
    "model_changes",
    "model_consistency",
    "model_families",
    "model_growth",
    "model_overview",
    "parameter_usage",
    "parser_version_health",
    "predict_column_size",
    "predict_key_columns",
    "profile_table_columns",
    "publish_catalog",
    "purge_files_cascade",
    "query_source_lineage",
    "recover_unmapped_fields",
    "redundant_scans",
    "relationship_audit",
    "relationship_islands",
    "repeated_tables",
    "replace_file_columns",
    "resolve_field_aliases",
    "resume_harvest",
    "run_summary",
    "scan_outcomes",
    "schema_drift_report",
    "search_catalog",
    "shaped_column_lineage",
    "similar_models",
    "source_impact",
    "stale_extracts",
    "storage_by_folder",
    "stream_content_changes",
    "stream_harvest",
    "stream_match_records",
    "stream_status_counts",
    "suggest_relationships",
    "table_roles",
    "unregistered_files",
    "unused_columns",
    "unused_queries",
    "upsert_file_registry",
    "validate_extracts",
    "verify_declared_relationships",
]
