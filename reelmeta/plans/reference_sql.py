"""The reference SQL of every job that has one, by job name."""

from __future__ import annotations

from reelmeta.plans import catalog, lookups, search, sheets, titles


def reference_sql() -> dict[str, str]:
    return {
        "canonical_titles": titles.CANONICAL_TITLES_SQL,
        "title_genres_cleaned": titles.TITLE_GENRES_CLEANED_SQL,
        "title_years_cleaned": titles.TITLE_YEARS_CLEANED_SQL,
        "title_company_extracted": titles.TITLE_COMPANY_EXTRACTED_SQL,
        "valid_title_rows": titles.VALID_TITLE_ROWS_SQL,
        "titles_by_year": titles.TITLES_BY_YEAR_SQL,
        "unparsable_title_fields": titles.UNPARSABLE_TITLE_FIELDS_SQL,
        "duplicate_title_versions": titles.DUPLICATE_TITLE_VERSIONS_SQL,
        "merged_catalog": catalog.MERGED_CATALOG_SQL,
        "catalog_program_ids_cleaned": catalog.CATALOG_PROGRAM_IDS_CLEANED_SQL,
        "catalog_status": catalog.CATALOG_STATUS_SQL,
        "returning_share_by_import": catalog.RETURNING_SHARE_BY_IMPORT_SQL,
        "catalog_field_conflicts": catalog.CATALOG_FIELD_CONFLICTS_SQL,
        "program_title_resolution": catalog.PROGRAM_TITLE_RESOLUTION_SQL,
        "catalog_titles_without_source": catalog.CATALOG_TITLES_WITHOUT_SOURCE_SQL,
        "genre_source_disagreement": catalog.GENRE_SOURCE_DISAGREEMENT_SQL,
        "title_identity_clusters": catalog.TITLE_IDENTITY_CLUSTERS_SQL,
        "enrich_sheets": sheets.ENRICH_SHEETS_SQL,
        "enrich_sheets_overwrite": sheets.ENRICH_SHEETS_OVERWRITE_SQL,
        "enrichment_counts_fill": sheets.ENRICHMENT_COUNTS_FILL_SQL,
        "enrichment_counts_overwrite": sheets.ENRICHMENT_COUNTS_OVERWRITE_SQL,
        "studio_mismatches": sheets.STUDIO_MISMATCHES_SQL,
        "overwrite_change_preview": sheets.OVERWRITE_CHANGE_PREVIEW_SQL,
        "consolidated_title_tracker": sheets.CONSOLIDATED_TITLE_TRACKER_SQL,
        "sheet_distinct_ids": sheets.SHEET_DISTINCT_IDS_SQL,
        "titles_for_sheet_ids": sheets.TITLES_FOR_SHEET_IDS_SQL,
        "catalog_for_sheet_ids": sheets.CATALOG_FOR_SHEET_IDS_SQL,
        "sheet_rows_with_metadata": sheets.SHEET_ROWS_WITH_METADATA_SQL,
        "sheet_titles_missing_metadata": sheets.SHEET_TITLES_MISSING_METADATA_SQL,
        "invalid_sheet_ids_quarantine": sheets.INVALID_SHEET_IDS_QUARANTINE_SQL,
        "fresh_returning_by_sheet": sheets.FRESH_RETURNING_BY_SHEET_SQL,
        "wrongly_fresh_titles": sheets.WRONGLY_FRESH_TITLES_SQL,
        "metadata_gaps_by_demand": lookups.METADATA_GAPS_BY_DEMAND_SQL,
        "title_demand_bursts": lookups.TITLE_DEMAND_BURSTS_SQL,
        "redundant_sheets": sheets.REDUNDANT_SHEETS_SQL,
        "normalized_lookup_ids": lookups.NORMALIZED_LOOKUP_IDS_SQL,
        "title_profiles_from_requests": lookups.TITLE_PROFILES_FROM_REQUESTS_SQL,
        "outdated_lookup_answers": lookups.OUTDATED_LOOKUP_ANSWERS_SQL,
        "program_profiles_from_requests": lookups.PROGRAM_PROFILES_FROM_REQUESTS_SQL,
        "unresolved_program_requests": lookups.UNRESOLVED_PROGRAM_REQUESTS_SQL,
        "top_requested_titles_daily": lookups.TOP_REQUESTED_TITLES_DAILY_SQL,
        "search_volume_by_term": lookups.SEARCH_VOLUME_BY_TERM_SQL,
        "profiles_json_export": lookups.PROFILES_JSON_EXPORT_SQL,
        "search_results_json_export": search.SEARCH_RESULTS_JSON_EXPORT_SQL,
        "request_lateness_daily": lookups.REQUEST_LATENESS_DAILY_SQL,
        "approx_heavy_title_requests": lookups.APPROX_HEAVY_TITLE_REQUESTS_SQL,
        "sheet_fill_rates": sheets.SHEET_FILL_RATES_SQL,
        "search_titles_batch": search.SEARCH_TITLES_BATCH_SQL,
        "title_contains_matches": search.TITLE_CONTAINS_MATCHES_SQL,
        "ranked_title_matches": search.RANKED_TITLE_MATCHES_SQL,
        "search_hit_counts": search.SEARCH_HIT_COUNTS_SQL,
        "zero_result_searches": search.ZERO_RESULT_SEARCHES_SQL,
        "sheet_id_suggestions": search.SHEET_ID_SUGGESTIONS_SQL,
        "search_title_single": search.SEARCH_TITLE_SINGLE_SQL,
    }
