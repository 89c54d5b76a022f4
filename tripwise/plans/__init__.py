"""Named queries over a data folder.

Each function takes a Spark session and the folder holding the trip tables and
returns a DataFrame, leaving execution to the caller.  :data:`QUERIES` maps
every query name to its function, for the command line and the tests.
"""

from __future__ import annotations

from tripwise.plans import batches, generate, lineage, models, network, quality, reports

QUERIES = {
    name: getattr(module, name)
    for module, names in (
        (
            batches,
            (
                "raw_file_manifest",
                "batch_keys",
                "pending_batches",
                "next_batches",
                "oldest_batches",
                "run_summary",
                "commit_log_audit",
                "changed_after_commit_files",
                "file_landing_lateness",
                "calendar_spine",
                "sample_weather_days",
            ),
        ),
        (
            reports,
            (
                "delay_category_mix",
                "transport_type_performance",
                "daily_service_summary",
                "monthly_passenger_trend",
                "route_month_trend",
                "route_delay_ranking",
                "busiest_departure_stations",
                "station_pair_flows",
                "hour_of_week_profile",
                "on_time_rate_by_route",
                "weather_delay_impact",
                "delay_percentiles_by_route",
                "overnight_arrivals",
                "short_turnaround_trips",
                "night_service_trips",
                "route_headway_gaps",
                "rolling_7day_route_delay",
                "cumulative_passengers_ytd",
                "route_rank_monthly",
                "peak_hour_stability",
                "station_delay_hotspots",
                "route_running_times",
                "weather_kind_impact",
                "batch_route_delay_share",
                "route_reliability_index",
            ),
        ),
        (
            quality,
            (
                "quarantine_invalid_trips",
                "dedupe_raw_trips",
                "duplicate_row_report",
                "late_record_report",
                "clock_parse_audit",
                "monthly_raw_split",
                "clean_transport",
                "standardize_text_values",
                "approx_delay_quantiles",
                "approx_distinct_od_pairs",
                "sampled_route_stats",
                "heavy_hitter_od_pairs",
            ),
        ),
        (generate, ("generate_trips", "generate_monthly_raw_files", "apply_disruptions")),
        (network, ("station_components", "station_rank", "station_hops_from_hub")),
        (lineage, ("trip_star_schema", "batch_drift_report", "raw_row_accounting", "as_coded_differences")),
        (
            models,
            (
                "delay_category_classifier",
                "delay_minutes_regression",
                "passenger_demand_forecast",
                "station_profile_clusters",
                "anomalous_trip_scores",
            ),
        ),
    )
    for name in names
}
