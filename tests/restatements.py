"""Map each query to its equivalent reference SQL."""

import inspect

from wiretone.queries import (
    anomalies,
    audio,
    ingest,
    insights,
    maintenance,
    questions,
    reports,
    search,
    streams,
    traffic,
)

REFERENCE_SQL = {
    ingest.classify_capture_lines: ingest.LINE_KINDS_SQL,
    ingest.flatten_capture: ingest.FLAT_CAPTURE_SQL,
    ingest.resolve_hostnames: ingest.RESOLVED_HOSTNAMES_SQL,
    ingest.capture_to_topic_job: ingest.PUBLISHED_PACKETS_SQL,
    ingest.parse_packets: ingest.PARSED_PACKETS_SQL,
    ingest.malformed_messages: ingest.MALFORMED_MESSAGES_SQL,
    ingest.load_subscriber_registry: ingest.REGISTRY_SQL,
    ingest.filtered_packets: ingest.FILTERED_PACKETS_SQL,
    ingest.packet_filter_audit: ingest.FILTER_AUDIT_SQL,
    ingest.registry_gaps: ingest.REGISTRY_GAPS_SQL,
    ingest.arrival_lag_report: ingest.ARRIVAL_LAG_SQL,
    traffic.attribute_traffic: traffic.ATTRIBUTED_TRAFFIC_SQL,
    traffic.attribute_first_match: traffic.FIRST_MATCH_SQL,
    traffic.subscriber_windows: traffic.SUBSCRIBER_WINDOWS_SQL,
    traffic.destination_windows: traffic.DESTINATION_WINDOWS_SQL,
    traffic.mac_pair_windows: traffic.MAC_PAIR_WINDOWS_SQL,
    traffic.dest_mac_windows: traffic.DEST_MAC_WINDOWS_SQL,
    traffic.running_subscriber_totals: traffic.RUNNING_SUBSCRIBER_TOTALS_SQL,
    traffic.running_protocol_totals: traffic.RUNNING_PROTOCOL_TOTALS_SQL,
    traffic.known_subscriber_usage: traffic.DAILY_USAGE_SQL,
    traffic.connection_sessions: traffic.SESSIONS_SQL,
    traffic.capture_to_top_subscribers: traffic.TOP_CAPTURED_SUBSCRIBERS_SQL,
    anomalies.rolling_baseline: anomalies.ROLLING_BASELINE_SQL,
    anomalies.detect_anomalies: anomalies.PACKET_ANOMALIES_SQL,
    anomalies.anomaly_causes_job: anomalies.ANOMALY_CAUSES_SQL,
    anomalies.traffic_spikes: anomalies.SPIKES_SQL,
    anomalies.new_connections: anomalies.NEW_CONNECTIONS_SQL,
    anomalies.traffic_drops: anomalies.DROPS_SQL,
    anomalies.zscore_anomalies: anomalies.HIGH_TRAFFIC_SQL,
    anomalies.spike_threshold_sweep: anomalies.SPIKE_SWEEP_SQL,
    anomalies.alert_feed: anomalies.ALERT_LINES_SQL,
    anomalies.anomaly_destination_context: anomalies.DESTINATION_CONTEXT_SQL,
    reports.subscriber_summary: reports.SUBSCRIBER_SUMMARY_SQL,
    reports.subscriber_activity: reports.SUBSCRIBER_ACTIVITY_SQL,
    reports.top_subscribers: reports.TOP_SUBSCRIBERS_SQL,
    reports.top_destinations: reports.TOP_DESTINATIONS_SQL,
    reports.destination_activity: reports.DESTINATION_ACTIVITY_SQL,
    reports.common_destinations: reports.COMMON_DESTINATIONS_SQL,
    reports.total_usage: reports.TOTAL_USAGE_SQL,
    reports.destinations_by_packets: reports.DESTINATIONS_BY_PACKETS_SQL,
    reports.recent_subscriber_stats: reports.RECENT_SUBSCRIBER_STATS_SQL,
    reports.subscriber_traffic_lookup: reports.SUBSCRIBER_TRAFFIC_SQL,
    reports.recent_global_stats: reports.RECENT_GLOBAL_STATS_SQL,
    reports.recent_anomalies: reports.RECENT_ANOMALIES_SQL,
    reports.subscriber_anomaly_lookup: reports.SUBSCRIBER_ANOMALIES_SQL,
    reports.high_severity_anomalies: reports.HIGH_SEVERITY_ANOMALIES_SQL,
    reports.critical_last_hour: reports.CRITICAL_LAST_HOUR_SQL,
    reports.spikes_today: reports.SPIKES_TODAY_SQL,
    reports.severity_summary: reports.SEVERITY_SUMMARY_SQL,
    reports.anomaly_type_summary: reports.ANOMALY_TYPE_SUMMARY_SQL,
    reports.dashboard_job: reports.DASHBOARD_SQL,
    reports.adhoc_sql: reports.TOP_ANOMALOUS_DESTINATIONS_SQL,
    maintenance.traffic_backfill_job: maintenance.BACKFILLED_DATES_SQL,
    maintenance.history_repair_job: maintenance.REPAIRED_HOURS_SQL,
    maintenance.compact_old_stats: maintenance.COMPACTED_STATS_SQL,
    maintenance.upsert_connection_inventory: maintenance.CONNECTION_INVENTORY_SQL,
    streams.traffic_monitor_job: streams.MONITOR_TABLES_SQL,
    streams.monitor_takeover_job: streams.CUTOVER_ANOMALIES_SQL,
    streams.anomaly_revision_job: streams.REVISED_ALERTS_SQL,
    streams.mac_traffic_job: streams.MAC_MONITOR_TABLES_SQL,
    streams.running_totals_job: streams.RUNNING_FEEDS_SQL,
    streams.stream_latest_totals: streams.LATEST_TOTALS_SQL,
    streams.stream_subscriber_windows: streams.ON_TIME_SUBSCRIBER_WINDOWS_SQL,
    streams.stream_destination_windows: streams.ON_TIME_DESTINATION_WINDOWS_SQL,
    streams.stream_drop_resent_packets: streams.DISTINCT_PACKETS_SQL,
    streams.stream_late_corrections: streams.CORRECTED_WINDOWS_SQL,
    streams.stream_anomalies: anomalies.STORED_ANOMALIES_SQL,
    streams.stream_silent_connections: streams.SILENT_CONNECTIONS_SQL,
    insights.approx_heavy_talkers: insights.HEAVY_TALKERS_SQL,
    insights.subscriber_groups: insights.SUBSCRIBER_GROUPS_SQL,
    insights.anomaly_exposure: insights.ANOMALY_EXPOSURE_SQL,
    audio.read_audio_files: audio.AUDIO_FILES_SQL,
    audio.write_audio_corpus: audio.VALIDATED_CORPUS_SQL,
    audio.upsert_audio_uploads: audio.CLIP_CATALOGUE_SQL,
    audio.list_audio: audio.CORPUS_LISTING_SQL,
    audio.standardize_vectors: audio.STANDARDIZED_VECTORS_SQL,
    search.search_by_text: search.TEXT_HITS_SQL,
    search.search_by_audio: search.AUDIO_HITS_SQL,
    search.hybrid_search_job: search.HYBRID_HITS_SQL,
    search.keyword_search_job: search.KEYWORD_HITS_SQL,
    search.incremental_keyword_search: search.KEYWORD_HITS_SQL,
    search.search_request_errors: search.REQUEST_ERRORS_SQL,
    questions.extract_sql: questions.EXTRACTED_STATEMENTS_SQL,
    questions.screen_sql: questions.SCREENED_STATEMENTS_SQL,
    questions.screen_sql_whole_words: questions.WORD_SCREENED_STATEMENTS_SQL,
    questions.annotate_sql: questions.ANNOTATED_STATEMENTS_SQL,
    questions.sql_screen_audit: questions.SCREEN_AUDIT_SQL,
    questions.question_to_sql_job: questions.CLASSIFIED_QUESTIONS_SQL,
}

# Streaming queries are checked against their reference SQL alongside the other streaming tests.
STREAMING_QUERIES = [
    query for query in REFERENCE_SQL if "runs" in inspect.signature(query).parameters
]
