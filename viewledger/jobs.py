"""Job registry, keyed by name. Each job takes a SparkSession and folder and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from viewledger.feeds import audits, pages, quarantine, records
from viewledger.models import anomalies, effects, forecasts, profiles
from viewledger.plans import archive, daily, ranking, repairs, staging
from viewledger.plans import subscribers as subscriber_log
from viewledger.plans import videos as video_merge
from viewledger.quality import names, report, snapshots
from viewledger.quality import videos as video_quality
from viewledger.reports import estimates, leaderboards, publishing
from viewledger.reports import subscribers as subscriber_reports
from viewledger.reports import videos as video_reports
from viewledger.sources import api, csv_export, jdbc, landing
from viewledger.streaming import feeds as feed_streams
from viewledger.streaming import subscribers as subscriber_streams
from viewledger.streaming import videos as video_streams

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        daily.daily_run,
        daily.daily_run_catch_up,
        daily.daily_run_restart,
        staging.stage_videos,
        staging.stage_subscribers,
        staging.keep_staged_batches,
        staging.staging_funnel,
        video_merge.upsert_video_stats,
        video_merge.replay_video_batches,
        video_merge.merge_belated_batch,
        video_merge.upsert_change_preview,
        repairs.recover_quarantined_videos,
        archive.archive_untracked_channels,
        archive.restore_tracked_channels,
        subscriber_log.append_subscriber_log,
        ranking.daily_channel_ranking,
        ranking.ranking_same_day_rerun,
        ranking.ranking_backfill,
        api.fetch_over_http,
        landing.load_landing_folder,
        csv_export.export_staging_csv,
        jdbc.load_external_warehouse,
        records.read_channel_responses,
        records.read_listing_responses,
        records.read_statistics_responses,
        records.listing_titles,
        quarantine.quarantine_responses,
        quarantine.quarantine_response_items,
        pages.statistics_requests,
        pages.pair_by_position,
        pages.listing_statistics_mismatches,
        audits.fetch_retry_audit,
        audits.fetch_coverage_gaps,
        report.warehouse_quality_report,
        video_quality.compact_video_stats,
        video_quality.stale_video_attributes,
        video_quality.early_frozen_videos,
        snapshots.subscriber_glitches,
        names.channel_name_history,
        names.channel_name_groups,
        leaderboards.ranking_best_first,
        leaderboards.channel_pareto_tiers,
        leaderboards.rank_movement,
        leaderboards.top_rank_streaks,
        leaderboards.video_global_ranks,
        leaderboards.channel_engagement_leaderboard,
        leaderboards.channel_share_of_views,
        subscriber_reports.subscriber_growth,
        subscriber_reports.subscriber_gap_fill,
        subscriber_reports.views_per_subscriber,
        subscriber_reports.weekly_channel_report,
        video_reports.newest_videos_per_channel,
        video_reports.top_videos_per_channel,
        video_reports.videos_by_publish_day,
        video_reports.video_daily_gains,
        video_reports.view_growth_curve,
        video_reports.breakout_videos,
        video_reports.broadcast_lifecycle,
        publishing.format_performance,
        publishing.publish_slot_performance,
        publishing.publishing_cadence,
        publishing.hashtag_performance,
        estimates.approx_distinct_videos,
        estimates.approx_engagement_quantiles,
        estimates.approx_view_percentiles,
        profiles.similar_channels,
        profiles.segment_channels,
        effects.channel_and_slot_effects,
        effects.engagement_elasticity,
        forecasts.forecast_week_views,
        forecasts.predict_high_engagement,
        forecasts.forecast_subscribers,
        anomalies.suspicious_engagement,
        anomalies.inflated_channels,
        feed_streams.stream_listing_ingest,
        feed_streams.stream_match_statistics,
        feed_streams.stream_fetch_error_rates,
        subscriber_streams.stream_subscriber_log,
        video_streams.stream_video_upsert,
        video_streams.stream_daily_leaderboard,
        video_streams.stream_upload_windows,
        video_streams.stream_view_milestones,
    )
}
