"""Every report by name, as a function of (spark, data_dir).

Used by the command line and by tests; each function reads the warehouse
tables in ``data_dir`` with the default rules and returns a DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from .plans import audience, checks, coaching, community, community_reports, history, models, network, payroll, profile, recommend, score_upkeep, settlement, sketches
from .streaming import jobs as streams

REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "period_assignments": settlement.run_period_assignments,
    "attendance_counts": settlement.run_attendance_counts,
    "active_coaches": settlement.run_active_coaches,
    "session_settlement": settlement.run_session_settlement,
    "session_settlement_corrected": settlement.run_session_settlement_corrected,
    "eligible_sessions": settlement.run_eligible_sessions,
    "eligible_sessions_corrected": settlement.run_eligible_sessions_corrected,
    "course_bonus_counts": settlement.run_course_bonus_counts,
    "course_bonus_counts_corrected": settlement.run_course_bonus_counts_corrected,
    "settlement_by_pay_period": settlement.run_settlement_by_pay_period,
    "settlement_by_pay_period_corrected": settlement.run_settlement_by_pay_period_corrected,
    "coach_bonus_history": settlement.run_coach_bonus_history,
    "regional_bonus_totals": settlement.run_regional_bonus_totals,
    "coach_abnormality_rates": coaching.run_coach_abnormality_rates,
    "co_taught_sessions": coaching.run_co_taught_sessions,
    "substitute_coaches": coaching.run_substitute_coaches,
    "venue_daily_load": coaching.run_venue_daily_load,
    "course_monthly_sessions": coaching.run_course_monthly_sessions,
    "session_current": coaching.run_session_current,
    "coach_roster_current": coaching.run_coach_roster_current,
    "snapshot_row_counts": checks.run_snapshot_row_counts,
    "malformed_comment_ids": checks.run_malformed_comment_ids,
    "reaction_type_spellings": checks.run_reaction_type_spellings,
    "late_reactions": checks.run_late_reactions,
    "duplicate_assignments": checks.run_duplicate_assignments,
    "unrostered_assignments": checks.run_unrostered_assignments,
    "assignment_start_check": checks.run_assignment_start_check,
    "assignment_snapshot_changes": checks.run_assignment_snapshot_changes,
    "session_version_conflicts": checks.run_session_version_conflicts,
    "assignment_snapshot_load": checks.run_assignment_snapshot_load,
    "post_activity": community.run_post_activity,
    "follower_band": community.run_follower_band,
    "comments_sent": community.run_comments_sent,
    "bookmarks_made": community.run_bookmarks_made,
    "likes_sent": community.run_likes_sent,
    "hot_post_count": community.run_hot_post_count,
    "featured_post_count": community.run_featured_post_count,
    "punishment_count": community.run_punishment_count,
    "verification_count": community.run_verification_count,
    "verification_count_corrected": community.run_verification_count_corrected,
    "bad_label_count": community.run_bad_label_count,
    "bad_label_count_corrected": community.run_bad_label_count_corrected,
    "comment_times": community.run_comment_times,
    "verification_pass_times": community.run_verification_pass_times,
    "user_feature_table": community.run_user_feature_table,
    "community_score": community.run_community_score,
    "community_score_corrected": community.run_community_score_corrected,
    "community_score_history": history.run_community_score_history,
    "level_reassignment": community_reports.run_level_reassignment,
    "score_by_level": community_reports.run_score_by_level,
    "top_scores_per_level": community_reports.run_top_scores_per_level,
    "engagement_by_follower_band": community_reports.run_engagement_by_follower_band,
    "score_delta": community_reports.run_score_delta,
    "capped_users": community_reports.run_capped_users,
    "null_score_users": community_reports.run_null_score_users,
    "daily_engagement_received": community_reports.run_daily_engagement_received,
    "weekly_active_authors": community_reports.run_weekly_active_authors,
    "author_monthly_posts": community_reports.run_author_monthly_posts,
    "top_posts_by_likes": community_reports.run_top_posts_by_likes,
    "honor_rate_by_month": community_reports.run_honor_rate_by_month,
    "label_monthly_counts": community_reports.run_label_monthly_counts,
    "hashtag_type_activity": community_reports.run_hashtag_type_activity,
    "reply_graph_edges": community_reports.run_reply_graph_edges,
    "daily_active_reactors": community_reports.run_daily_active_reactors,
    "unknown_authors": community_reports.run_unknown_authors,
    "member_level_current": community_reports.run_member_level_current,
    "label_precision": community_reports.run_label_precision,
    "level_band_changes": community_reports.run_level_band_changes,
    "duplicate_level_rows": community_reports.run_duplicate_level_rows,
    "settlement_adjustments": payroll.run_settlement_adjustments,
    "double_booked_coaches": payroll.run_double_booked_coaches,
    "settlement_ledger": payroll.run_settlement_ledger,
    "assignment_history": payroll.run_assignment_history,
    "like_exchange_pairs": audience.run_like_exchange_pairs,
    "author_audience_overlap": audience.run_author_audience_overlap,
    "inactive_author_forecast": audience.run_inactive_author_forecast,
    "author_cohort_retention": audience.run_author_cohort_retention,
    "rolling_active_users": audience.run_rolling_active_users,
    "post_counter_audit": audience.run_post_counter_audit,
    "catalog_column_profile": profile.run_catalog_column_profile,
    "author_recommendations": recommend.run_author_recommendations,
    "score_snapshot_update": score_upkeep.run_score_snapshot_update,
    "score_quantile_ranges": sketches.run_score_quantile_ranges,
    "approx_distinct_likers": sketches.run_approx_distinct_likers,
    "approx_daily_active_users": sketches.run_approx_daily_active_users,
    "approx_score_quantiles": sketches.run_approx_score_quantiles,
    "heavy_reactors": sketches.run_heavy_reactors,
    "coteaching_components": network.run_coteaching_components,
    "author_influence_rank": network.run_author_influence_rank,
    "likes_sent_stream": streams.run_likes_sent_stream,
    "comments_daily_stream": streams.run_comments_daily_stream,
    "reaction_hourly_stream": streams.run_reaction_hourly_stream,
    "attendance_stream": streams.run_attendance_stream,
    "honor_stream_dedup": streams.run_honor_stream_dedup,
    "live_community_score": streams.run_live_community_score,
    "reaction_sessions_stream": streams.run_reaction_sessions_stream,
    "user_engagement_clusters": models.run_user_engagement_clusters,
    "punishment_risk_model": models.run_punishment_risk_model,
    "absence_risk_model": models.run_absence_risk_model,
    "score_weight_refit": models.run_score_weight_refit,
}
