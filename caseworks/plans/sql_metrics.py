"""Registry of the metric SQL statements, by query name."""

from __future__ import annotations

from caseworks.plans import channel, demand, profile

METRIC_SQL = {
    "agg_yearly": demand.YEARLY_VOLUMES_SQL,
    "agg_category_year": demand.CATEGORY_YEAR_SQL,
    "agg_monthly_category": demand.MONTHLY_CATEGORY_SQL,
    "agg_seasonality": demand.SEASONALITY_SQL,
    "agg_hour_dow": demand.HOUR_DOW_SQL,
    "agg_open_backlog": demand.OPEN_BACKLOG_SQL,
    "agg_channel_year": channel.CHANNEL_YEAR_SQL,
    "agg_fcr_flag": channel.FCR_FLAG_SQL,
    "channel_regroup": channel.CHANNEL_REGROUP_SQL,
    "agg_deflection_candidates": channel.DEFLECTION_CANDIDATES_SQL,
    "status_cross_counts": profile.STATUS_CROSS_COUNTS_SQL,
}
