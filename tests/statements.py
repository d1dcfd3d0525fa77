"""Reference DuckDB SQL for each query that can be expressed in SQL."""

from tillroll.plans import (
    behaviour,
    behaviour_sql,
    distributions,
    distributions_sql,
    ingestion,
    ingestion_sql,
    lines,
    lines_sql,
    maps,
    maps_sql,
    preparation,
    preparation_sql,
    quality,
    quality_sql,
    regression,
    regression_sql,
    retention,
    retention_sql,
    sales,
    sales_sql,
    segmentation,
    segmentation_sql,
    streams,
    streams_sql,
    summaries,
    summaries_sql,
)

SQL_BY_QUERY = {
    ingestion.parse_invoice_dates: ingestion_sql.PARSED_INVOICE_DATES,
    ingestion.validate_text_lines: ingestion_sql.VALIDATED_TEXT_LINES,
    lines.enrich_lines: lines_sql.DERIVED_COLUMNS,
    lines.band_lines: lines_sql.LINE_BANDS,
    lines.valid_sales_lines: lines_sql.VALID_SALES_LINES,
    lines.split_line_subsets: lines_sql.LINE_SUBSETS,
    lines.sales_with_country_totals: lines_sql.SALES_WITH_COUNTRY_TOTALS,
    quality.dataset_overview: quality_sql.DATASET_OVERVIEW,
    quality.data_profile_job: quality_sql.COLUMN_PROFILE,
    quality.missing_value_report: quality_sql.MISSING_VALUES,
    quality.cleaning_audit: quality_sql.CLEANING_AUDIT,
    quality.outlier_fence_report: quality_sql.OUTLIER_FENCES,
    quality.box_plot_stats: quality_sql.BOX_PLOT_STATS,
    quality.outlier_effect_by_country: quality_sql.OUTLIER_EFFECT_BY_COUNTRY,
    quality.clean_lines_job: quality_sql.CLEAN_LINES,
    preparation.encode_countries_job: preparation_sql.ENCODED_COUNTRIES,
    preparation.scale_measures_job: preparation_sql.SCALED_MEASURES,
    preparation.scaling_summary: preparation_sql.SCALING_SUMMARY,
    sales.revenue_by_country: sales_sql.REVENUE_BY_COUNTRY,
    sales.monthly_revenue: sales_sql.MONTHLY_REVENUE,
    sales.top_country_metrics: sales_sql.TOP_COUNTRY_METRICS,
    sales.top_countries_by_mean_revenue: sales_sql.TOP_COUNTRIES_BY_MEAN_REVENUE,
    sales.top_country_shares: sales_sql.TOP_COUNTRY_SHARES,
    sales.sales_report_job: sales_sql.SALES_REPORT,
    summaries.country_summary: summaries_sql.COUNTRY_SUMMARY,
    summaries.region_report: summaries_sql.REGION_REPORT,
    summaries.top_market_listing: summaries_sql.TOP_MARKET_LISTING,
    summaries.top_markets_by_region: summaries_sql.TOP_MARKETS_BY_REGION,
    summaries.product_summary: summaries_sql.PRODUCT_SUMMARY,
    summaries.publish_top_products: summaries_sql.TOP_PRODUCTS,
    summaries.product_return_rates: summaries_sql.PRODUCT_RETURN_RATES,
    summaries.net_revenue_by_region_month: summaries_sql.NET_REVENUE_BY_REGION_MONTH,
    distributions.sales_summary_stats: distributions_sql.SALES_SUMMARY_STATS,
    distributions.correlation_matrix: distributions_sql.CORRELATION_MATRIX,
    distributions.line_revenue_histogram: distributions_sql.LINE_REVENUE_HISTOGRAM,
    distributions.line_revenue_normal_curve: distributions_sql.LINE_REVENUE_NORMAL_CURVE,
    distributions.invoice_value_histogram: distributions_sql.INVOICE_VALUE_HISTOGRAM,
    distributions.invoice_value_density: distributions_sql.INVOICE_VALUE_DENSITY,
    distributions.distribution_report_job: distributions_sql.LINE_HISTOGRAMS,
    maps.sales_map_job: maps_sql.SALES_MAP,
    maps.markets_per_shape: maps_sql.MARKETS_PER_SHAPE,
    maps.europe_expansion_markets: maps_sql.EUROPE_EXPANSION_MARKETS,
    maps.unmapped_markets: maps_sql.UNMAPPED_MARKETS,
    segmentation.customer_rfm: segmentation_sql.CUSTOMER_RFM,
    segmentation.rfm_summary_stats: segmentation_sql.RFM_SUMMARY_STATS,
    segmentation.customer_rfm_calendar: segmentation_sql.CUSTOMER_RFM_CALENDAR,
    retention.retention_features: retention_sql.RETENTION_FEATURES,
    retention.retention_label_balance: retention_sql.RETENTION_LABEL_BALANCE,
    retention.confusion_counts: retention_sql.CONFUSION_COUNTS,
    retention.class_precision_recall: retention_sql.CLASS_PRECISION_RECALL,
    retention.roc_area: retention_sql.ROC_AREA,
    retention.roc_points: retention_sql.ROC_POINTS,
    regression.invoice_features: regression_sql.INVOICE_FEATURES,
    behaviour.cross_sell_job: behaviour_sql.CROSS_SELL_SUGGESTIONS,
    behaviour.cohort_retention: behaviour_sql.COHORT_ACTIVITY,
    streams.stream_route_lines: streams_sql.SUBSET_TOTALS,
    streams.stream_monthly_revenue: streams_sql.MONTHLY_REVENUE_BY_COUNTRY,
    streams.stream_customer_rfm: segmentation_sql.CUSTOMER_TOTALS,
}
