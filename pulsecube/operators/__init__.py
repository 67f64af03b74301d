"""DataFrame-to-DataFrame operators: per-user activity, cubes, KPIs, comparisons,
audience overlap, data quality and summary-history maintenance."""
