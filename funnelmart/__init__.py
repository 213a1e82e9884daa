"""Marketing-funnel data mart on Spark: raw loads, star schema, KPIs and quality checks."""
