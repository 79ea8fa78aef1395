"""Multi-step plans: entity cleaners, the star schema, KPIs, reports and jobs."""
