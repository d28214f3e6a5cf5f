"""Jobs, reports, the forecast, warehouse sinks, the ETL run and the reference SQL of the jobs."""
