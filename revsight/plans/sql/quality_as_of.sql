SELECT evaluation_run_id, layer, started_at, execution_id, executed_at, linked FROM quality_links
