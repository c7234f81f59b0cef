SELECT r.evaluation_run_id, r.pipeline_version, r.dataset_version, r.started_at, r.finished_at, r.final_status,
       coalesce(r.evaluation_run_id = p.evaluation_run_id, false) AS is_published
FROM (SELECT evaluation_run_id,
             arg_max(pipeline_version, recorded_at) AS pipeline_version,
             arg_max(dataset_version, recorded_at) AS dataset_version,
             min(started_at) AS started_at, max(finished_at) AS finished_at,
             arg_max(execution_status, (recorded_at, CASE WHEN execution_status = 'RUNNING' THEN 0 ELSE 1 END,
                                        execution_status)) AS final_status
      FROM run_ledger GROUP BY evaluation_run_id) r
LEFT JOIN (SELECT evaluation_run_id FROM (
               SELECT evaluation_run_id, min(started_at) AS s,
                      arg_max(execution_status, (recorded_at, CASE WHEN execution_status = 'RUNNING' THEN 0 ELSE 1 END,
                                                 execution_status)) AS st
               FROM run_ledger GROUP BY 1)
           WHERE st = 'SUCCESS' ORDER BY s DESC, evaluation_run_id DESC LIMIT 1) p
  ON r.evaluation_run_id = p.evaluation_run_id
