-- Accepted change events of the job log, all columns, repeats kept.
SELECT insert_id, event_time, resource_type, method, job_kind, dataset_id, table_id, output_bytes
FROM source_job_log
WHERE COALESCE((resource_type = 'bigquery_resource' AND method = 'jobservice.jobcompleted' AND dataset_id = 'kol_raw'
  AND table_id IN ('kol_den1','kol_den2','kol_ket','kol_sei1','kol_sei2')
  AND ((job_kind = 'load' AND output_bytes > 0) OR job_kind = 'query')), false)
