-- Weekly cohorts of client addresses.
WITH visits AS (
    SELECT client_ip,
           date_trunc('week', created_at)::DATE AS active_week,
           min(active_week) OVER (PARTITION BY client_ip) AS cohort_week
    FROM raw_requests WHERE created_at IS NOT NULL AND client_ip <> ''
), cohorts AS (
    SELECT cohort_week, count(DISTINCT client_ip) AS cohort_clients FROM visits GROUP BY 1
)
SELECT cohort_week, active_week,
       count(DISTINCT client_ip) AS active_clients,
       cohort_clients,
       active_clients / cohort_clients AS retention
FROM visits JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, active_week, cohort_clients
