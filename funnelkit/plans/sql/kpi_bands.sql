-- Gauge band of the three conversion KPIs; the better band wins on a shared end.
WITH k AS (SELECT * FROM kpis),
v AS (
    SELECT 'visit_to_lead_pct' AS kpi, visit_to_lead_pct AS value, 0 AS d_lo, 2 AS d_hi, 2 AS w_lo, 4 AS w_hi, 5 AS s_lo, 15 AS s_hi FROM k
    UNION ALL SELECT 'lead_to_tour_pct', lead_to_tour_pct, 0, 15, 15, 30, 30, 100 FROM k
    UNION ALL SELECT 'lead_to_won_pct', lead_to_won_pct, 0, 5, 5, 15, 15, 25 FROM k
)
SELECT kpi, value,
       CASE WHEN value BETWEEN s_lo AND s_hi THEN 'success'
            WHEN value BETWEEN w_lo AND w_hi THEN 'warning'
            WHEN value BETWEEN d_lo AND d_hi THEN 'danger' END AS band
FROM v
