-- Whether each KPI tile can be shown, and its value when it can.
WITH s AS (
    SELECT 
           sum(value) FILTER (WHERE measure = 'marketing_spend') AS s_spend, count(*) FILTER (WHERE measure = 'marketing_spend') AS n_spend,
           sum(value) FILTER (WHERE measure = 'web_traffic') AS s_traffic, count(*) FILTER (WHERE measure = 'web_traffic') AS n_traffic,
           sum(value) FILTER (WHERE measure = 'leads') AS s_leads, count(*) FILTER (WHERE measure = 'leads') AS n_leads,
           sum(value) FILTER (WHERE measure = 'tour_scheduled') AS s_tours, count(*) FILTER (WHERE measure = 'tour_scheduled') AS n_tours,
           sum(value) FILTER (WHERE measure = 'won') AS s_won, count(*) FILTER (WHERE measure = 'won') AS n_won,
           sum(value) FILTER (WHERE measure = 'deal_revenue') AS s_revenue, count(*) FILTER (WHERE measure = 'deal_revenue') AS n_revenue
    FROM fact WHERE event_date BETWEEN DATE '2023-01-01' AND DATE '2024-06-30'
),
k AS (
    SELECT 'visit_to_lead_pct' AS kpi, n_leads AS n_num, n_traffic AS n_den, s_leads AS s_num, s_traffic AS s_den, true AS pct FROM s
    UNION ALL SELECT 'lead_to_tour_pct', n_tours, n_leads, s_tours, s_leads, true FROM s
    UNION ALL SELECT 'lead_to_won_pct', n_won, n_leads, s_won, s_leads, true FROM s
    UNION ALL SELECT 'cost_per_visitor', n_spend, n_traffic, s_spend, s_traffic, false FROM s
    UNION ALL SELECT 'cost_per_lead', n_spend, n_leads, s_spend, s_leads, false FROM s
    UNION ALL SELECT 'cost_per_tour', n_spend, n_tours, s_spend, s_tours, false FROM s
    UNION ALL SELECT 'cost_per_customer', n_spend, n_won, s_spend, s_won, false FROM s
    UNION ALL SELECT 'return_on_ad_spend', n_revenue, n_spend, s_revenue, s_spend, false FROM s
),
st AS (
    SELECT *, CASE WHEN n_den = 0 THEN 'missing_denominator'
                   WHEN n_num = 0 THEN 'missing_numerator'
                   WHEN coalesce(s_den, 0) = 0 THEN 'zero_denominator'
                   ELSE 'ok' END AS status
    FROM k
)
SELECT kpi, status,
       CASE WHEN status = 'ok' THEN
            CASE WHEN pct THEN round_even(100 * CAST(s_num AS DOUBLE) / CAST(s_den AS DOUBLE), 1)
                 ELSE CAST(s_num AS DOUBLE) / CAST(s_den AS DOUBLE) END END AS value
FROM st
