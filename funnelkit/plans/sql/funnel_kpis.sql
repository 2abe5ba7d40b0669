-- The eight KPI tiles over the standard event-date window.
WITH s AS (
    SELECT 
           sum(value) FILTER (WHERE measure = 'marketing_spend') AS s_spend, count(*) FILTER (WHERE measure = 'marketing_spend') AS n_spend,
           sum(value) FILTER (WHERE measure = 'web_traffic') AS s_traffic, count(*) FILTER (WHERE measure = 'web_traffic') AS n_traffic,
           sum(value) FILTER (WHERE measure = 'leads') AS s_leads, count(*) FILTER (WHERE measure = 'leads') AS n_leads,
           sum(value) FILTER (WHERE measure = 'tour_scheduled') AS s_tours, count(*) FILTER (WHERE measure = 'tour_scheduled') AS n_tours,
           sum(value) FILTER (WHERE measure = 'won') AS s_won, count(*) FILTER (WHERE measure = 'won') AS n_won,
           sum(value) FILTER (WHERE measure = 'deal_revenue') AS s_revenue, count(*) FILTER (WHERE measure = 'deal_revenue') AS n_revenue
    FROM fact WHERE event_date BETWEEN DATE '2023-01-01' AND DATE '2024-06-30'
)
SELECT
       CASE WHEN n_leads > 0 AND n_traffic > 0 AND s_traffic <> 0 THEN round_even(100 * CAST(s_leads AS DOUBLE) / CAST(s_traffic AS DOUBLE), 1) END AS visit_to_lead_pct,
       CASE WHEN n_tours > 0 AND n_leads > 0 AND s_leads <> 0 THEN round_even(100 * CAST(s_tours AS DOUBLE) / CAST(s_leads AS DOUBLE), 1) END AS lead_to_tour_pct,
       CASE WHEN n_won > 0 AND n_leads > 0 AND s_leads <> 0 THEN round_even(100 * CAST(s_won AS DOUBLE) / CAST(s_leads AS DOUBLE), 1) END AS lead_to_won_pct,
       CASE WHEN n_spend > 0 AND n_traffic > 0 AND s_traffic <> 0 THEN CAST(s_spend AS DOUBLE) / CAST(s_traffic AS DOUBLE) END AS cost_per_visitor,
       CASE WHEN n_spend > 0 AND n_leads > 0 AND s_leads <> 0 THEN CAST(s_spend AS DOUBLE) / CAST(s_leads AS DOUBLE) END AS cost_per_lead,
       CASE WHEN n_spend > 0 AND n_tours > 0 AND s_tours <> 0 THEN CAST(s_spend AS DOUBLE) / CAST(s_tours AS DOUBLE) END AS cost_per_tour,
       CASE WHEN n_spend > 0 AND n_won > 0 AND s_won <> 0 THEN CAST(s_spend AS DOUBLE) / CAST(s_won AS DOUBLE) END AS cost_per_customer,
       CASE WHEN n_revenue > 0 AND n_spend > 0 AND s_spend <> 0 THEN CAST(s_revenue AS DOUBLE) / CAST(s_spend AS DOUBLE) END AS return_on_ad_spend
FROM s
