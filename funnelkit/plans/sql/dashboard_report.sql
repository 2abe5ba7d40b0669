-- Every report of the dashboard for Team and Share in Dallas and London, by lead cohort from July 2023 to June 2024.
WITH chosen AS (
    SELECT *, cohort_date BETWEEN DATE '2023-07-01' AND DATE '2024-06-30' AS in_cohort,
           event_date BETWEEN DATE '2023-07-01' AND DATE '2024-06-30' AS in_event
    FROM fact WHERE regexp_matches(product, 'Team|Share') AND regexp_matches(city, 'Dallas|London')
),
stages AS (
    SELECT measure, CAST(sum(value) AS DOUBLE) AS total,
           list_position(['web_traffic', 'leads', 'opptys', 'tour_created', 'won'], measure) AS place
    FROM chosen WHERE in_cohort AND measure IN ('web_traffic', 'leads', 'opptys', 'tour_created', 'won') GROUP BY measure
),
funnel AS (
    SELECT measure, total, total / nullif(lag(total) OVER (ORDER BY place), 0) AS conversion FROM stages
),
months AS (
    SELECT DISTINCT cohort_month AS period FROM chosen WHERE in_cohort
),
monthly AS (
    SELECT m.period, x.measure, coalesce(trunc(sum(c.value)), 0) AS total
    FROM months m CROSS JOIN (SELECT unnest(['marketing_spend', 'web_traffic', 'leads', 'opptys', 'tour_created', 'tour_scheduled', 'won', 'deal_revenue']) AS measure) x
    LEFT JOIN chosen c ON c.in_cohort AND c.cohort_month = m.period AND c.measure = x.measure
    GROUP BY ALL
),
sums AS (
    SELECT measure, sum(value) FILTER (in_cohort) AS by_cohort, sum(value) FILTER (in_event) AS by_event FROM chosen GROUP BY measure
),
ratios AS (
    SELECT * FROM (VALUES
        ('visit_to_lead_pct', 'leads', 'web_traffic', true), ('lead_to_tour_pct', 'tour_scheduled', 'leads', true),
        ('lead_to_won_pct', 'won', 'leads', true), ('cost_per_visitor', 'marketing_spend', 'web_traffic', false),
        ('cost_per_lead', 'marketing_spend', 'leads', false), ('cost_per_tour', 'marketing_spend', 'tour_scheduled', false),
        ('cost_per_customer', 'marketing_spend', 'won', false), ('return_on_ad_spend', 'deal_revenue', 'marketing_spend', false)
    ) r(metric, num, den, is_pct)
),
kpis AS (
    SELECT metric, CASE WHEN is_pct THEN round_even(100 * CAST(n.by_event AS DOUBLE) / nullif(CAST(d.by_event AS DOUBLE), 0), 1)
                        ELSE CAST(n.by_cohort AS DOUBLE) / nullif(CAST(d.by_cohort AS DOUBLE), 0) END AS value
    FROM ratios LEFT JOIN sums n ON n.measure = num LEFT JOIN sums d ON d.measure = den
),
assignments AS (
    SELECT * FROM sales_summary WHERE first_task_date BETWEEN DATE '2023-07-01' AND DATE '2024-06-30'
        AND regexp_matches(product, 'Team|Share') AND regexp_matches(city, 'Dallas|London')
),
card AS (
    SELECT count(DISTINCT contact_id) AS customers,
           count(*) FILTER (review IN ('Contacted, Tour Booked', 'Contacted, Closed Won')) AS converters,
           round_even(avg(time_to_first_engagement), 1) AS time_to_contact,
           coalesce(sum(num_tasks), 0) - coalesce(sum(completed_tasks), 0) AS open_tasks
    FROM assignments
),
report AS (
    SELECT 'funnel' AS report, NULL AS period, measure AS metric, total AS value,
           format('{:,}', CAST(round_even(total, 0) AS BIGINT))
               || CASE WHEN conversion IS NULL THEN '' ELSE '<br>' || format('{:.1f}%', round_even(100 * conversion, 1)) END AS label
    FROM funnel
    UNION ALL SELECT 'trend', period, measure, total, NULL FROM monthly
    UNION ALL
    SELECT 'trend', n.period, r.metric, CAST(n.total AS DOUBLE) / nullif(CAST(d.total AS DOUBLE), 0), NULL
    FROM (VALUES ('visit_conversion', 'leads', 'web_traffic'), ('lead_to_oppty_conversion', 'opptys', 'leads'),
                 ('lead_to_won_conversion', 'won', 'leads')) r(metric, num, den)
    JOIN monthly n ON n.measure = num JOIN monthly d ON d.measure = den AND d.period = n.period
    UNION ALL SELECT 'kpi', NULL, metric, value, NULL FROM kpis
    UNION ALL SELECT 'sales', NULL, 'customers', customers, NULL FROM card
    UNION ALL SELECT 'sales', NULL, 'converters', converters, NULL FROM card
    UNION ALL SELECT 'sales', NULL, 'conversion', converters / nullif(customers, 0), NULL FROM card
    UNION ALL SELECT 'sales', NULL, 'time_to_contact', time_to_contact, NULL FROM card
    UNION ALL SELECT 'sales', NULL, 'open_tasks', open_tasks, NULL FROM card
    UNION ALL
    SELECT 'sales', NULL, 'engagements', coalesce(sum(engagements), 0), NULL FROM sales_detail
    WHERE engagement_date BETWEEN DATE '2023-07-01' AND DATE '2024-06-30'
        AND regexp_matches(product, 'Team|Share') AND regexp_matches(city, 'Dallas|London')
)
SELECT report, CAST(period AS DATE) AS period, metric, CAST(value AS DOUBLE) AS value, label FROM report
