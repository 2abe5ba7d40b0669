-- The monthly trend as display text.
SELECT strftime(month, '%Y-%m-%d') AS month,
       CASE WHEN marketing_spend < 0 THEN '-$' || format('{:,}', -marketing_spend) ELSE '$' || format('{:,}', marketing_spend) END AS marketing_spend,
       format('{:,}', web_traffic) AS web_traffic, format('{:,}', leads) AS leads, format('{:,}', opptys) AS opptys,
       format('{:,}', tour_created) AS tour_created, format('{:,}', tour_scheduled) AS tour_scheduled, format('{:,}', won) AS won,
       CASE WHEN deal_revenue < 0 THEN '-$' || format('{:,}', -deal_revenue) ELSE '$' || format('{:,}', deal_revenue) END AS deal_revenue,
       coalesce(format('{:.1f}', round_even(visit_conversion * 100, 1)) || '%', '') AS visit_conversion,
       coalesce(format('{:.1f}', round_even(lead_to_oppty_conversion * 100, 1)) || '%', '') AS lead_to_oppty_conversion,
       coalesce(format('{:.1f}', round_even(lead_to_won_conversion * 100, 1)) || '%', '') AS lead_to_won_conversion
FROM trend
