SELECT *, (row_number() OVER (ORDER BY avg_tip_rate_pct DESC NULLS LAST, borough))::INT AS position
FROM $borough_tips
