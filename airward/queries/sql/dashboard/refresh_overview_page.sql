-- uses: levels_a_day_ago, recent_alerts
SELECT
    count(*) AS current_patients,
    count(*) FILTER (final_risk_level = 'high') AS high_count,
    count(*) FILTER (final_risk_level = 'medium') AS medium_count,
    count(*) FILTER (final_risk_level = 'low') AS low_count,
    count(*) FILTER (final_risk_level = 'high' AND from_level <> 'high') AS newly_high,
    count(*) FILTER (final_risk_level <> 'high' AND from_level = 'high') AS improved,
    count(*) FILTER (final_risk_level = 'high' AND from_level = 'high') AS stable_high,
    (SELECT count(*) FROM recent_alerts) AS alerts_on_record,
    (SELECT count(*) FROM recent_alerts WHERE has_asthma = 1) AS alerts_with_asthma,
    (SELECT count(*) FROM recent_alerts WHERE uses_oxygen = 1) AS alerts_on_oxygen
FROM levels_a_day_ago
