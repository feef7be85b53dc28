-- uses: town_residents
SELECT
    * EXCLUDE (now),
    coalesce(strftime(timezone('America/Chicago', latest_event), '%Y-%m-%d %H:%M CT'), 'n/a') AS latest_event_text,
    coalesce(strftime(timezone('America/Chicago', latest_alert), '%Y-%m-%d %H:%M CT'), 'n/a') AS latest_alert_text,
    floor((epoch_us(now) - epoch_us(latest_event)) / 60000000)::BIGINT AS event_age_minutes,
    CASE
        WHEN latest_event IS NULL THEN 'no events'
        WHEN event_age_minutes < 60 THEN event_age_minutes || 'm ago'
        ELSE event_age_minutes // 60 || 'h ago'
    END AS freshness,
    CASE
        WHEN latest_event IS NULL THEN 'gray'
        WHEN event_age_minutes < 10 THEN 'green'
        WHEN event_age_minutes < 60 THEN 'amber'
        ELSE 'red'
    END AS event_color,
    CASE WHEN latest_alert > now - INTERVAL 60 MINUTES THEN 'amber' ELSE 'gray' END AS alert_color
FROM (
    SELECT
        count(*) AS total_events,
        max(event_time) AS latest_event,
        (SELECT count(*) FROM town_residents) AS total_patients,
        (SELECT count(*) FROM alert_log) AS total_alerts,
        (SELECT max(alert_time) FROM alert_log) AS latest_alert,
        max(kafka_timestamp) AS now
    FROM score_history
)
