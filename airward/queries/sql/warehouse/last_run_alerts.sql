SELECT * FROM alert_log WHERE alert_time >= (SELECT max(alert_time) FROM alert_log) - INTERVAL 15 MINUTES
