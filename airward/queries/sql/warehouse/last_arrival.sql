SELECT max(kafka_timestamp) AS now FROM score_history
