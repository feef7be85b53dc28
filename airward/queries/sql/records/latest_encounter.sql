SELECT max(encounter_date) AS day FROM encounters
