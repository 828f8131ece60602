WITH $study_hours
SELECT * FROM zone_hours
