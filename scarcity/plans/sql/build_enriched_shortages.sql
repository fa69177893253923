SELECT * FROM shortages_with_ndc
