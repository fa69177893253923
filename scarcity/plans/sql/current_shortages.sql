SELECT * FROM shortages_with_ndc WHERE lower(status) = 'current'
