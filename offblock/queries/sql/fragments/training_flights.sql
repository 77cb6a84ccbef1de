-- The training rows.
SELECT * FROM $model_flights WHERE split = 'train'
