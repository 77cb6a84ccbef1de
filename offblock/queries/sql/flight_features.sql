SELECT * FROM $features
