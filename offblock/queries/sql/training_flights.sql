SELECT * EXCLUDE (split) FROM $training_flights
