SELECT * FROM $current_flights
