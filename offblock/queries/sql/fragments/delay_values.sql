-- One row per known departure delay and arrival delay.
UNPIVOT (SELECT dep_delay, arr_delay FROM flights) ON COLUMNS(*) INTO NAME measure VALUE v
