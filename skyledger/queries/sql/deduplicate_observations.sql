SELECT * FROM distinct_readings
