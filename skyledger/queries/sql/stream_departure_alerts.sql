SELECT shard, msg_offset, m.city, timestamp, temperature, normal_temp,
    temperature - normal_temp AS departure
FROM decoded_messages m
JOIN monthly_normals n ON n.city = m.city AND month_of_year = month(timestamp)
WHERE abs(temperature - normal_temp) >= 6
