SELECT response_id, shard, msg_offset, p.city, p.timestamp AS poll_time,
    m.timestamp AS message_time, m.temperature - p.temperature AS difference
FROM decoded_responses p
JOIN decoded_messages m
    ON m.city = p.city AND abs(epoch_us(m.timestamp) - epoch_us(p.timestamp)) <= 300000000
WHERE reason IS NULL AND m.temperature IS NOT NULL
    AND fetched_at BETWEEN p.timestamp AND p.timestamp + INTERVAL 7200 SECOND
    AND arrived_at BETWEEN m.timestamp AND m.timestamp + INTERVAL 7200 SECOND
