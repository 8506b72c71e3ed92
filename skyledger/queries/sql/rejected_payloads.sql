SELECT response_id, run_at, city, country, reason FROM decoded_responses WHERE reason IS NOT NULL
