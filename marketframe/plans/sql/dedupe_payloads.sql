SELECT DISTINCT * FROM feed_payloads
