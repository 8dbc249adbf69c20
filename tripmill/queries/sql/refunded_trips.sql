SELECT * FROM refund_matches
