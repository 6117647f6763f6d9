SELECT u.update_id, race_id, constructor_id, u.issued_at, max(e.issued_at) AS newest_issued
FROM messages u JOIN messages e USING (race_id, constructor_id)
WHERE e.received_at < u.received_at AND e.issued_at > u.issued_at
GROUP BY ALL
