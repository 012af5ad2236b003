WITH events AS (SELECT DISTINCT order_id, clean_status, event_time FROM distinct_events WHERE event_time IS NOT NULL)
SELECT pending.order_id, pending.event_time AS pending_time,
       coalesce(answer.clean_status, 'unanswered') AS answer_status, answer.event_time AS answer_time
FROM events AS pending
LEFT JOIN events AS answer
    ON answer.order_id = pending.order_id AND answer.clean_status IN ('confirmed', 'cancelled')
   AND answer.event_time BETWEEN pending.event_time AND pending.event_time + INTERVAL 1 HOUR
WHERE pending.clean_status = 'pending'
