SELECT date_trunc('hour', publish_time) AS hour_start, count(*) AS message_rows, count(reason) AS rejected_rows,
       count(*) FILTER (reason IS NULL AND amount <= 0) AS nonpositive_rows,
       (rejected_rows + nonpositive_rows) / message_rows AS bad_share,
       20 * (rejected_rows + nonpositive_rows) > message_rows AS alert
FROM parsed_messages GROUP BY 1
