SELECT topic_partition, topic_offset,
       lag(topic_offset) OVER (PARTITION BY topic_partition ORDER BY topic_offset)
           AS previous_offset
FROM booking_events
QUALIFY topic_offset <> previous_offset + 1
