SELECT group_id, topic, msg_partition, next_offset, max(msg_offset) + 1 AS end_offset,
       count(*) FILTER (coalesce(msg_offset >= next_offset, true)) AS nb_unread,
       min(msg_ts) FILTER (coalesce(msg_offset >= next_offset, true)) AS oldest_unread
FROM (SELECT DISTINCT group_id, topic FROM group_commits)
JOIN decoded_messages USING (topic)
LEFT JOIN group_positions USING (group_id, topic, msg_partition)
GROUP BY group_id, topic, msg_partition, next_offset
