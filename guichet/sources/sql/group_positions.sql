-- Each consumer group's latest commit per topic and partition.
SELECT group_id, topic, msg_partition, next_offset
FROM group_commits
QUALIFY row_number() OVER (
    PARTITION BY group_id, topic, msg_partition ORDER BY committed_at DESC, next_offset DESC) = 1
