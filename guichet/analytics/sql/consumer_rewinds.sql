WITH rewinds AS (
    SELECT group_id, topic, msg_partition, committed_at,
           lag(max(next_offset)) OVER (
               PARTITION BY group_id, topic, msg_partition ORDER BY committed_at) AS from_offset,
           max(next_offset) AS to_offset
    FROM group_commits
    GROUP BY group_id, topic, msg_partition, committed_at
    QUALIFY to_offset < from_offset
)
SELECT *,
       (SELECT count(*) FROM decoded_messages m
        WHERE m.topic = r.topic AND m.msg_partition = r.msg_partition
          AND m.msg_offset >= r.to_offset AND m.msg_offset < r.from_offset) AS nb_read_again
FROM rewinds r
