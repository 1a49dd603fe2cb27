WITH passed AS (
    SELECT DISTINCT group_id, msg_partition, next_offset,
           min(epoch_us(committed_at)) OVER (
               PARTITION BY group_id, msg_partition ORDER BY next_offset DESC) AS done_us
    FROM group_commits
    WHERE topic = 'client_tickets'
), deliveries AS (
    SELECT group_id, msg_partition, msg_offset, epoch_us(msg_ts) AS sent_us
    FROM ticket_log JOIN (SELECT DISTINCT group_id, topic FROM group_commits) USING (topic)
)
SELECT d.group_id, make_timestamp(sent_us)::DATE AS jour, count(*) AS nb_messages,
       count(done_us) AS nb_done, avg(done_us - sent_us) / 1e6 AS mean_wait_s,
       max(done_us - sent_us) / 1e6 AS max_wait_s
FROM deliveries d
ASOF LEFT JOIN passed p
    ON d.group_id = p.group_id AND d.msg_partition = p.msg_partition AND msg_offset < next_offset
GROUP BY ALL
