SELECT msg_partition, msg_offset, value_text FROM decoded_messages WHERE log = 'tickets'
