SELECT partition_id, message_offset, try(decode(value)) AS payload FROM topic_messages
