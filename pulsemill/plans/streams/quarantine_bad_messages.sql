SELECT partition_id, message_offset, broker_time, reason, payload_bytes FROM {{rejected}}
