SELECT partition_id, message_offset, broker_time, md5(payload) AS payload_md5 FROM {{messages}}
