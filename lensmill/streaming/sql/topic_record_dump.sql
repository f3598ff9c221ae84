SELECT partition_id, msg_offset,
       topic || ':' || partition_id || ':' || msg_offset || ': key=' || coalesce(msg_key, 'None')
           || ' value=' || coalesce(payload, 'None') AS record_text,
       strlen(payload) AS payload_bytes
FROM raw_messages
