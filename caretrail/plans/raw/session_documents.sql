SELECT * REPLACE (make_timestamp(epoch_us(changed_at)) AS changed_at) FROM sessions_raw_latest
