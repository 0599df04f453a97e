SELECT period_start_date, period_end_date, unit_participants.*, snapshot_timestamp FROM unit_participants
    JOIN reporting_period ON true
