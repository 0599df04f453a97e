SELECT cur_participant.* FROM cur_participant JOIN settings ON true WHERE created_at >= cutoff
