SELECT * FROM participant_profiles WHERE ubs_city IN ('São Belquirão', 'Valdorim-Açu')
