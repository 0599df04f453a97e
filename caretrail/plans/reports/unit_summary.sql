-- Going through a decimal makes an exact half one again before it is rounded.
SELECT ubs_name, participants, round_even((10 * COLUMNS('.*_(mean|pct)'))::DECIMAL(30, 9), 0)::DOUBLE / 10 AS "\0"
FROM participants_by_unit NATURAL JOIN mean_scores_by_unit NATURAL JOIN completion_by_unit
