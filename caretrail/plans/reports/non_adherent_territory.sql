SELECT ubs_status, count(*) AS n FROM non_adherent_rows GROUP BY ALL
