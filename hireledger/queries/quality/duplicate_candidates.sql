SELECT candidate_id, count(*) AS cnt FROM hiring_events GROUP BY ALL HAVING count(*) > 1
