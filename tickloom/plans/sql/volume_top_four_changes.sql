SELECT window_end, symbol,
       lag(new_rank) OVER (PARTITION BY symbol ORDER BY window_end) AS old_rank,
       new_rank,
       CASE WHEN old_rank IS NULL THEN 'entered' WHEN new_rank IS NULL THEN 'left' ELSE 'moved' END AS change_kind
FROM (SELECT *, if(volume_rank <= 4, volume_rank, NULL) AS new_rank FROM ${running_volume_ranking})
QUALIFY old_rank IS DISTINCT FROM new_rank
