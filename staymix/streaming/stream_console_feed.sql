SELECT name, COLUMNS('cnt_.*'), $most_popular AS most_popular_stay_type, "start", "end"
FROM merged_windows
WHERE closed
