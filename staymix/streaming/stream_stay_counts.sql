SELECT hotel_id, name, window_start, window_end, COLUMNS('cnt_.*')::INT, $most_popular AS most_popular_stay_type
FROM window_counts
WHERE side = 'live'
