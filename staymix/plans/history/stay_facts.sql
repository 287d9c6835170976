SELECT id AS e_id, hotel_id, name, avg_tmpr_c, srch_ci, srch_co, srch_children_cnt AS with_children, date_time,
       nights AS stay_duration, stay_class AS customer_preferences
FROM warm_stays
