SELECT DISTINCT user_id, item_id FROM rating_history WHERE rating > 0
